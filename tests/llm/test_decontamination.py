from __future__ import annotations

import random
import re

import pytest

from packlane.llm import decontamination, queries
from packlane.llm.decontamination import find_contamination
from packlane.operators import joins
from tests.building import make_df, settings
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def found_in(docs, items, *args):
    benchmark = make_df(docs.sparkSession, "item_id bigint, text string", items)
    result = find_contamination(docs, with_conflicting_columns(benchmark), *args)
    return collect_by_id(result, "n_words", "n_hit", "spans", "item_ids")


def test_handles_edge_cases_and_empty_inputs(spark):
    passage = " ".join(EDGE_CASE_TEXTS[5].split()[20:35])
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (1, None),
        (2, "?!"),
        (None, "One"),
    ]
    items += [(3, "ha, ha"), (4, "été οδος"), (5, "ÉTÉ été ΟΔΟΣ"), (6, "k")]
    actual = found_in(make_edge_case_documents(spark), items)
    assert actual == brute_force.contamination(EDGE_CASE_TEXTS, items)
    assert actual[5] == (80, 15, [{"begin": 20, "end": 35}], ["10", "9"])
    assert actual[4][3] == ["5"]
    assert found_in(make_edge_case_documents(spark), []) == brute_force.contamination(
        EDGE_CASE_TEXTS, []
    )
    assert found_in(make_empty_corpus(spark), items) == {}


def test_matches_only_complete_ordered_ngrams_ignoring_case_and_punctuation(spark):
    words = [f"w{i}" for i in range(12)]
    corpus = {
        1: " ".join(words[:9]),
        2: "-- " + ",\n".join(words[2:]).upper(),
        3: " ".join([*words[:5], "aside", *words[5:]]),
        4: " ".join(words[5:] + words[:7]),
        5: f"{' '.join(words[:10])} {generate_text(1, 5)} {' '.join(words)}",
    }
    actual = found_in(documents(spark, corpus), [(1, " ".join(words))])
    assert {doc_id: row[1] for doc_id, row in actual.items()} == {
        1: 0,
        2: 10,
        3: 0,
        4: 0,
        5: 22,
    }


def test_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(4)

    def make_random_text(word_limit):
        return " ".join(rng.choices("aAbc", k=rng.randrange(word_limit)))

    corpus = {n: make_random_text(40) for n in range(60)}
    items = [(n, f"c c {make_random_text(9)}") for n in range(12)]
    expected = brute_force.contamination(corpus, items, 6)
    assert found_in(documents(spark, corpus), items, 6) == expected


@pytest.mark.parametrize(
    ("room", "strategy"), [(2**15, "BroadcastHash"), (0, "ShuffledHash")]
)
def test_shuffles_corpus_only_when_build_side_exceeds_broadcast_limit(
    spark, monkeypatch, capsys, room, strategy
):
    def explain_and_store(df, store=decontamination.stored):
        df.explain()
        return store(df)

    monkeypatch.setattr(decontamination, "stored", explain_and_store)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    # The item's 200 shingles fit the larger broadcast limit, but not if duplicated for each window.
    items = [(1, generate_text(7, 202))]
    corpus = {
        n: f"{generate_text(100 + n, 30)} {generate_text(7, n)}" for n in range(30)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert found_in(documents(spark, corpus), items) == brute_force.contamination(
            corpus, items
        )

    plans = capsys.readouterr().out
    assert re.findall(r"(\w+)Join \[doc_id.*LeftSemi", plans) == [strategy]
    assert ("BroadcastHashJoin [greatest(seen" in plans) == (room > 0)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    report = queries.benchmark_contamination(spark, sample_dir).toArrow()
    assert_same_rows(report, run_sql(queries.BENCHMARK_CONTAMINATION_SQL, sample_dir))
    assert any(report["contaminated"].to_pylist())
