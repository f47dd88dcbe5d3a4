"""Tests for the operators' distributed helpers, with inputs that force multi-step code paths."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from packlane.llm import decontamination, ragged, repeats, shards
from packlane.llm.corpus import (
    WORD_PATTERN,
    stored,
    texts,
    deduplicate_documents,
    anti_join_documents,
)
from packlane.llm.running import count_before, prefix_sum, previous_key
from packlane.llm.tasks import map_groups
from packlane.llm.union_find import find_roots
from packlane.llm.words import TokenizedTexts
from packlane.operators import joins
from tests.building import make_df, settings
from tests.comparing import sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)


def test_deduplicates_documents_by_id_and_preserves_columns(spark):
    df = make_edge_case_documents(spark)
    assert deduplicate_documents(df).columns == df.columns
    assert collect_by_id(deduplicate_documents(df), "text") == EDGE_CASE_TEXTS


def test_deduplicated_documents_are_not_reshuffled_on_each_pass(spark, capsys):
    deduplicate_documents(make_edge_case_documents(spark)).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("room", "strategy"), [(2**15, "BroadcastHash"), (0, "ShuffledHash")]
)
def test_anti_join_documents_uses_hash_join(spark, monkeypatch, capsys, room, strategy):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    docs = documents(spark, EDGE_CASE_TEXTS).select("text", "doc_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = anti_join_documents(docs, docs.filter("doc_id > 0"))
        result.explain()
    assert f"{strategy}Join" in capsys.readouterr().out
    assert result.columns == docs.columns
    assert collect_by_id(result, "text") == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id <= 0
    }


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_by_id(texts(malformed_df), "text") == {1: "a\ufffdb"}


def test_tokenizer_splits_on_ascii_whitespace_only():
    input_texts = [text or "" for text in EDGE_CASE_TEXTS.values()]
    tokenized = TokenizedTexts.of(pa.array(["skipped", *input_texts])[1:])
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    assert [tokens[start:end] for start, end in pairwise(tokenized.offsets)] == list(
        map(brute_force.words, input_texts)
    )


@pytest.mark.parametrize("spread", [50, 2**20, 2**63 - 1])
def test_prefix_sum_handles_any_key_range(spark, spread):
    rng = random.Random(spread)
    keys = [rng.randint(-spread, spread) for _ in range(60)] * 2
    rows = [
        (rng.choice(["a", None]), key, tiebreaker, tiebreaker % 7)
        for tiebreaker, key in enumerate(keys)
    ]
    df = make_df(spark, "part string, key bigint, tie int, value int", rows)
    result = prefix_sum(df, "value", "key", ["part"], ["tie"])
    actual = dict(sorted_rows(result.select("tie", "before")))
    for partition in ("a", None):
        ordered_rows = sorted(row[1:] for row in rows if row[0] == partition)
        expected_sums = accumulate((value for *_, value in ordered_rows), initial=0)
        assert all(
            actual[tiebreaker] == total
            for (_, tiebreaker, _), total in zip(ordered_rows, expected_sums)
        )


def test_count_before_follows_string_order_across_partitions(spark):
    names = [
        *sorted(f"{letter}{n}" for letter in "aZ\uffee\U0001f4e6" for n in range(20)),
        None,
    ]
    df = make_df(spark, "name string", [(name,) for name in reversed(names)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = count_before(df, F.asc_nulls_last("name"))
    assert sorted_rows(result.select("before", "name")) == list(enumerate(names))


def test_previous_key_skips_empty_blocks(spark):
    keys = [-(2**20), -1, 0, 3, 2**17, 2**30]
    result = previous_key(make_df(spark, "key bigint", [(key,) for key in keys]), "key")
    assert sorted_rows(result) == list(zip(keys, [None, *keys]))


def test_map_groups_does_not_split_groups_across_blocks(spark):
    def count_rows(block):
        groups, counts = np.unique(block["part"].to_numpy(), return_counts=True)
        return {"part": groups, "rows": counts}

    df = spark.range(900).selectExpr("bigint(sqrt(id)) AS part")
    result = map_groups(df, "part", count_rows, "part long, rows long", block_bytes=640)
    assert sorted_rows(result) == [(group, 2 * group + 1) for group in range(30)]


@pytest.mark.parametrize("fan_out", [2, 4096])
def test_finds_repeated_keys_with_single_and_multi_stage_shuffles(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)

    def extract_word_keys(batch):
        tokenized = TokenizedTexts.of(batch)
        positions = ragged.concat_ranges(0, tokenized.counts)
        return repeats.KeyOccurrences(
            tokenized.hashes(), ragged.row_indices(tokenized.counts), positions
        )

    corpus = {n: f"hot own{n} pair{n // 2} hot" for n in range(41)} | {
        50: "",
        51: "alone",
    }
    counts = Counter(word for text in corpus.values() for word in text.split())
    expected = {
        doc_id: [i for i, word in enumerate(text.split()) if counts[word] > 1]
        for doc_id, text in corpus.items()
    }
    result = repeats.find_repeated_positions(
        documents(spark, corpus), extract_word_keys, text_bytes=100
    )
    assert collect_by_id(result, "places") == {
        doc_id: positions for doc_id, positions in expected.items() if positions
    }


@pytest.mark.parametrize("links_per_task", [15, 10**6])
def test_union_find_handles_chains_stars_and_cycles_across_partitions(
    spark, links_per_task
):
    rng = random.Random(7)
    chain = rng.sample(range(100), 100)
    star = range(300, 200, -1)
    cycle = [-3, 108, -5, 104]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    edges_df = stored(make_df(spark, "node bigint, root bigint", edges).repartition(9))
    roots = brute_force.label_components([*chain, *star, *cycle], edges)
    expected = sorted(pair for pair in roots.items() if pair[0] != pair[1])
    assert sorted_rows(find_roots(edges_df, links_per_task)) == expected


@pytest.mark.parametrize(
    ("pattern", "meant"),
    [
        (WORD_PATTERN, r"[^\x20\x09-\x0D]+"),
        (decontamination._WORD_PATTERN, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"),
    ],
)
def test_word_patterns_use_same_delimiters_across_unicode_scripts(
    spark, pattern, meant
):
    text = "x".join(map(chr, [*range(0x3100), 0xFEFF, 0x1F600, 0x10FFFF]))
    words = F.regexp_extract_all("text", F.lit(pattern), 0)
    assert make_df(spark, "text string", [(text,)]).select(words).first()[
        0
    ] == re.findall(meant, text)
