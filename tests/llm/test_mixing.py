from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from packlane.llm import queries
from packlane.llm.mixing import apply_mix, plan_mix
from tests.building import make_df
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_empty_corpus,
    make_edge_case_documents,
)

WEIGHT_SCHEMA = "source string, weight double"


def make_corpus(spark, words_by_source):
    """Build a corpus of ten-word documents with the given total word count per source."""
    sources = [
        source
        for source, n_words in words_by_source.items()
        for _ in range(n_words // 10)
    ]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    return make_df(spark, "doc_id bigint, text string, source string", rows)


def collect_targets(plan):
    return dict(sorted_rows(plan.select("source", "target").distinct()))


def test_excess_from_capped_sources_is_redistributed_repeatedly(spark):
    docs = make_corpus(
        spark, {"tiny": 10, "small": 90, "large": 700, None: 150, "unwanted": 50}
    )
    weight_rows = [
        ("tiny", 1),
        ("small", 1),
        ("large", 1),
        (None, 0.5),
        (None, 0.5),
        ("gone", 9),
    ]
    weights = make_df(spark, WEIGHT_SCHEMA, weight_rows)
    expected = {"tiny": 30, "small": 270, "large": 350, None: 350, "unwanted": 0}
    assert collect_targets(plan_mix(docs, weights)) == pytest.approx(expected)
    capacities = {"tiny": 20, "small": 180, "large": 1400, None: 300, "unwanted": 0}
    assert collect_targets(plan_mix(docs, weights, share=5, max_copies=2)) == capacities


def test_targets_for_many_sources_match_iterative_redistribution(spark):
    word_counts = {f"site{i:03}": 10 * (1 + i**3 // 9000) for i in range(90)} | {
        None: 10
    }
    weights = {source: i % 3 + 1 for i, source in enumerate(word_counts)}
    expected = dict.fromkeys(word_counts, 0)
    excess = sum(word_counts.values())
    while excess > 1e-9:
        below_cap = [
            source
            for source in word_counts
            if expected[source] < 3 * word_counts[source]
        ]
        for source in below_cap:
            target = expected[source] + excess * weights[source] / sum(
                map(weights.get, below_cap)
            )
            expected[source] = min(target, 3 * word_counts[source])
        excess = sum(word_counts.values()) - sum(expected.values())

    docs = make_corpus(spark, word_counts)
    assert collect_targets(
        plan_mix(docs, queries.rotating_weights(docs))
    ) == pytest.approx(expected)


def test_sources_without_finite_positive_weight_are_excluded(spark):
    source_weights = {
        "good": 0.25,
        "zero": 0,
        "negative": -1,
        "unset": None,
        "nan": math.nan,
    }
    docs = make_corpus(
        spark, dict.fromkeys([*source_weights, "endless"], 10) | {"good": 100}
    )
    weights = make_df(
        spark, WEIGHT_SCHEMA, [*source_weights.items(), ("endless", math.inf)]
    )
    assert +Counter(collect_targets(plan_mix(docs, weights))) == {"good": 150}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_corpus(spark, {"only": 3000})
    weights = make_df(spark, WEIGHT_SCHEMA, [("only", 1.0)])
    baseline, repartitioned, reseeded = (
        collect_by_id(
            plan_mix(docs.repartition(n_partitions), weights, share=0.25, seed=seed),
            "copies",
        )
        for n_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert Counter(baseline.values()) == Counter(reseeded.values()) == {0: 225, 1: 75}


def test_handles_edge_case_rows_and_empty_input(spark):
    source = F.expr(
        "CASE WHEN doc_id IN (-5, 0, 1) THEN 'blank' WHEN doc_id = 10 THEN 'long' END"
    )
    docs = make_edge_case_documents(spark).withColumn("source", source)
    plan = plan_mix(docs, queries.rotating_weights(docs))
    actual = collect_by_id(plan, "size", "copies")
    assert {key: row[0] for key, row in actual.items()} == {
        doc_id: len(brute_force.words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert [actual[doc_id][1] for doc_id in (-5, 0, 1, 6, 8)] == [0, 0, 0, 3, 3]
    mixed_df = apply_mix(docs.filter("doc_id IN (0, 6)"), plan)
    assert sorted_rows(mixed_df) == 3 * sorted_rows(docs.filter("doc_id = 6"))
    assert mixed_df.columns == docs.columns
    assert Counter(apply_mix(docs, plan).toArrow()["doc_id"].to_pylist()) == Counter(
        {doc_id: copies for doc_id, (_, copies) in actual.items()}
    )

    empty_df = make_empty_corpus(spark).withColumn("source", source)
    assert plan_mix(empty_df, queries.rotating_weights(empty_df)).isEmpty()


def test_each_sample_source_is_within_one_document_of_target(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(queries.source_mix(spark, sample_dir), mix)
    mix_pdf = mix.to_pandas()
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    for _, group in mix_pdf.groupby("source"):
        target = group.target.iloc[0]
        rate = group.target.iloc[0] / group["size"].sum()
        assert abs(group.taken.sum() - target) < group["size"].max()
        assert set(group.copies) <= {math.floor(rate), math.ceil(rate)} and rate <= 3
