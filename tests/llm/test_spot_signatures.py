from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from packlane.llm import spot_signatures as spots
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def hash_chains(spark, *chains):
    hashes = (F.xxhash64(*map(F.lit, chain.split())) for chain in chains)
    return sorted(spark.range(1).select(*hashes).first())


@pytest.mark.parametrize(
    ("text", "distance", "chains"),
    [
        (
            "The quick fox is in a hurry.",
            1,
            ["the quick fox", "is hurry", "in hurry", "a hurry"],
        ),
        ("the one, two of three four", 2, ["the two four", "of four"]),
        (
            "Home | About | Contact",
            1,
            ["home about contact", "about contact", "contact"],
        ),
        ("the end, the end, the end", 1, ["the end end", "the end"]),
    ],
)
def test_signatures_chain_content_words_after_each_anchor(
    spark, text, distance, chains
):
    (actual,) = (
        spark.range(1).select(spots.signatures(F.lit(text), distance=distance)).first()
    )
    assert actual == hash_chains(spark, *chains)


def test_handles_edge_case_rows_and_empty_input(spark):
    signatures_df = spots.fingerprint_documents(make_edge_case_documents(spark))
    actual = collect_by_id(
        signatures_df.withColumn("print", spots.fingerprint(F.col("signatures"))),
        "print",
    )
    assert actual.keys() == EDGE_CASE_TEXTS.keys() and all(actual.values())
    assert actual[-5] == actual[0] != actual[1] and actual[5] == actual[6] != actual[7]
    assert spots.find_matches(
        make_edge_case_documents(spark), make_empty_corpus(spark)
    ).isEmpty()


@pytest.mark.parametrize("threshold", [0.8, 0.35, 1.0])
def test_pruned_search_matches_all_pairs_comparison(spark, threshold):
    corpus = {
        100 + n: mutate_text(generate_text(n % 20, 30 + 5 * (n % 20)), n // 20, n)
        for n in range(200)
    }
    docs = documents(spark, corpus | EDGE_CASE_TEXTS)
    signatures = collect_by_id(spots.fingerprint_documents(docs), "signatures")
    sig_sets = {doc_id: set(hashes) for doc_id, hashes in signatures.items()}
    pairs = [
        (query_id, doc_id)
        for query_id in sig_sets
        if query_id % 7 == 0
        for doc_id in sig_sets
    ]
    jaccard_scores = [
        (a, b, len(sig_sets[a] & sig_sets[b]) / len(sig_sets[a] | sig_sets[b]))
        for a, b in sorted(pairs)
    ]
    matches_df = spots.find_matches(docs.filter("doc_id % 7 = 0"), docs, threshold)
    assert sorted_rows(matches_df) == [
        pair for pair in jaccard_scores if pair[2] >= threshold
    ]


def test_compare_versions_computes_exact_jaccard_and_flags_all_duplicates(spark):
    pairs = [
        (
            generate_text(n, 20 + 9 * n),
            mutate_text(generate_text(n, 20 + 9 * n), n % 12, n),
        )
        for n in range(40)
    ]
    pairs += [
        (text, draft)
        for text in EDGE_CASE_TEXTS.values()
        for draft in (text, None, generate_text(2, 80))
    ]
    df = make_df(
        spark, "doc_id bigint, text string, draft string", [(None, *p) for p in pairs]
    )
    comparisons = spots.compare_versions(
        with_conflicting_columns(df), ["draft"]
    ).collect()
    assert len(comparisons) == len(pairs)
    for row in comparisons:
        text_sigs = set(row.fingerprint.split())
        draft_sigs = set(row.draft_fingerprint.split())
        assert row.draft_likeness == len(text_sigs & draft_sigs) / len(
            text_sigs | draft_sigs
        )
        assert row.draft_is_duplicate == (row.draft_likeness >= 0.8)
        assert row.text != row.draft or row.fingerprint == row.draft_fingerprint
    assert spots.compare_versions(df.limit(0), ["draft"]).isEmpty()
