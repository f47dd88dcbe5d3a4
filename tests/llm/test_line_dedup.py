from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from packlane.llm import linking, queries
from packlane.llm.line_dedup import MinHash, remove_similar_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
)


def test_handles_edge_cases_and_empty_input(spark):
    actual = collect_by_id(
        remove_similar_lines(make_edge_case_documents(spark)),
        "text",
        "n_lines",
        "removed",
    )
    deduplicated_texts = {doc_id: text for doc_id, (text, *_) in actual.items()}
    assert deduplicated_texts == brute_force.without_similar_lines(EDGE_CASE_TEXTS)
    assert actual[-5] == ("", 1, [])
    assert actual[7][1:] == (3, [{"line": 0, "kept_doc_id": 5, "kept_line": 0}])
    assert remove_similar_lines(make_empty_corpus(spark)).isEmpty()


def test_keeps_one_line_per_component_when_groups_exceed_tile_size(spark, monkeypatch):
    monkeypatch.setattr(linking, "LANE_ELEMENTS", 8 * linking._MIN_ELEMENTS)
    rng = random.Random(3)

    def make_random_line():
        cluster = rng.choice([0, 0, *range(12)])
        mutated = mutate_text(
            generate_text(cluster, 30 + cluster), rng.randrange(5), rng.randrange(10**6)
        )
        return rng.choice([mutated, mutated, mutated, "menu", "", " "])

    corpus = {
        doc_id: "\n".join(make_random_line() for _ in range(6)) for doc_id in range(80)
    }
    actual = collect_by_id(remove_similar_lines(documents(spark, corpus)), "text")
    assert actual == brute_force.without_similar_lines(corpus)


def test_lsh_bands_have_high_recall_just_above_threshold():
    minhash, pairs = MinHash(), []
    for seed in range(3000):
        pair = generate_text(seed, 30), mutate_text(generate_text(seed, 30), 2, seed)
        left, right = map(minhash.shingle_set, pair)
        if 0.8 <= len(left & right) / len(left | right) < 0.83:
            pairs.append(pair)
    left, right = (minhash.band_keys(pa.array(lines)) for lines in zip(*pairs))
    assert len(pairs) > 500
    assert (left == right).any(axis=1).mean() > 0.99
    assert not (left == np.roll(right, 1, axis=0)).any()


def test_minhash_signature_is_independent_of_adjacent_lines():
    lines = ["a", generate_text(1, 30), "é\U0001f4e6", "12345678", generate_text(2, 3)]
    for minhash in (MinHash(), MinHash(width=1)):
        per_line_keys = np.vstack(
            [minhash.band_keys(pa.array([line])) for line in lines]
        )
        assert (minhash.band_keys(pa.array(lines)) == per_line_keys).all()


def test_removes_duplicates_and_retains_most_lines_in_sample_corpus(
    spark, sample_dir, sample
):
    actual = collect_by_id(
        queries.deduplicated_lines(spark, sample_dir), "text", "n_lines", "n_removed"
    )
    output_lines = [
        line
        for text, *_ in actual.values()
        for line in text.split("\n")
        if line.strip()
    ]
    distinct_lines = {
        line for text in sample.values() for line in text.split("\n") if line.strip()
    }
    assert actual.keys() == sample.keys()
    assert (
        0.9 * len(distinct_lines)
        < len(output_lines)
        == len(distinct_lines.intersection(output_lines))
        < len(distinct_lines)
    )
