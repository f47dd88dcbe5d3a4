from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from packlane.llm import linking, queries, ragged, shards
from packlane.llm.jaccard_join import near_duplicate_components, find_similar_pairs
from packlane.llm.segments import Segments, allocate_units
from tests.comparing import sorted_rows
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


def components(docs, *args):
    return collect_by_id(
        near_duplicate_components(docs, *args), "n_shingles", "component_id"
    )


def make_near_threshold_corpus():
    """Build near-threshold clusters of varying text length, plus texts dominated by one passage."""
    rng, texts = random.Random(5), []
    for cluster in range(60):
        text = generate_text(cluster, 8 + cluster**2 // 8)
        edit_counts = (rng.randint(0, 1 + cluster**2 // 200) for _ in range(4))
        texts += [
            text,
            *(mutate_text(text, count, rng.randrange(10**6)) for count in edit_counts),
        ]
    texts += [
        f"{generate_text(999, 100)} {generate_text(1000 + n, rng.randint(8, 40))}"
        for n in range(60)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_handles_edge_cases_and_empty_input(spark):
    assert components(make_edge_case_documents(spark)) == brute_force.near_duplicates(
        EDGE_CASE_TEXTS
    )
    assert components(make_empty_corpus(spark)) == {}


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.45), (1, 1.0)])
def test_components_match_brute_force_near_threshold(spark, width, threshold):
    corpus = make_near_threshold_corpus()
    expected = brute_force.near_duplicates(corpus, width, threshold)
    assert components(documents(spark, corpus), width, threshold) == expected


def test_threshold_is_inclusive_at_every_size_and_components_are_transitive(spark):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}-{i}" for i in range(start, end))

    corpus = {}
    for size in range(5, 200, 5):
        for variant, num_shingles in enumerate(
            [size, size * 4 // 5, size * 5 // 4 + 1]
        ):
            corpus[10 * size + variant] = make_text(size, 0, num_shingles + 4)
    corpus |= {
        -step: make_text("chain", 5 * step, 5 * step + 60) for step in range(1, 30)
    }
    actual = components(documents(spark, corpus))
    assert actual == brute_force.near_duplicates(corpus)
    assert [actual[doc_id][1] for doc_id in (500, 501, 502, -1)] == [500, 500, 502, -29]


def test_components_match_brute_force_when_groups_exceed_tile_size(spark, monkeypatch):
    monkeypatch.setattr(linking, "LANE_ELEMENTS", 8 * linking._MIN_ELEMENTS)
    corpus = {
        n: mutate_text(generate_text(n % 2, 120), 1 + n % 4, n) for n in range(300)
    }
    assert components(documents(spark, corpus)) == brute_force.near_duplicates(corpus)


def test_finds_all_distinct_text_pairs_with_multi_stage_shuffle_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "LANE_ELEMENTS", 4 * linking._MIN_ELEMENTS)
    monkeypatch.setattr(shards, "FAN_OUT", 2)
    corpus = make_near_threshold_corpus()
    class_ids = {text: doc_id for doc_id, text in sorted(corpus.items(), reverse=True)}
    shingle_sets = {
        doc_id: brute_force.shingles(text) for text, doc_id in class_ids.items()
    }
    scored_pairs = [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in combinations(sorted(shingle_sets), 2)
    ]
    members, pairs = find_similar_pairs(documents(spark, corpus))
    assert collect_by_id(members, "class_id") == {
        doc_id: class_ids[text] for doc_id, text in corpus.items()
    }
    assert sorted_rows(pairs) == [pair for pair in scored_pairs if pair[2] >= 0.8]


def test_allocate_units_skips_hot_segments_by_assigning_two_units_elsewhere():
    hashes = np.sort(ragged.mix64(np.arange(120)))
    segments = Segments.of(
        hashes, np.array([0, 100]), linking.Jaccard(Fraction(4, 5), set)
    )
    is_hot = np.arange(len(segments.cut)) % 2 == 0
    units = allocate_units(segments, 1000 * is_hot, np.ones(len(is_hot)))
    assert np.bincount(segments.cut, units).tolist() == segments.units.tolist()
    assert not units[is_hot].any() and units.max() == 2


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample):
    actual = collect_by_id(
        queries.near_duplicates(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.near_duplicates(sample)
