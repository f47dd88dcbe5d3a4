from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from packlane.llm import queries, ragged, substring_dedup
from packlane.llm.substring_dedup import remove_repeated_strings
from packlane.llm.suffix_buckets import find_repeated_suffixes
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


def removed(docs, *args):
    return collect_by_id(
        remove_repeated_strings(docs, *args), "n_bytes", "spans", "kept"
    )


REPETITIVE_TEXTS = st.text("ab\0", max_size=12).map(lambda pattern: pattern * 5)


@given(st.lists(REPETITIVE_TEXTS, max_size=5), st.integers(1, 40))
@settings(deadline=None, database=None)
def test_finds_repeated_suffixes_in_sorted_order(texts, length):
    data, offsets = ragged.from_binary(pa.array(texts, pa.string()))
    windows = {
        start + pos: text[pos : pos + length]
        for start, text in zip(offsets, texts)
        for pos in range(len(text) - length + 1)
    }
    counts = Counter(windows.values())
    actual = find_repeated_suffixes(data, offsets, length)
    assert sorted(actual) == [
        pos for pos, window in windows.items() if counts[window] > 1
    ]
    assert [windows[pos] for pos in actual] == sorted(windows[pos] for pos in actual)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert removed(
        make_edge_case_documents(spark)
    ) == brute_force.remove_repeated_substrings(EDGE_CASE_TEXTS)
    assert removed(make_empty_corpus(spark)) == {}


def test_matches_require_min_length_and_do_not_span_documents(spark):
    first, second, third = (
        hashlib.shake_128(bytes([n])).hexdigest(100) for n in range(3)
    )
    corpus = {
        1: f"<{first}>",
        2: f"é{first}è",
        3: f"<{second[1:]}>",
        4: f"({second[1:]})",
        5: third[:100],
        6: third[100:],
        7: third,
    }
    actual = removed(documents(spark, corpus, parts=1))
    assert actual[1] == (202, [{"begin": 1, "end": 201}], b"<>")
    assert actual[2][2] == "éè".encode()
    assert not any(actual[doc_id][1] for doc_id in range(3, 8))


@pytest.mark.parametrize(
    ("length", "most_pieces"), [(200, 8192), (200, 5), (31, 5), (9, 8192)]
)
def test_removes_shared_passages_and_repeated_phrases_regardless_of_key_skew(
    spark, monkeypatch, length, most_pieces
):
    monkeypatch.setattr(substring_dedup, "MAX_PIECES_PER_KEY", most_pieces)
    rng = random.Random(length)

    def generate_segment(seed):
        repeated_phrase = generate_text(seed % 3, 1 + seed % 2) * rng.randint(5, 80)
        passage = mutate_text(generate_text(0, 70), rng.randrange(2), seed)[
            rng.choice([0, 0, 30]) :
        ]
        return rng.choice([generate_text(seed, 40), passage, passage, repeated_phrase])

    corpus = {
        n: " ".join(generate_segment(10 * n + k) for k in range(3))
        for n in range(1, 90)
    }
    expected = brute_force.remove_repeated_substrings(corpus, length)
    assert removed(documents(spark, corpus), length) == expected


def test_sample_report_matches_brute_force(spark, sample_dir, sample):
    report = queries.repeated_strings(spark, sample_dir)
    assert collect_by_id(report, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, (size, spans, deduped) in brute_force.remove_repeated_substrings(
            sample
        ).items()
    }
