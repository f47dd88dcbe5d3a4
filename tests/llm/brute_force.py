"""Brute-force reference implementations of the corpus operators, for small inputs.

A corpus is a dict mapping ``doc_id`` to text or None.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

Corpus = Mapping[int, str | None]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def runs(positions: Iterable[int]) -> list[dict[str, int]]:
    """Merge consecutive positions into maximal half-open spans."""
    spans = []
    for position in sorted(positions):
        if spans and spans[-1]["end"] == position:
            spans[-1]["end"] += 1
        else:
            spans.append({"begin": position, "end": position + 1})
    return spans


def label_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def jaccard_components(sets: Mapping[Hashable, set], threshold: float) -> dict:
    min_similarity = Fraction(str(threshold))

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap > 0
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_similarity
        )

    return label_components(
        sets,
        (pair for pair in combinations(sets, 2) if is_similar(*map(sets.get, pair))),
    )


def shingles(text: str | None, width: int = 5) -> set[str]:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return {" ".join(tokens[i : i + width]) for i in starts}


def near_duplicates(
    corpus: Corpus, width: int = 5, threshold: float = 0.8
) -> dict[int, tuple]:
    """Return each document's shingle count and connected component ID."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in corpus.items()}
    components = jaccard_components(shingle_sets, threshold)
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id]) for doc_id in corpus
    }


def without_similar_lines(
    corpus: Corpus, width: int = 8, threshold: float = 0.8
) -> dict[int, str]:
    lines = {doc_id: (text or "").split("\n") for doc_id, text in corpus.items()}
    shingle_sets = {
        (doc_id, line_number): {
            line[i : i + width] for i in range(max(len(line) - width + 1, 1))
        }
        for doc_id in corpus
        for line_number, line in enumerate(lines[doc_id])
        if words(line)
    }
    duplicates = {
        line_id
        for line_id, root in jaccard_components(shingle_sets, threshold).items()
        if line_id != root
    }
    return {
        doc_id: "\n".join(
            line
            for n, line in enumerate(lines[doc_id])
            if (doc_id, n) not in duplicates
        )
        for doc_id in corpus
    }


def remove_repeated_substrings(corpus: Corpus, length: int = 200) -> dict[int, tuple]:
    """Return each document's byte count, removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}

    def sliding_windows(text: bytes) -> list[bytes]:
        return [text[i : i + length] for i in range(len(text) - length + 1)]

    counts = Counter(
        window for text in encoded.values() for window in sliding_windows(text)
    )
    results = {}
    for doc_id, text in encoded.items():
        start_runs = runs(
            i for i, window in enumerate(sliding_windows(text)) if counts[window] > 1
        )
        removed = {
            i
            for run in start_runs
            for i in range(run["begin"], run["end"] + length - 1)
        }
        remaining = bytes(byte for i, byte in enumerate(text) if i not in removed)
        results[doc_id] = (len(text), runs(removed), remaining)
    return results


def contamination(
    corpus: Corpus, items: Iterable[tuple], length: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched spans and matched item IDs."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        tokens = words(text, pattern)
        for i in range(max(len(tokens) - length + 1, min(len(tokens), 1))):
            item_ids_by_ngram[tuple(tokens[i : i + length])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in corpus.items():
        tokens = words(text, pattern)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for i in range(len(tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(tuple(tokens[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    matched_ids.update(item_ids)
        results[doc_id] = (
            len(tokens),
            len(hit_positions),
            runs(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
    return results


def count_scores(training: Corpus, corpus: Corpus) -> dict[int, tuple]:
    """Return each document's token count, known token count and smoothed unigram log10 probability."""
    counts = Counter(
        token for text in training.values() for token in [*words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    results = {}
    for doc_id, text in corpus.items():
        token_counts = [counts[token] for token in [*words(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        results[doc_id] = (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            score,
        )
    return results
