"""Depth-limited suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Suffixes are first bucketed by their leading q bytes, and each has a pointer to its bucket. Suffixes
with a common prefix of length d are then sorted by the pointers of the suffixes d bytes later. Each
refinement uses the updated pointers from the previous one, doubling the sort depth. Singleton
buckets need no further refinement.
"""

from __future__ import annotations

import numpy as np

from packlane.llm import ragged

_Q_GRAM_BYTES = 8


def find_repeated_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of all ``length``-byte substrings that repeat in ``data``.

    ``data`` holds concatenated strings starting at ``offsets``, and matches never cross string
    boundaries. Positions are returned in suffix-array order, up to a depth of ``length`` bytes.
    """
    suffix_lengths = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.int32)
    depth = min(_Q_GRAM_BYTES, length)
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    q_grams = _q_grams(data, depth)[suffixes]
    order = np.argsort(q_grams)
    suffixes = suffixes[order]
    is_bucket_start = ragged.changes(q_grams[order])
    pointers = np.empty(len(data), np.int32)
    ranks = np.arange(len(suffixes), dtype=np.int32)
    return _refine_buckets(
        suffixes, ranks, is_bucket_start, depth, length, suffix_lengths, pointers
    )


def _q_grams(data: np.ndarray, q: int) -> np.ndarray:
    """Encode the q bytes at each position as an integer that preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    return windows.astype(np.uint64) >> np.uint64(64 - 8 * q)


def _refine_buckets(
    suffixes: np.ndarray,
    ranks: np.ndarray,
    is_bucket_start: np.ndarray,
    depth: int,
    length: int,
    suffix_lengths: np.ndarray,
    pointers: np.ndarray,
) -> np.ndarray:
    """Refine buckets of suffixes with a common ``depth``-byte prefix. ``ranks`` are suffix-array indices."""
    is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
    if depth == length or not len(suffixes):
        return suffixes[~is_singleton]

    buckets = np.maximum.accumulate(ranks * is_bucket_start)
    pointers[suffixes] = buckets
    # The last step overlaps bytes already compared, so the final depth is exactly the length.
    step = min(depth, length - depth)
    is_active = ~is_singleton & (suffix_lengths[suffixes] >= depth + step)
    suffixes = suffixes[is_active]
    ranks = ranks[is_active]
    buckets = buckets[is_active]

    sort_keys = pointers[suffixes + step]
    is_bucket_start = ragged.changes(buckets)
    needs_split = np.zeros(len(pointers), bool)
    needs_split[buckets[ragged.changes(sort_keys) & ~is_bucket_start]] = True
    unsorted_idx = np.flatnonzero(needs_split[buckets])
    order = unsorted_idx[
        np.argsort(
            buckets[unsorted_idx].astype(np.int64) << 32 | sort_keys[unsorted_idx]
        )
    ]
    suffixes[unsorted_idx], sort_keys[unsorted_idx] = suffixes[order], sort_keys[order]
    is_bucket_start |= ragged.changes(sort_keys)
    return _refine_buckets(
        suffixes, ranks, is_bucket_start, depth + step, length, suffix_lengths, pointers
    )
