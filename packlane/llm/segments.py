"""Partition sets of hashes into segments by size band, for the pigeonhole similarity join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from packlane.llm import ragged
from packlane.llm.linking import Jaccard

# The maximum set size in each band. The bounds grow by a factor of 1.5.
_BAND_UPPER_BOUNDS = np.unique((1.5 ** np.arange(54)).astype(np.int64))

# Multiplier on a band's minimum segment count, so that sets can skip high-frequency segments.
_SLACK_FACTOR = 1.2


@dataclass(frozen=True)
class Segments:
    """Sets of hashes partitioned into segments.

    A *cut* is the partitioning of one set for one size band: either the set's own band or a lower
    band that may contain a match.

    Per cut: ``cut_set`` is the set index, ``n_segments`` the segment count, ``units`` the probe
    budget to allocate across the segments, and ``must_recur`` the minimum number of segments shared
    with any matching set.

    Per segment: ``cut`` is the cut index, ``is_listed`` whether the segment is indexed (only a
    set's own band is), ``lengths`` the element count, and ``keys`` the sum of its ``elements`` plus
    a hash of its band and segment number.
    """

    cut_set: np.ndarray
    n_segments: np.ndarray
    units: np.ndarray
    must_recur: np.ndarray
    cut: np.ndarray
    is_listed: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    elements: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray, measure: Jaccard) -> Segments:
        """Partition the sorted sets of ``hashes`` into segments. Empty sets produce no cuts."""
        numerator, denominator = measure.threshold.as_integer_ratio()

        def get_max_distance(size: np.ndarray) -> np.ndarray:
            return measure.most_differing(size, size * denominator // numerator)

        sizes = np.diff(offsets)
        own_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
        min_band = np.searchsorted(
            _BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator)
        )
        n_bands = (own_band - min_band + 1) * (sizes > 0)

        cut_set = ragged.row_indices(n_bands)
        band = ragged.concat_ranges(min_band, n_bands)
        size = sizes[cut_set]
        band_max = _BAND_UPPER_BOUNDS[band]
        is_own_band = band == own_band[cut_set]
        n_segments = (_SLACK_FACTOR * (get_max_distance(band_max) + 1)).astype(np.int64)
        max_distance_to_smaller = measure.most_differing(
            size, np.minimum(size, band_max)
        )
        min_shared = n_segments - np.where(
            is_own_band, get_max_distance(size), max_distance_to_smaller
        )

        # Each segment covers a hash range, so its elements are contiguous in the sorted set.
        elements = hashes[ragged.concat_ranges(offsets[cut_set], size)]
        cut_offsets = ragged.lengths_to_offsets(n_segments)
        cut = ragged.row_indices(n_segments)
        segment_ids = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            n_segments, size
        ) >> 31
        lengths = np.bincount(
            segment_ids + np.repeat(cut_offsets[:-1], size), minlength=len(cut)
        )
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(elements)])
        keys = np.diff(prefix_sums[ragged.lengths_to_offsets(lengths)])
        keys += ragged.mix64(ragged.concat_ranges(band << 40, n_segments))
        units = max_distance_to_smaller + 1
        is_indexed = is_own_band[cut]
        return cls(
            cut_set,
            n_segments,
            units,
            min_shared,
            cut,
            is_indexed,
            lengths,
            keys,
            elements,
        )

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and segment index of every single-element deletion from a segment."""
        segment_ids = ragged.row_indices(self.lengths)
        return self.keys[segment_ids] - self.elements, segment_ids


def allocate_units(
    segments: Segments, first_cost: np.ndarray, second_cost: np.ndarray
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 of a cut's units to each of its segments, lowest cost first.

    A segment's second unit requires its first. If the second is cheaper, both use their mean cost.
    """
    mean_cost = (first_cost + second_cost) / 2
    costs = np.column_stack(
        [np.minimum(first_cost, mean_cost), np.maximum(second_cost, mean_cost)]
    )
    cost_order = np.lexsort((costs.ravel(), np.repeat(segments.cut, 2)))
    cheapest = ragged.concat_ranges(
        2 * ragged.lengths_to_offsets(segments.n_segments)[:-1], segments.units
    )
    return np.bincount(cost_order[cheapest] // 2, minlength=len(segments.cut))
