"""Group the sliding windows of a text by anchor, so identical windows get identical anchors.

A window's anchor (minimizer) is its ``anchor_bytes``-long substring with the minimum hash, taking
the leftmost on ties; see Schleimer, Wilkerson and Aiken, "Winnowing" (2003). It depends only on the
window's contents, and adjacent windows usually share it. A *piece* is a run of consecutive windows
with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from packlane.llm import ragged
from packlane.llm.repeats import KeyOccurrences

_WINDOWS_PER_PASS = 2**15
_POSITION_BITS = np.uint64(32)
_FIELD = 2**16


@dataclass(frozen=True)
class Anchors:
    """Anchor selection for sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 0 < self.length < _FIELD:
            raise ValueError(f"The length must be from 1 to {_FIELD - 1} bytes.")

    @property
    def anchor_bytes(self) -> int:
        return min(64, -(-self.length // 3))

    def pieces(self, texts: pa.StringArray) -> KeyOccurrences:
        """Return each piece's anchor key, row and packed location (see :meth:`read_places`)."""
        data, offsets = ragged.from_binary(texts)
        run_starts, anchors = self._changes(data)
        window_ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        bounds = np.sort(np.concatenate([run_starts, offsets, window_ends]))
        bounds = bounds[ragged.changes(bounds)]
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_text = bounds[:-1] < window_ends[rows]
        starts = bounds[:-1][in_text]
        window_counts = np.diff(bounds)[in_text]
        rows = rows[in_text]
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        locations = (
            ((starts - offsets[rows]) * _FIELD + window_counts) * _FIELD
            + anchors
            - starts
        )
        return KeyOccurrences(self.keys(data, anchors), rows, locations)

    def read_places(
        self, locations: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unpack each piece's start and end in its text, and its anchor's offset in the piece."""
        starts = locations // _FIELD**2
        return (
            starts,
            starts + locations // _FIELD % _FIELD + self.length - 1,
            locations % _FIELD,
        )

    def keys(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each anchor's bytes."""
        keys = np.zeros(len(anchors), np.uint64)
        if len(anchors):
            substrings = sliding_window_view(data, self.anchor_bytes)[anchors]
            for column in (
                np.pad(substrings, [(0, 0), (0, -self.anchor_bytes % 8)]).view("u8").T
            ):
                keys = ragged.mix64(keys ^ column)
        return keys

    def _changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor changes, and the new anchors' offsets."""
        batches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(data) - self.length + 1, _WINDOWS_PER_PASS):
            anchors = self._anchor_of_each(
                data[start:][: _WINDOWS_PER_PASS + self.length - 1]
            )
            windows = np.flatnonzero(ragged.changes(anchors))
            batches.append(np.stack([windows, anchors[windows]]) + start)
        windows, anchors = np.concatenate(batches, axis=1)
        is_new = ragged.changes(anchors)
        return windows[is_new], anchors[is_new]

    def _anchor_of_each(self, data: np.ndarray) -> np.ndarray:
        hashes = ragged.rolling_hashes(data.astype(np.uint32), self.anchor_bytes)
        minima = hashes.astype(np.uint64) << _POSITION_BITS
        minima |= np.arange(len(hashes), dtype=np.uint64)
        span = 1
        num_candidates = self.length - self.anchor_bytes + 1
        while (step := min(span, num_candidates - span)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima.astype(np.uint32)
