"""Simple-8b encoding of unsigned integers, vectorized across blocks.

Based on Anh and Moffat, "Index compression using 64-bit words" (2010). The top 4 bits of a word are
its selector, which determines how the other 60 are split into slots; the first value is in the
lowest slot. A value too large for any slot is encoded as ``ESCAPE`` followed by its high and low
32 bits. Words never span blocks, so each block can be decoded independently from its offset.
"""

from __future__ import annotations

import numpy as np

from packlane.llm import ragged

# Slot count and bit width for each selector. A width of 0 encodes a run of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

ESCAPE = np.uint64(2**60 - 1)

_PAYLOAD_BITS = np.uint64(60)
_HALF_BITS = np.uint64(32)
_MAX_VALUES = (np.uint64(1) << WIDTHS) - np.uint64(1)


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values``, returning the words and ``block_offsets`` converted to word offsets."""
    values, block_offsets = _escape_large_values(
        values.astype(np.uint64), block_offsets
    )
    best_selectors = _densest_selectors(values, block_offsets)

    # Advance through all blocks in lockstep, one word per iteration.
    is_word_start = np.zeros(len(values), bool)
    cursor = block_offsets[:-1]
    end = block_offsets[1:]
    while (is_active := cursor < end).any():
        cursor, end = cursor[is_active], end[is_active]
        is_word_start[cursor] = True
        cursor = cursor + SLOTS[best_selectors[cursor]]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    payloads = np.bitwise_or.reduceat(values << _slot_shifts(selectors), starts)
    return payloads | (selectors << _PAYLOAD_BITS), np.searchsorted(
        starts, block_offsets
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode the ``words`` of one or more complete blocks."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    n_slots = SLOTS[selectors]
    values = np.repeat(words, n_slots)
    values >>= _slot_shifts(selectors)
    values &= np.repeat(_MAX_VALUES[selectors], n_slots)

    escape_idx = np.flatnonzero(values == ESCAPE)
    if not len(escape_idx):
        return values
    values[escape_idx] = (values[escape_idx + 1] << _HALF_BITS) | values[escape_idx + 2]
    return np.delete(values, np.concatenate([escape_idx + 1, escape_idx + 2]))


def _escape_large_values(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    escape_idx = np.flatnonzero(values >= ESCAPE)
    if not len(escape_idx):
        return values, block_offsets
    halves = np.column_stack(
        [values[escape_idx] >> _HALF_BITS, values[escape_idx].astype(np.uint32)]
    )
    values[escape_idx] = ESCAPE
    shifted_offsets = block_offsets + 2 * np.searchsorted(escape_idx, block_offsets)
    return (
        np.insert(values, np.repeat(escape_idx + 1, 2), halves.ravel()),
        shifted_offsets,
    )


def _densest_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the selector with the most slots that the values starting at each position can fill.

    If a selector fits, so does every selector with fewer slots, so counting the fits is enough.
    """
    with_sentinels = values.copy()
    with_sentinels[block_offsets[block_offsets < len(values)]] = ESCAPE
    selectors = np.full(len(values), len(SLOTS) - 1, np.uint8)
    # Sliding max of the next `window_size` values. Sentinels stop words from spanning blocks.
    window_max, window_size = with_sentinels[1:], 1
    for selector in reversed(range(len(SLOTS) - 1)):
        while (step := min(window_size, SLOTS[selector] - 1 - window_size)) > 0:
            window_max = np.maximum(window_max[:-step], window_max[step:])
            window_size = window_size + step
        fits = (window_max <= _MAX_VALUES[selector]) & (
            values[: len(window_max)] <= _MAX_VALUES[selector]
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _slot_shifts(selectors: np.ndarray) -> np.ndarray:
    """Return the bit offset of every slot in the words with these selectors."""
    n_slots = SLOTS[selectors]
    widths = WIDTHS[selectors]
    deltas = np.repeat(widths, n_slots)
    # The first slot of each word resets the offset to 0, relying on uint8 wraparound at 256.
    word_starts = ragged.lengths_to_offsets(n_slots)[:-1]
    deltas[word_starts[:1]] = 0
    deltas[word_starts[1:]] = ((1 - n_slots[:-1]) * widths[:-1]).astype(np.uint8)
    return np.cumsum(deltas, dtype=np.uint8)
