"""Fixed-size term vectors for whole texts, used as input to latent semantic analysis.

Terms come in feature groups: hashed words, byte-level character-class trigrams, repeat distances of
words and of word trigrams, and text length. Each group is a unit vector holding the square roots of
its relative term frequencies, which down-weights frequent terms.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from packlane.llm import ragged
from packlane.llm.words import TokenizedTexts

# Character classes for the trigrams. Two more classes cover other ASCII and non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:'\"",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
            6 + (byte > 127),
        )
        for byte in range(256)
    ],
    np.uint16,
)

_WORD_TERMS = 256
_SHAPE_TERMS = 8**3
_SCALE_TERMS = 16

N_TERMS = _WORD_TERMS + _SHAPE_TERMS + 3 * _SCALE_TERMS


def term_vectors(texts: pa.StringArray) -> np.ndarray:
    """Return one row of ``N_TERMS`` weights per text. An empty text has only its length feature."""
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    word_rows = ragged.row_indices(words.counts)

    def compute_weights(
        rows: np.ndarray, terms: np.ndarray, n_terms: int
    ) -> np.ndarray:
        counts = np.bincount(rows * n_terms + terms, minlength=len(texts) * n_terms)
        counts = counts.reshape(len(texts), n_terms).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    in_same_text = word_rows[2:] == word_rows[:-2]
    trigram_hashes = ragged.rolling_hashes(hashes, 3)[in_same_text]
    trigram_rows = word_rows[2:][in_same_text]
    return np.hstack(
        [
            0.5 * compute_weights(word_rows, hashes.astype(np.uint8), _WORD_TERMS),
            2.0 * compute_weights(*_char_class_trigrams(texts), _SHAPE_TERMS),
            compute_weights(
                word_rows, _repeat_distance_bins(hashes, word_rows), _SCALE_TERMS
            ),
            compute_weights(
                trigram_rows,
                _repeat_distance_bins(trigram_hashes, trigram_rows),
                _SCALE_TERMS,
            ),
            0.3
            * compute_weights(
                np.arange(len(texts)), _log2_bin(words.counts), _SCALE_TERMS
            ),
        ]
    )


def _log2_bin(values: np.ndarray) -> np.ndarray:
    """Bin values by bit length, clipping large values to the last bin."""
    return np.minimum(np.frexp(values)[1], _SCALE_TERMS - 1)


def _char_class_trigrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's row index and the character-class trigram ending at it within its text."""
    data, offsets = ragged.from_binary(texts)
    char_classes = _BYTE_TO_CHAR_CLASS.take(data)
    trigrams = char_classes.copy()
    for _ in range(2):
        char_classes = np.roll(char_classes, 1)
        char_classes[offsets[offsets < len(data)]] = _BYTE_TO_CHAR_CLASS[ord("\n")]
        trigrams = trigrams << 3 | char_classes
    return ragged.row_indices(np.diff(offsets)), trigrams


def _repeat_distance_bins(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the log2-binned distance to each hash's previous occurrence in its row, or 0 if none."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
    sorted_keys = np.sort(codes << 32 | np.arange(len(codes)))
    positions = sorted_keys & (2**32 - 1)
    repeat_idx = np.flatnonzero(~ragged.changes(sorted_keys >> 32, rows[positions]))
    bins = np.zeros(len(hashes), np.int8)
    bins[positions[repeat_idx]] = _log2_bin(
        positions[repeat_idx] - positions[repeat_idx - 1]
    )
    return bins
