"""Tokenize a block of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from packlane.llm import ragged


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. Text i consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, lower: bool = True) -> TokenizedTexts:
        """Split texts on ASCII whitespace. If ``lower`` is set, lowercase ASCII letters only."""
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower else texts
        )
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = ragged.row_sums(is_word, token_lists.offsets.to_numpy())
        encoded = (
            tokens if is_word.all() else tokens.filter(is_word)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ragged.lengths_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across blocks."""
        distinct = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            self.codes
        ]

    def places_in(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return the index of each distinct word in ``vocabulary``, or -1 if it is missing."""
        vocab_codes = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        matched_idx = np.flatnonzero(vocab_codes >= 0)
        indices = np.full(len(self.distinct), -1)
        indices[vocab_codes[matched_idx]] = matched_idx
        return indices
