"""Batch encoding of texts into token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from packlane.llm import ragged
from packlane.llm.words import TokenizedTexts

BLOCK_BYTES = 4 * 2**20

_MEMO_BYTES = 48 * 2**20
_WORDS_PER_CALL = 256
_SPACING_PROBE = " One  two,\tthree's\n\n4\x0b5\x0cé.\r\nsix "

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"
_PLAIN_PROBE = [
    _LETTERS,
    _LETTERS[::-1],
    *_LETTERS,
    *(f"twoWords{mark}" for mark in _PUNCTUATION),
]


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition. A bare file name is resolved against ``$TOKENIZER_DIR``.

    The definition is serialized with the job, so only the submitting machine needs the file.
    """
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


def encode(definition: str, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets for ``texts``, without adding special tokens."""
    return _get_encoder(definition).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(Tokenizer.from_str(definition))


class _PlainEncoder:
    """Fast path for plain words: Latin letters with at most one trailing punctuation mark.

    Normalization and pre-tokenization cost more than the model itself. For plain words they reduce
    to a per-character translation, so the model can be called directly. The model must mark the
    last token of each pre-tokenized piece with ``suffix``.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        def normalize(char: str) -> str:
            normalized = tokenizer.normalizer.normalize_str(char)
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            return (" " if char in _PUNCTUATION else "") + "".join(
                piece for piece, _ in pieces
            )

        self._spelling = {
            ord(char): normalize(char) for char in _LETTERS + _PUNCTUATION
        } | {32: " "}
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of ``words`` and the token count per word."""
        text = " ".join(words).translate(self._spelling)
        (encoded,) = self._model.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoded.ids, np.uint32)
        piece_offsets = np.append(0, np.flatnonzero(self._ends_piece[ids]) + 1)
        word_offsets = ragged.lengths_to_offsets(
            [1 + (word[-1] in _PUNCTUATION) for word in words]
        )
        return ids, np.diff(piece_offsets.take(word_offsets, mode="clip"))


class _Encoder:
    """Encoder that caches token ids per word if the tokenizer discards whitespace between words.

    Caching produces the same ids many times faster. The cache is bounded in size and lasts for
    the lifetime of the worker. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        per_word_ids = chain.from_iterable(map(self._ids_of, _SPACING_PROBE.split()))
        self._drops_spacing = list(per_word_ids) == self._ids_of(_SPACING_PROBE)
        self._encode_plain = self._fastest_for_plain_words()
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if not self._drops_spacing:
            encoded = [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), ragged.lengths_to_offsets(
                [len(ids) for ids in encoded]
            )

        words = TokenizedTexts.of(texts, lower=False)
        cache_indices = self._entries_of(words)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[words.codes]
        ids = self._ids[ragged.concat_ranges(starts[words.codes], lengths)]
        return ids, ragged.lengths_to_offsets(ragged.row_sums(lengths, words.offsets))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoded.ids, np.uint32), lengths

    def _fastest_for_plain_words(
        self,
    ) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """Use :class:`_PlainEncoder` if it supports the tokenizer and their probe outputs match."""
        tokenizer = self._tokenizer
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added = tokenizer.get_added_tokens_decoder().values()
        has_plain_token = any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added
        )
        if (
            not suffix
            or has_plain_token
            or None in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        ):
            return self._encode_any
        fast_path = _PlainEncoder(tokenizer, suffix).encode
        matches = all(
            map(np.array_equal, fast_path(_PLAIN_PROBE), self._encode_any(_PLAIN_PROBE))
        )
        return fast_path if matches else self._encode_any

    def _entries_of(self, words: TokenizedTexts) -> np.ndarray:
        """Return the cache index of each distinct word, adding any that are missing."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            n_retained = len(self._words) // 2
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        cache_indices = words.places_in(self._words)
        misses = np.flatnonzero(cache_indices < 0)
        matches = pc.match_substring_regex(
            words.distinct.take(misses), _PLAIN_WORD_PATTERN
        )
        is_plain = matches.to_numpy(zero_copy_only=False)
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(words.distinct.take(misses), is_plain.sum())
        return cache_indices

    def _remember(self, words: pa.StringArray, n_plain: int) -> None:
        """Encode and cache ``words``, of which the first ``n_plain`` are plain words."""
        items = words.to_numpy(zero_copy_only=False).tolist()
        ids, lengths = [self._ids], [self._offsets[-1:]]
        for group, fn in (
            (items[:n_plain], self._encode_plain),
            (items[n_plain:], self._encode_any),
        ):
            for start in range(0, len(group), _WORDS_PER_CALL):
                batch_ids, batch_lengths = fn(group[start : start + _WORDS_PER_CALL])
                ids.append(batch_ids)
                lengths.append(batch_lengths)
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._ids = np.concatenate(ids)
        self._offsets = np.concatenate(
            [self._offsets[:-1], np.cumsum(np.concatenate(lengths))]
        )
