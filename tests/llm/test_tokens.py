"""Test token encoding, counting and storage against the tokenizer's output on each full text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from packlane.llm import encoding, queries, ragged, simple8b
from packlane.llm.corpus import stored
from packlane.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from packlane.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from packlane.llm.token_files import read_tokens, decode_token_slice, write_tokens
from tests import building
from tests.comparing import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    DUPLICATE_AND_NULL_ID_ROWS,
    collect_by_id,
    documents,
    make_empty_corpus,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_ROWS = [
    (doc_id, text or "")
    for doc_id, text in [*EDGE_CASE_TEXTS.items(), *DUPLICATE_AND_NULL_ID_ROWS]
]


def encode_texts(texts, file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(encoding.read_tokenizer(file))
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_ids_match_tokenizer_when_cache_overflows(file, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMO_BYTES", 2000)
    for seed in range(3):
        texts = [EDGE_CASE_TEXTS[4], "", "it 's ́a   \u0085", generate_text(seed, 500)]
        ids, offsets = encoding.encode(encoding.read_tokenizer(file), pa.array(texts))
        assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == encode_texts(
            texts, file
        )


def test_only_unusual_words_fall_back_to_full_tokenizer(monkeypatch):
    encoder = encoding._Encoder(
        Tokenizer.from_str(encoding.read_tokenizer(TOKENIZER_FILE))
    )
    tokenizer_spy = mock.Mock(wraps=encoder._tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    fallback_words = ["it's", "so!!", "a1", "J\u030c", "<|endoftext|>", ".", "a×b"]
    texts = ["Größe, VOILÀ día. Unheardofly?", " plain ".join(fallback_words)]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == encode_texts(texts)
    assert [call.args[0] for call in tokenizer_spy.encode.call_args_list] == [
        fallback_words
    ]


def test_histogram_yields_exact_truncated_totals_and_quantiles(spark):
    lengths = sorted(map(len, encode_texts([text for _, text in EDGE_CASE_ROWS])))
    histogram = stored(
        length_histogram(make_edge_case_documents(spark), TOKENIZER_FILE)
    )

    def count_retained(limit):
        return sum(min(length, limit) for length in lengths)

    assert sorted_rows(
        histogram.select("length", "n_docs", "total_tokens", "truncated_tokens")
    ) == [
        (length, count, sum(lengths), count_retained(length))
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 1, 2, 128, 10**9]
    quantiles = [0, 0.1, 0.5, 0.99, 1]
    assert sorted_rows(truncated_totals(histogram, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained(limit),
            sum(lengths) - count_retained(limit),
        )
        for limit in limits
    ]
    assert sorted_rows(length_quantiles(histogram, quantiles)) == [
        (q, lengths[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles
    ]


def test_empty_corpus_yields_empty_histogram_and_token_index(spark, tmp_path):
    assert length_histogram(make_empty_corpus(spark), TOKENIZER_FILE).isEmpty()
    assert queries.write_and_index_tokens(
        make_empty_corpus(spark), str(tmp_path / "tokens")
    ).isEmpty()


def runs_of_one_width(bits):
    return st.lists(st.integers(0, 2**bits - 1), max_size=70)


VALUES = st.one_of(
    st.sampled_from([0, 1, 3, 15, 16, 30, 60, 64]).flatmap(runs_of_one_width),
    st.sampled_from([[0] * 250, [0] * 121, [2**60 - 2, 2**60 - 1, 2**60, 2**64 - 1]]),
)


@given(
    st.lists(st.lists(VALUES, max_size=3).map(lambda runs: sum(runs, [])), max_size=4)
)
@settings(deadline=None, database=None)
def test_packing_round_trips_and_blocks_decode_independently(blocks):
    values = np.array(sum(blocks, []), np.uint64)
    words, offsets = simple8b.pack(
        values, ragged.lengths_to_offsets(np.array(list(map(len, blocks)), int))
    )
    assert simple8b.unpack(words).tolist() == values.tolist()
    assert [
        simple8b.unpack(words[a:b]).tolist() for a, b in pairwise(offsets)
    ] == blocks


@pytest.mark.parametrize(("selector", "slots"), list(enumerate(simple8b.SLOTS)))
def test_each_selector_fills_one_word(selector, slots):
    width = int(simple8b.WIDTHS[selector])
    words, _ = simple8b.pack(np.full(slots, 2**width // 2), np.array([0, slots]))
    payload = sum(2**width // 2 << width * slot for slot in range(slots))
    assert words.tolist() == [selector << 60 | payload]


def place_in_files(row):
    """Return the token file sort key: ID, then Spark's signed, seeded xxhash64 of the text."""
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(xxh64_digest(text.encode(), 42), signed=True),
    )


def test_token_files_round_trip_all_rows_in_id_order(spark, tmp_path):
    path = str(tmp_path / "tokens")
    write_tokens(make_edge_case_documents(spark), path, TOKENIZER_FILE, EOS_TOKEN_ID)
    rows = sorted(EDGE_CASE_ROWS, key=place_in_files)
    tokens = [[*ids, EOS_TOKEN_ID] for ids in encode_texts([text for _, text in rows])]
    starts = accumulate(map(len, tokens), initial=0)
    assert sorted_rows(
        read_tokens(spark, path).select("start", "doc_id", "n_tokens", "ids")
    ) == [
        (start, doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(starts, rows, tokens)
    ]

    files = sorted(Path(path).glob("*.parquet"))
    written_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [row["doc_id"] for row in written_rows] == [doc_id for doc_id, _ in rows]
    for row, ids in zip(written_rows, tokens):
        for start, end in [(0, 1), (250, 520), (512, 10**6)]:
            token_slice = decode_token_slice(
                row["words"], row["block_offsets"], start, end
            )
            assert token_slice.tolist() == ids[start:end]
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_empty_corpus(spark), path, TOKENIZER_FILE, EOS_TOKEN_ID)


@pytest.mark.parametrize(
    "hot", [[(None, f"text {n}") for n in range(540)], [(7, "again")] * 540]
)
def test_hot_key_is_spread_across_shards_in_sort_order(spark, tmp_path, hot):
    path = str(tmp_path / "tokens")
    rows = sorted([*hot, *((n, f"text {n}") for n in range(60))], key=place_in_files)
    with building.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_tokens(
            documents(spark, rows, parts=12), path, TOKENIZER_FILE, EOS_TOKEN_ID
        )
    assert (
        max(Counter(pq.read_table(path)["shard"].to_pylist()).values()) < len(rows) / 2
    )

    tokens = [[*ids, EOS_TOKEN_ID] for ids in encode_texts([text for _, text in rows])]
    assert sorted_rows(read_tokens(spark, path).select("start", "doc_id", "ids")) == [
        (start, doc_id, np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(
            accumulate(map(len, tokens), initial=0), rows, tokens
        )
    ]


def test_sample_index_and_histogram_match_tokenizer(spark, sample_dir, sample):
    tokens = [
        [*ids, EOS_TOKEN_ID]
        for ids in encode_texts([sample[doc_id] for doc_id in sorted(sample)])
    ]
    index = collect_by_id(
        queries.token_file_index(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    )
    assert [index[doc_id] for doc_id in sorted(sample)] == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for start, ids in zip(accumulate(map(len, tokens), initial=0), tokens)
    ]
    counts = sorted_rows(
        queries.token_length_histogram(spark, sample_dir).select("length", "n_docs")
    )
    assert dict(counts) == Counter(len(ids) - 1 for ids in tokens)
