"""Find the hashed keys that occur more than once in a corpus.

Deduplication derives dozens of keys from each kilobyte of text, and nearly all are unique.
Filtering those out first limits the expensive work to the small part of the corpus that needs it.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from packlane.llm import ragged
from packlane.llm.shards import Shards, packed_schema, unpack
from packlane.llm.tasks import Columns, map_blocks

# Sentinel key that is always reported as repeated, even if it occurs only once.
ALWAYS_REPEATED_KEY = 0

_BLOCK_BYTES = 8 * 2**20


class KeyOccurrences(NamedTuple):
    """Hashed keys, each with the row index of its text and its position within that text."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray


def find_repeated_positions(
    docs: DataFrame,
    extract_keys: Callable[[pa.StringArray], KeyOccurrences],
    text_bytes: int,
) -> DataFrame:
    """Return each document's positions with repeated keys (``places``) and their key ``counts``.

    ``extract_keys`` is called on about ``text_bytes`` of text at a time. There are no false
    negatives, but shards compare only 32 bits of each key, so there can be a few false positives.
    Documents with no repeated keys are omitted.

    Each block sends at most two occurrences of a key to that key's shard. The rest are known
    duplicates and are sharded by document, so even a hot key shared by a third of the corpus
    doesn't cause skew.
    """
    shards = Shards.of(docs.sparkSession)

    def partition_keys(block: pa.RecordBatch) -> Columns:
        keys, rows, positions = _extract_keys_in_chunks(
            block["text"], extract_keys, text_bytes
        )
        doc_ids = block["doc_id"].to_numpy()
        order = np.argsort(keys)
        sorted_keys = keys[order]
        keys[order[2:][sorted_keys[2:] == sorted_keys[:-2]]] = ALWAYS_REPEATED_KEY
        shard = shards.by_hash(
            np.where(keys == ALWAYS_REPEATED_KEY, ragged.mix64(doc_ids)[rows], keys)
        )
        return shards.pack(
            shard, tags=keys.astype(np.uint32), docs=doc_ids[rows], places=positions
        )

    def filter_repeated_keys(shard: pa.Table) -> Columns:
        tags, doc_ids, positions = unpack(
            shard, tags=np.uint32, docs=np.int64, places=np.int64
        )
        order = np.argsort(tags)
        run_lengths = np.diff(ragged.run_offsets(tags[order]))
        is_repeated = tags == ALWAYS_REPEATED_KEY
        is_repeated[order[np.repeat(run_lengths > 1, run_lengths)]] = True
        doc_ids = doc_ids[is_repeated]
        positions = positions[is_repeated]
        return shards.pack(
            shards.by_hash(ragged.mix64(doc_ids)), docs=doc_ids, places=positions
        )

    # Sort so that a retried task builds the same blocks and routes records to the same shards.
    texts = docs.select("doc_id", "text").sortWithinPartitions("doc_id")
    packed_keys = map_blocks(
        texts, partition_keys, packed_schema("tags", "docs", "places"), _BLOCK_BYTES
    )
    repeats = shards.apply(
        packed_keys, filter_repeated_keys, packed_schema("docs", "places")
    )
    return shards.apply(
        repeats,
        _group_by_document,
        "doc_id long, places array<long>, counts array<int>",
    )


def _extract_keys_in_chunks(
    texts: pa.StringArray,
    extract_keys: Callable[[pa.StringArray], KeyOccurrences],
    text_bytes: int,
) -> KeyOccurrences:
    offsets = ragged.run_offsets(ragged.from_binary(texts)[1][1:] // text_bytes)
    chunks = [
        extract_keys(texts[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    return KeyOccurrences(
        np.concatenate([chunk.keys for chunk in chunks]),
        np.concatenate([chunk.rows + start for chunk, start in zip(chunks, offsets)]),
        np.concatenate([chunk.places for chunk in chunks], dtype=np.int64),
    )


def _group_by_document(shard: pa.Table) -> Columns:
    doc_ids, positions = unpack(shard, docs=np.int64, places=np.int64)
    order = np.lexsort((positions, doc_ids))
    doc_ids = doc_ids[order]
    positions = positions[order]
    run_offsets = ragged.run_offsets(doc_ids, positions)
    doc_ids = doc_ids[run_offsets[:-1]]
    positions = positions[run_offsets[:-1]]
    doc_offsets = ragged.run_offsets(doc_ids)
    return {
        "doc_id": doc_ids[doc_offsets[:-1]],
        "places": ragged.to_lists(positions, doc_offsets),
        "counts": ragged.to_lists(np.diff(run_offsets), doc_offsets),
    }
