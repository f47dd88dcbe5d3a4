"""Read and write a training corpus as token ids packed into Simple-8b words.

The files use Parquet so that Spark can commit them safely on any storage. Read in part-number
order, they contain one row per document, sorted by ascending ``doc_id``:

- ``doc_id``;
- ``shard``: the partition id of the writing task, and ``position``: the row's token offset in it;
- ``n_tokens``: the document's token count, including the EOS token;
- ``words``: the token ids as little-endian 64-bit words, see :mod:`packlane.llm.simple8b`;
- ``block_offsets``: the starting word offset of each block of ``BLOCK_IDS`` token ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.llm import encoding, ragged, simple8b
from packlane.llm.corpus import stored, texts
from packlane.llm.running import prefix_sum
from packlane.llm.tasks import Columns, map_blocks, map_tasks
from packlane.operators.joins import broadcast_if_small

BLOCK_IDS = 256

FILE_SCHEMA = "doc_id long, shard long, position long, n_tokens long, words binary, block_offsets array<int>"

# Packing and unpacking are fastest on chunks of ids that fit in the CPU cache.
_IDS_PER_CALL = 2**17


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, eos_id: int) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the ids to the new directory ``path``.

    A null or empty text produces only the EOS token, and very long texts are written in full. All
    rows are written, including duplicates: rows with the same ``doc_id`` are ordered by text hash,
    and null ids sort first. Other columns are ignored, and empty input produces a directory with
    no rows. Fails if ``path`` already exists.
    """
    tokenizer_definition = encoding.read_tokenizer(tokenizer_file)

    def pack_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokens_written = 0
        for block in blocks:
            ids, offsets = encoding.encode(tokenizer_definition, block["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            boundaries = ragged.run_offsets(offsets[1:] // _IDS_PER_CALL)
            for start, end in zip(boundaries, boundaries[1:]):
                yield {
                    "doc_id": block["doc_id"][start:end],
                    "shard": block["shard"][start:end],
                    "position": tokens_written + offsets[start:end],
                    **_pack_tokens(
                        ids[offsets[start] : offsets[end]],
                        np.diff(offsets[start : end + 1]),
                    ),
                }
            tokens_written += len(ids)

    # Sort before tokenizing, because sampling the range boundaries reads the input a second time.
    sharded = _range_partition_by_id(texts(docs)).withColumn(
        "shard", F.spark_partition_id().cast("long")
    )
    packed = map_tasks(sharded, pack_shard, FILE_SCHEMA, encoding.BLOCK_BYTES)
    packed.write.parquet(path, compression="none")


def _range_partition_by_id(df: DataFrame) -> DataFrame:
    """Range-partition and sort the rows by ``doc_id``.

    A partition boundary may fall between rows with the same id, and even between identical rows
    read by different tasks. This prevents skew from hot or null ids.
    """
    keyed_df = df.withColumns(
        {"digest": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange("doc_id", "digest", "origin")
    return partitioned_df.sortWithinPartitions("doc_id", "digest").select(*df.columns)


def _pack_tokens(ids: np.ndarray, lengths: np.ndarray) -> Columns:
    block_counts = -(-lengths // BLOCK_IDS)
    first_block = ragged.lengths_to_offsets(block_counts)
    starts = np.repeat(ragged.lengths_to_offsets(lengths)[:-1], block_counts)
    starts += BLOCK_IDS * ragged.concat_ranges(0, block_counts)
    words, block_offsets = simple8b.pack(ids, np.append(starts, len(ids)))
    first_word = block_offsets[first_block]
    relative_offsets = block_offsets[:-1] - np.repeat(first_word[:-1], block_counts)
    return {
        "n_tokens": lengths,
        "words": ragged.to_binary(words.astype("<u8", copy=False), first_word),
        "block_offsets": ragged.to_lists(relative_offsets, first_block),
    }


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the total token count of all preceding documents. ``ids`` is a binary column of
    little-endian unsigned 32-bit integers. The token data is not shuffled.
    """
    packed = spark.read.schema(FILE_SCHEMA).parquet(path)
    shard_sizes = stored(packed.groupBy("shard").agg(F.sum("n_tokens").alias("size")))
    shard_starts = prefix_sum(shard_sizes, "size", "shard").select("shard", "before")
    with_offsets = packed.join(
        broadcast_if_small(shard_starts, shard_sizes.count()), "shard"
    ).selectExpr("doc_id", "before + position AS start", "n_tokens", "words")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_blocks(with_offsets, _unpack_tokens, schema, 2 * _IDS_PER_CALL)


def _unpack_tokens(block: pa.RecordBatch) -> Columns:
    ids = simple8b.unpack(ragged.from_binary(block["words"], "<u8")[0]).astype("<u4")
    offsets = ragged.lengths_to_offsets(block["n_tokens"].to_numpy())
    if offsets[-1] != len(ids):
        raise ValueError(
            f"Damaged token file: {len(ids)} ids where {offsets[-1]} were written."
        )
    passthrough_columns = {
        name: block[name] for name in ("doc_id", "start", "n_tokens")
    }
    return {**passthrough_columns, "ids": ragged.to_binary(ids, offsets)}


def decode_token_slice(
    words: bytes, block_offsets: Sequence[int], start: int, end: int
) -> np.ndarray:
    """Return the token ids in ``[start, end)`` of a stored row, decoding only the blocks needed."""
    packed = np.frombuffer(words, "<u8")
    bounds = [*block_offsets, len(packed)]
    start_block, end_block = (
        min(n, len(block_offsets)) for n in (start // BLOCK_IDS, -(-end // BLOCK_IDS))
    )
    ids = simple8b.unpack(packed[bounds[start_block] : bounds[end_block]])
    return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]
