"""Helpers for running NumPy code in Spark tasks on Arrow blocks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from packlane.llm import ragged
from packlane.session import create_scratch_folder
from packlane.sources.files import write_bytes

Columns = Mapping[str, np.ndarray | pa.Array | list]
BlockFunction = Callable[[pa.RecordBatch], Columns]
TaskFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

BLOCK_BYTES = 2 * 2**20

_ROW_BYTES = 32
_shipped_app_ids: set[str] = set()
_ship_library_lock = Lock()


def map_blocks(
    df: DataFrame, func: BlockFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``func`` to blocks of about ``block_bytes``, or of one row if that row is larger."""
    return map_tasks(df, lambda blocks: map(func, blocks), schema, block_bytes)


def map_tasks(
    df: DataFrame, func: TaskFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like :func:`map_blocks`, but ``func`` receives an iterator over all of a task's blocks."""
    return _map_batches(
        df, lambda batches: func(split_into_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    group_col: str,
    func: BlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of complete groups, sorted by the integer column ``group_col``.

    Small groups are batched into one call. The caller must keep group sizes bounded.
    """
    partitioned_df = df.repartition(group_col).sortWithinPartitions(group_col)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            func,
            _align_blocks_to_groups(split_into_blocks(batches, block_bytes), group_col),
        )

    return _map_batches(partitioned_df, process_partition, schema)


def make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks use to convert named columns to an Arrow table with ``schema``."""
    _ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(
        {f.name: columns[f.name] for f in arrow_schema}, arrow_schema
    )


def _map_batches(df: DataFrame, func: TaskFunction, schema: str) -> DataFrame:
    build_table = make_table_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks of about ``block_bytes`` bytes of text."""
    for batch in filter(len, batches):
        row_sizes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        boundaries = ragged.run_offsets(np.cumsum(row_sizes) // block_bytes)
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _align_blocks_to_groups(
    blocks: Iterator[pa.RecordBatch], group_col: str
) -> Iterator[pa.RecordBatch]:
    """Align blocks to group boundaries, buffering rows since a group may continue in the next block."""
    buffer: list[pa.RecordBatch] = []
    for block in blocks:
        keys = block[group_col].to_numpy()
        group_end = (
            np.searchsorted(keys, buffer[-1][group_col][-1].as_py(), "right")
            if buffer
            else 0
        )
        if buffer and group_end < len(block):
            yield pa.concat_batches([*buffer, block[:group_end]])
            buffer, block = [], block[group_end:]
        buffer.append(block)
    if buffer:
        yield pa.concat_batches(buffer)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _ship_library_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package = Path(__file__).parents[1]
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        archive_path = f"{create_scratch_folder(spark)}/{package.name}-modules.zip"
        write_bytes(spark, archive_path, archive.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
