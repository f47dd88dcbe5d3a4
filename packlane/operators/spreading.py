"""Partition sizing based on row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, count: int, *key: str) -> DataFrame:
    """Repartition about ``count`` rows for a window or aggregation over an unskewed ``key``.

    Adaptive query execution sizes partitions by compressed bytes. That gives each task many
    millions of narrow rows, which take far more memory once they are sorted or hashed.
    """
    num_partitions = -(-count // ROWS_PER_TASK)
    is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, *key) if is_large else rows
