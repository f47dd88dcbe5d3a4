"""Skew-tolerant lookup joins.

Spark broadcasts the smaller side if its measured size is small enough. Otherwise, adaptive query
execution (AQE) splits a skewed partition across tasks, but only if the join does not share its
shuffles with another operator. A join that shares its partitioning with an upstream deduplication
or a downstream aggregation silently leaves the hot key in one task. These joins avoid both cases.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 * 2**20

# Estimated size of a row with a few numeric columns in a broadcast hash table.
_BYTES_PER_ROW = 80


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with few rows per key.

    Null keys never match. ``where`` is an additional join condition that may reference both sides.
    """
    right_key = f"_other_{key}"
    # greatest(k, k) equals k, but stops the planner from reusing a partitioning on k.
    condition = F.expr(f"greatest({key}, {key}) = greatest({right_key}, {right_key})")
    if how in ("inner", "left_semi"):
        rows = rows.filter(f"{key} IS NOT NULL")
    lookup_df = lookup_df.filter(f"{key} IS NOT NULL").withColumnRenamed(key, right_key)
    return rows.join(
        lookup_df, condition if where is None else condition & where, how
    ).drop(right_key)


def lookup_join_null_safe(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join`, but on a composite key and with null-safe equality."""
    right_keys = {name: f"_other_{name}" for name in key}
    conditions = [
        F.expr(f"{name} <=> {right_key}") for name, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(right_keys), reduce(and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def max_broadcast_rows() -> int:
    """Return the maximum number of narrow rows that fit within the broadcast limit."""
    return MAX_BROADCAST_BYTES // _BYTES_PER_ROW


def fits_broadcast(at_most: int, text_bytes: int = 0) -> bool:
    """Return whether ``at_most`` narrow rows plus ``text_bytes`` of total text can be broadcast."""
    return at_most * _BYTES_PER_ROW + text_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, at_most: int, text_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if their row count and text size fit the limit.

    Without the hint, Spark only detects that this side is small after shuffling the other side.
    """
    return F.broadcast(rows) if fits_broadcast(at_most, text_bytes) else rows
