"""Running aggregates over a whole table, with each task sorting only a bounded block of rows.

Rows are partitioned into blocks by the high bits of an integer key. A window function runs within
each block, and the block totals are aggregated recursively until they fit in a single window. Block
boundaries don't depend on sampling or input partitioning, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.llm.corpus import stored
from packlane.operators.joins import lookup_join_null_safe

BLOCK_BITS = 16


def prefix_sum(
    df: DataFrame,
    value_col: str,
    key: str,
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col``.

    Rows are partitioned by ``within`` and ordered by ``key``, with ``ties`` as tie-breakers.
    """

    def add_null_safe(*terms: Column) -> Column:
        return sum(F.coalesce(term, F.lit(0)) for term in terms)

    return _running_aggregate(
        df, F.sum, add_null_safe, value_col, key, within, ties, _get_key_span(df, key)
    )


def count_before(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add ``before``, the zero-based row number when sorted by ``order_by`` columns of any type."""
    # The ids are increasing but not consecutive. Materialize them so task retries can't alter them.
    indexed = stored(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    return prefix_sum(indexed.withColumn("_one", F.lit(1)), "_one", "_place").drop(
        "_one", "_place"
    )


def previous_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``before``, the next smaller key, or null for the smallest. Keys must be distinct."""
    return _running_aggregate(
        df, F.max, F.coalesce, key, key, (), (), _get_key_span(df, key)
    )


def _get_key_span(df: DataFrame, key: str) -> int:
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return 0 if min_key is None else max_key - min_key


def _running_aggregate(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    combine: Callable[..., Column],
    value_col: str,
    key: str,
    within: Sequence[str],
    ties: Sequence[str],
    key_span: int,
) -> DataFrame:
    def aggregate_preceding(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(key, *ties)
        return aggregate(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if key_span < 2**BLOCK_BITS:
        return df.withColumn("before", combine(aggregate_preceding(*within)))

    block_cols = [*within, "_block"]
    with_block = df.withColumn("_block", F.shiftright(key, BLOCK_BITS))
    totals = (
        with_block.groupBy(*block_cols)
        .agg(aggregate(value_col))
        .toDF(*within, "_key", "_total")
    )
    prefixes = _running_aggregate(
        totals, aggregate, combine, "_total", "_key", within, (), key_span >> BLOCK_BITS
    )
    prefixes = prefixes.select(*within, "_key", "before").toDF(*block_cols, "_carried")
    joined = lookup_join_null_safe(
        with_block.withColumn("_local", aggregate_preceding(*block_cols)),
        prefixes,
        block_cols,
    )
    return joined.select(
        *df.columns, combine(F.col("_local"), F.col("_carried")).alias("before")
    )
