"""Order-dependent operations within groups, with skewed groups split into slices.

A window or ordered aggregation sorts each group in a single task. This module samples about one
row in ``rows_per_slice`` by hash. A group with several sampled rows is range-partitioned at those
boundaries into consecutive slices that are sorted by different tasks. Boundaries follow the data
distribution, so slices are balanced whether a group's rows span months or share one timestamp.
All rows are processed, and the result does not depend on the boundaries.

``order`` lists the sort columns (ascending, nulls last). The last must uniquely identify the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from packlane.operators.joins import lookup_join_null_safe

ROWS_PER_SLICE = 100_000

_SEARCH_STEPS = 14
_MAX_CUTS = 2**_SEARCH_STEPS - 1


def position(order: Sequence[str]) -> Column:
    """Return a struct sort key equivalent to sorting by the ``order`` columns, nulls last."""
    return F.expr(f"struct({_sort_fields(order)})")


def assign_slices(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add ``slice``, the zero-based slice index within a skewed group, or null in other groups."""
    return _with_slice_index(
        rows,
        _compute_slice_boundaries(rows, group_col, order, rows_per_slice),
        order,
        "left",
    ).drop("cuts")


def slice_window(group_cols: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by group and slice, and sorted by ``order``."""
    return Window.partitionBy(*group_cols, "slice").orderBy(
        *map(F.asc_nulls_last, order)
    )


def with_lead_columns(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Add ``slice``, and ``next_<column>`` columns with the values of the next row in the group.

    The lead columns are null for a group's last row. The row after a slice's last row is the next
    boundary row itself, so a single shuffle is enough.
    """
    boundaries_df = _compute_slice_boundaries(rows, group_col, order, rows_per_slice)
    sliced_df = _with_slice_index(rows, boundaries_df, order, "left").withColumn(
        "next_cut", F.get("cuts", "slice")
    )

    def build_lead_column(name: str) -> Column:
        lead = F.expr(f"lead({name}, 1, next_cut.{name})")
        return lead.over(slice_window([group_col], order)).alias(f"next_{name}")

    value_cols = [name for name in rows.columns if name != group_col]
    return sliced_df.select(*rows.columns, "slice", *map(build_lead_column, value_cols))


def concat_ordered_text(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    text: str,
    separator: str,
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Return one row per group, with its ``text`` values concatenated in order.

    Skewed groups are concatenated per slice first. Only these partial results are combined in a
    single task, which is unavoidable to produce one value.
    """

    def concat_sorted(sort_cols: Sequence[str]) -> Column:
        entries = F.expr(
            f"sort_array(collect_list(struct({_sort_fields(sort_cols)}, {text})))"
        )
        return F.array_join(entries[text], separator).alias(text)

    rows = rows.select(group_col, *order, text)
    boundaries_df = _compute_slice_boundaries(rows, group_col, order, rows_per_slice)
    # Repartition first: partial aggregation into lists would not reduce the shuffle size.
    unskewed_df = lookup_join_null_safe(
        rows, boundaries_df, [group_col], "left_anti"
    ).repartition(group_col)
    skewed_df = (
        _with_slice_index(rows, boundaries_df, order, "inner")
        .drop("cuts")
        .repartition(group_col, "slice")
    )
    slice_text_df = skewed_df.groupBy(group_col, "slice").agg(concat_sorted(order))
    unskewed_text_df = unskewed_df.groupBy(group_col).agg(concat_sorted(order))
    return unskewed_text_df.unionByName(
        slice_text_df.groupBy(group_col).agg(concat_sorted(["slice"]))
    )


def _sort_fields(order: Sequence[str]) -> str:
    fields = (
        f"{name} IS NULL AS no_{i}, {name} AS by_{i}" for i, name in enumerate(order)
    )
    return ", ".join(fields)


def _compute_slice_boundaries(
    rows: DataFrame, group_col: str, order: Sequence[str], rows_per_slice: int | None
) -> DataFrame:
    """Return the sorted rows that start a new slice in each skewed group, with sort key ``at``.

    Only groups with several sampled rows get boundaries, so small groups do not count towards the
    overall limit of ``_MAX_CUTS``, which bounds the broadcast size. If the skewed groups would need
    more boundaries than that, their slices grow evenly instead.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64(order[-1]), 1)
    sampled_df = rows.filter(
        sample_hash <= (2**63 - 1) // (rows_per_slice or ROWS_PER_SLICE)
    )
    boundary = F.struct(position(order).alias("at"), *rows.columns)
    boundaries_df = (
        sampled_df.withColumn(
            "_drawn", F.count("*").over(Window.partitionBy(group_col))
        )
        .filter("_drawn > 1")
        .orderBy(sample_hash)
        .limit(_MAX_CUTS)
        .groupBy(group_col)
        .agg(F.sort_array(F.collect_list(boundary)).alias("cuts"))
    )
    return F.broadcast(boundaries_df)


def _with_slice_index(
    rows: DataFrame, boundaries_df: DataFrame, order: Sequence[str], how: str
) -> DataFrame:
    """Join the boundaries and set ``slice`` to the number at or before each row (binary search)."""
    sliced_df = lookup_join_null_safe(
        rows, boundaries_df, boundaries_df.columns[:1], how
    ).withColumns(
        {"_at": position(order), "slice": F.expr("IF(cuts IS NULL, NULL, 0)")}
    )
    for step in (2**bit for bit in reversed(range(_SEARCH_STEPS))):
        slice_expr = (
            f"IF(get(cuts, slice + {step - 1}).at <= _at, slice + {step}, slice)"
        )
        sliced_df = sliced_df.withColumn("slice", F.expr(slice_expr))
    return sliced_df.drop("_at")
