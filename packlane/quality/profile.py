"""Column profiling for initial exploration of source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.functions.sketches import MAX_PARTIAL_SKETCHES, distinct_sketch


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column.

    Runs in a single scan, with each task emitting one fixed-size HLL sketch per column.
    """
    columns = [F.col(name) for name in df.columns]
    totals = df.coalesce(MAX_PARTIAL_SKETCHES).agg(
        F.count("*").alias("row_count"),
        F.lit(df.columns).alias("column_name"),
        F.array(*map(F.count, columns)).alias("filled"),
        F.array(*map(distinct_sketch, columns)).alias("sketch"),
    )
    per_column = totals.selectExpr(
        "row_count", "inline(arrays_zip(column_name, filled, sketch))"
    )
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
