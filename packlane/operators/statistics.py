"""Exact summary statistics for a few very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.operators.joins import lookup_join_null_safe

_BINS_PER_DOUBLING = 1024


def log_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return a log-scale bin index, non-decreasing in ``value``. Bins widen away from 0."""
    double_value = value.cast("double")
    return F.floor(
        F.signum(double_value) * F.log2(F.abs(double_value) + 1) * bins_per_doubling
    )


def summarize(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Compute the ``count``, ``mean``, exact ``median`` and ``max`` of non-null values per group.

    Spark's ``median`` collects a whole group in one task's memory. This function instead uses a
    histogram with a bounded number of bins to find the one or two bins containing the median, and
    sorts only the distinct values in those bins.
    """
    value = F.col(value_col)
    frequency = F.col("tally")
    value_counts_df = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("tally"))
        .withColumn("bin", log_bin(value, _BINS_PER_DOUBLING))
    )
    histogram_df = value_counts_df.groupBy(*group_cols, "bin").agg(
        F.sum(frequency).alias("in_bin"),
        F.sum(value * frequency).alias("bin_sum"),
        F.max(value).alias("bin_max"),
    )
    group_window = Window.partitionBy(*group_cols)
    histogram_df = histogram_df.withColumns(
        {
            "below_bin": F.sum("in_bin").over(group_window.orderBy("bin"))
            - F.col("in_bin"),
            "count": F.sum("in_bin").over(group_window),
            "sum": F.sum("bin_sum").over(group_window),
            "max": F.max("bin_max").over(group_window),
        }
    )
    median_bins_df = histogram_df.filter(
        _contains_median(F.col("below_bin"), F.col("in_bin"))
    )

    bin_window = Window.partitionBy(*group_cols, "bin").orderBy(value_col)
    median_values_df = (
        lookup_join_null_safe(value_counts_df, median_bins_df, [*group_cols, "bin"])
        .withColumn(
            "below", F.col("below_bin") + F.sum(frequency).over(bin_window) - frequency
        )
        .filter(_contains_median(F.col("below"), frequency))
    )
    return median_values_df.groupBy(*group_cols).agg(
        F.max("count").alias("count"),
        (F.max("sum").cast("double") / F.max("count")).alias("mean"),
        F.avg(value).cast("double").alias("median"),
        F.max("max").cast("double").alias("max"),
    )


def _contains_median(offset: Column, size: Column) -> Column:
    """Return whether the ``size`` sorted values starting at ``offset`` include a middle value."""
    return F.col("count").between(offset * 2, (offset + size) * 2)
