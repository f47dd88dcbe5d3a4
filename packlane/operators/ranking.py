"""Ranking and id generation without sorting a whole table or a skewed group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.operators.joins import lookup_join

NUM_ID_BUCKETS = 8192


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their row number in ``place``.

    ``order`` lists SQL sort expressions. Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so each task emits at most ``n`` rows per group regardless of the group's size.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order)})"
    return df.withColumn("place", F.expr(row_number_expr)).filter(f"place <= {n}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return top_n_per_group(df, group_cols, order, 1).drop("place")


def preview(df: DataFrame, key: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows by ``key``, nulls last. Deterministic, unlike a bare limit."""
    return df.orderBy(*map(F.asc_nulls_last, key)).limit(n)


def rank_descending(df: DataFrame, score_col: str) -> DataFrame:
    """Add ``rank``, ``all_rows`` (total row count) and ``all_scores`` (sum of scores).

    The rank is 1 plus the number of rows with a higher score. Only distinct scores are sorted, so
    use this for low-cardinality scores, such as counts (n items give fewer than sqrt(2n) distinct
    counts) or rounded measures.
    """
    counts_df = df.groupBy(score_col).agg(F.count("*").alias("tally"))
    desc_window = Window.orderBy(F.desc(score_col))
    unbounded_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranks_df = counts_df.select(
        score_col,
        (F.sum("tally").over(desc_window) - F.col("tally") + 1).alias("rank"),
        F.sum("tally").over(unbounded_window).alias("all_rows"),
        F.sum(F.col("tally") * F.col(score_col))
        .over(unbounded_window)
        .alias("all_scores"),
    )
    return lookup_join(df, ranks_df, score_col)


def generate_unique_id(key_cols: Sequence[str], above: int = 0) -> Column:
    """Return a window expression that assigns each row a unique id greater than ``above``.

    Rows are hashed into buckets by ``key_cols``, and bucket i assigns ids from offset i with a
    stride of ``NUM_ID_BUCKETS``. This needs one shuffle and no global sort, leaves only small gaps,
    and is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(NUM_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)).cast("long")
        - 1
    )
    return row_index * NUM_ID_BUCKETS + bucket + (above + 1)
