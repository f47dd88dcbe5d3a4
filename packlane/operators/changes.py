"""Change feeds: the net difference between two snapshots of a keyed table.

A feed contains the table's columns plus ``action`` and ``is_update``. A new key produces an INSERT
and a removed key a DELETE. An update produces a DELETE of the old row and an INSERT of the new one,
both flagged ``is_update``. Applying the deletes and inserts to the old snapshot yields the new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.model import LOAD_DATE, Entity
from packlane.operators.joins import lookup_join_null_safe
from packlane.operators.versions import (
    PREVIOUS,
    loaded_after,
    loaded_through,
    get_latest_records_by_load,
    get_superseding_records,
)

INSERT = "INSERT"
DELETE = "DELETE"


def _build_change_feed(
    df: DataFrame, old: Column, new: Column, *extra_cols: str
) -> DataFrame:
    changed_df = df.select(*extra_cols, old.alias("old"), new.alias("new")).filter(
        "NOT (old <=> new)"
    )
    images_df = changed_df.selectExpr(
        *extra_cols,
        f"explode(map('{DELETE}', old, '{INSERT}', new)) AS (action, image)",
        "old IS NOT NULL AND new IS NOT NULL AS is_update",
    )
    return images_df.filter("image IS NOT NULL").select(
        *extra_cols, "image.*", "action", "is_update"
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``old`` and ``new`` row for each key that differs between two snapshots.

    A missing row is null. Both snapshots must have one row per key. Key matching is null-safe.
    """
    before_df = old_df.select(*key, F.struct(*new_df.columns).alias("old"))
    after_df = new_df.select(*key, F.struct(*new_df.columns).alias("new"))
    joined_df = lookup_join_null_safe(before_df, after_df, list(key), "full")
    return joined_df.select("old", "new").filter("NOT (old <=> new)")


def snapshot_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the change feed between two snapshots with unique keys, using null-safe matching."""
    return _build_change_feed(
        diff_snapshots(old_df, new_df, key), F.col("old"), F.col("new")
    )


def changes_by_load(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute the clean table's change feed for every load, with ``load_date``, in one pass."""
    clean_row = entity.row_if_clean()
    load_window = Window.partitionBy(*entity.key).orderBy(LOAD_DATE)
    return _build_change_feed(
        get_latest_records_by_load(raw_df, entity),
        F.lag(clean_row).over(load_window),
        clean_row,
        LOAD_DATE,
    )


def single_version_changes(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Compute :func:`changes_by_load` without a shuffle, for keys that have a single raw row."""
    insert_exprs = (f"'{INSERT}' AS action", "FALSE AS is_update")
    return raw_df.filter(entity.is_clean()).selectExpr(
        LOAD_DATE, *entity.columns, *insert_exprs
    )


def upsert_changes(superseding_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the clean table's change feed for an upsert.

    ``superseding_df`` is the output of :func:`~packlane.operators.versions.get_superseding_records`.
    """
    return _build_change_feed(superseding_df, F.col(PREVIOUS), entity.row_if_clean())


def changes_since(raw_df: DataFrame, entity: Entity, day: date) -> DataFrame:
    """Return the clean table's change feed from its state on ``day`` to its state after all loads.

    Each raw row is read and shuffled once, and the full new snapshot is never built.
    """
    superseding_df = get_superseding_records(
        loaded_through(raw_df, day), loaded_after(raw_df, day), entity
    )
    return upsert_changes(superseding_df, entity)


def get_upserts(feed_df: DataFrame) -> DataFrame:
    """Return the inserted and updated rows of a change feed, with their new values."""
    return feed_df.filter(F.col("action") == INSERT)


def net_counts(feed_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the net row count change (``weight``) grouped by ``columns``, omitting zeros.

    An update that does not change ``columns`` cancels out, so consumers skip it.
    """
    weight = F.sum(F.when(F.col("action") == INSERT, 1).otherwise(-1)).alias("weight")
    return feed_df.groupBy(*columns).agg(weight).filter("weight != 0")
