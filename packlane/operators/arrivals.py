"""Batches of incoming raw rows, with statistics that limit how much existing data a merge touches."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from packlane.model import LOAD_DATE, Entity
from packlane.operators.joins import fits_broadcast
from packlane.operators.key_sets import KeySet
from packlane.operators.versions import IS_NEW, loaded_on, get_superseding_records


@dataclass(frozen=True)
class RawBatch:
    """An entity's raw ``rows``, their ``count`` and the min/max ``span`` of the first key column."""

    entity: Entity
    rows: DataFrame
    count: int
    span: tuple[int, int] | None

    def keys(self) -> KeySet:
        return KeySet(self.rows.select(*self.entity.key), self.count, self.span)

    def winning_against(self, existing_df: DataFrame) -> DataFrame:
        """Apply :func:`~packlane.operators.versions.get_superseding_records` to this batch.

        In a large batch, rows whose key is new and occurs only once are accepted without a shuffle.
        """
        if fits_broadcast(self.count):
            return get_superseding_records(
                self.keys().pick(existing_df), self.rows, self.entity
            )
        conflicts = self.keys().contested_in(existing_df)
        if not fits_broadcast(conflicts.at_most):
            return get_superseding_records(
                conflicts.pick_in_passes(existing_df), self.rows, self.entity
            )
        superseding_df = get_superseding_records(
            conflicts.pick(existing_df), conflicts.pick(self.rows), self.entity
        )
        inserts_df = conflicts.leave_out(self.rows).select(
            *self.entity.columns, LOAD_DATE
        )
        return superseding_df.unionByName(
            inserts_df.withColumn(IS_NEW, F.lit(True)), allowMissingColumns=True
        )


def build_batch(raw_df: DataFrame, entity: Entity) -> RawBatch:
    return _batch_from_stats(
        raw_df, entity, raw_df.agg(*_batch_stat_columns(entity)).first()
    )


def build_batches_by_load(raw_df: DataFrame, entity: Entity) -> dict[date, RawBatch]:
    """Return one batch per load date, oldest first, computing all statistics in one aggregation."""
    load_stats = sorted(
        raw_df.groupBy(LOAD_DATE).agg(*_batch_stat_columns(entity)).collect()
    )
    return {
        stats[LOAD_DATE]: _batch_from_stats(
            loaded_on(raw_df, stats[LOAD_DATE]), entity, stats
        )
        for stats in load_stats
    }


def _batch_stat_columns(entity: Entity) -> list[Column]:
    key_col = entity.key[0]
    return [
        F.count("*").alias("rows"),
        F.min(key_col).alias("low"),
        F.max(key_col).alias("high"),
    ]


def _batch_from_stats(df: DataFrame, entity: Entity, stats: Row) -> RawBatch:
    key_range = None if stats.low is None else (stats.low, stats.high)
    return RawBatch(entity, df, stats.rows, key_range)
