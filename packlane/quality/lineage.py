"""Row count metrics for tracking table growth and reconciling dropped rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import start_of_day, time_literal
from packlane.model import LOAD_DATE, Entity
from packlane.operators.changes import diff_snapshots
from packlane.operators.key_sets import KeySet
from packlane.operators.spreading import spread
from packlane.operators.versions import build_validity_history


class TableStages(NamedTuple):
    """A table's rows at three stages: on input, after deduplication and after validation."""

    delivered: DataFrame
    checked: DataFrame
    kept: DataFrame


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each ``table_name`` with its ``row_count``, which is 0 for an empty table."""
    return _count_rows_by_measure(
        {name: {"row_count": df} for name, df in tables.items()}
    )


def reconcile_row_counts(stages_by_table: Mapping[str, TableStages]) -> DataFrame:
    """Split ``rows_in`` into ``rows_superseded``, ``rows_rejected`` and ``rows_out`` per table."""
    return _count_rows_by_measure(
        {name: stages._asdict() for name, stages in stages_by_table.items()}
    ).selectExpr(
        "table_name",
        "delivered AS rows_in",
        "delivered - checked AS rows_superseded",
        "checked - kept AS rows_rejected",
        "kept AS rows_out",
    )


def change_counts(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    restated_keys: Mapping[str, KeySet] | None = None,
) -> DataFrame:
    """Return each table's ``inserted``, ``updated`` and ``deleted`` key counts and ``row_count``.

    If ``restated_keys`` lists all of a table's keys whose values may differ, only those rows are
    compared in full. For the remaining rows, only the key columns are shuffled.
    """

    def classify_changes(name: str) -> DataFrame:
        old = before[name]
        new = after[name]
        key = keys[name]
        if name not in (restated_keys or {}):
            change_type = (
                "IF(old IS NULL, 'inserted', IF(new IS NULL, 'deleted', 'updated'))"
            )
            return diff_snapshots(old, new, key).selectExpr(change_type)
        diff = diff_snapshots(
            restated_keys[name].pick(old), restated_keys[name].pick(new), key
        )
        updates = diff.filter("old IS NOT NULL AND new IS NOT NULL").select(
            F.lit("updated")
        )
        signed_keys = old.select(*key, F.lit(-1).alias("gain")).union(
            new.select(*key, F.lit(1))
        )
        deltas = (
            spread(signed_keys, signed_keys.count(), *key)
            .groupBy(*key)
            .agg(F.sum("gain").alias("gain"))
        )
        inserts_and_deletes = deltas.filter("gain != 0").selectExpr(
            "IF(gain > 0, 'inserted', 'deleted')"
        )
        return updates.union(inserts_and_deletes)

    tagged = {
        name: classify_changes(name).union(after[name].select(F.lit("row_count")))
        for name in keys
    }
    return _pivot_measure_counts(
        tagged, ["inserted", "updated", "deleted", "row_count"]
    )


def _count_rows_by_measure(tables: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Count rows per table and measure in a single stage, returning one column per measure."""
    tagged = {
        name: reduce(
            DataFrame.union,
            (df.select(F.lit(measure)) for measure, df in measures.items()),
        )
        for name, measures in tables.items()
    }
    return _pivot_measure_counts(
        tagged,
        list(
            dict.fromkeys(
                measure for measures in tables.values() for measure in measures
            )
        ),
    )


def _pivot_measure_counts(
    tagged: Mapping[str, DataFrame], measures: Sequence[str]
) -> DataFrame:
    """Pivot each table's single column of measure names into one count column per measure."""
    named_dfs = [df.select(F.lit(name), "*") for name, df in tagged.items()]
    one_row = named_dfs[0].sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(F.explode(F.lit(list(tagged))), F.lit(None))
    return (
        reduce(DataFrame.union, [*named_dfs, placeholders])
        .toDF("table_name", "measure")
        .groupBy("table_name")
        .agg(
            *(
                F.count_if(F.col("measure") == measure).alias(measure)
                for measure in measures
            )
        )
    )


def lineage_entry(table_name: str, df: DataFrame, load_time: datetime) -> DataFrame:
    """Return a lineage row recording a table's current row count."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        time_literal(load_time).alias("load_time"),
        F.count("*").alias("records_loaded"),
    )


def lineage_by_load(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one lineage row per load, with the clean table's row count after that load."""
    deltas = build_validity_history(raw, entity.narrowed()).selectExpr(
        f"stack(2, valid_from, 1, valid_to, -1) AS ({LOAD_DATE}, growth)"
    )
    placeholders = raw.select(LOAD_DATE, F.lit(0).alias("growth"))
    deltas_by_load = (
        deltas.filter(F.isnotnull(LOAD_DATE))
        .unionByName(placeholders)
        .groupBy(F.lit(entity.clean_table).alias("table_name"), LOAD_DATE)
        .agg(F.sum("growth").alias("growth"))
    )
    # The single window partition is small: one row per load.
    row_count = F.sum("growth").over(
        Window.partitionBy("table_name").orderBy(LOAD_DATE)
    )
    load_time = start_of_day(F.col(LOAD_DATE)).alias("load_time")
    return deltas_by_load.select(
        "table_name", load_time, row_count.alias("records_loaded")
    )
