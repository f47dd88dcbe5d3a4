"""Maintain an existing warehouse: the incremental update cycle, load rollback and compaction."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.functions.times import day_literal
from packlane.model import DIMENSIONS, ENTITIES, LOAD_DATE, ORDERS, Entity
from packlane.operators.arrivals import build_batch
from packlane.operators.key_sets import KeySet
from packlane.operators.versions import loaded_on
from packlane.plans import dimensions, logs, silver
from packlane.plans.elt import DERIVED_TABLES
from packlane.plans.labels import state_label
from packlane.quality.lineage import change_counts, row_counts
from packlane.session import run_concurrently
from packlane.sources.warehouse import BRONZE, TABLES, Warehouse

# Streams would reprocess a compacted raw table in full, and runs count the journal's folders.
COMPACTED_TABLES = tuple(
    name
    for name, spec in TABLES.items()
    if spec.layer != BRONZE and name != "run_journal"
)


def run_cycle(
    spark: SparkSession,
    location: str,
    run_time: datetime,
    raw_by_entity: Mapping[Entity, DataFrame] | None = None,
) -> DataFrame:
    """Merge the new raw rows, revalidate, append to the three logs and update both dimensions.

    ``raw_by_entity`` overrides the warehouse's raw tables. Rerunning an interrupted cycle completes
    it, and rerunning a completed one is a no-op. Returns the resulting ``row_count`` of each table.
    """
    warehouse = Warehouse(spark, location)
    raw_by_entity = raw_by_entity or {
        entity: warehouse.read(entity.raw_table) for entity in ENTITIES
    }
    # The lineage row is written last, so it marks a completed cycle.
    if not logs.is_logged(warehouse["data_lineage"], run_time):
        merge_jobs = [
            partial(silver.take_in, warehouse, *entity_and_df, compact=False)
            for entity_and_df in raw_by_entity.items()
        ]
        run_concurrently(spark, merge_jobs)
        downstream_jobs = [
            partial(silver.rebuild_validated, warehouse),
            partial(logs.detect_in_stored, warehouse, run_time),
            partial(logs.log_stored_exceptions, warehouse, run_time),
            *(
                partial(dimensions.record_changes, warehouse, dim, run_time)
                for dim in DIMENSIONS
            ),
        ]
        run_concurrently(spark, downstream_jobs)
        logs.log_row_count(warehouse, ORDERS.clean_table, run_time)
    return row_counts({name: warehouse.read(name) for name in DERIVED_TABLES})


def refresh(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Apply new loads sequentially to the clean tables and dimensions, and log the lineage.

    Each version of the clean orders table gets one lineage row. Returns the changes per load.
    """
    raw_by_entity = {entity: warehouse.read(entity.raw_table) for entity in ENTITIES}
    for dimension in DIMENSIONS:
        dimensions.update_history(warehouse, dimension, raw_by_entity[dimension.entity])
        warehouse[dimension.table].compact()
    load_changes = silver.refresh_clean_tables(warehouse, raw_by_entity)
    label = state_label([warehouse[ORDERS.clean_table]])
    logs.log_row_count(warehouse, ORDERS.clean_table, run_time, label)
    return load_changes


def revalidate(warehouse: Warehouse, run_time: datetime) -> None:
    """Rebuild the validated and quarantine tables, and log the exceptions.

    Exceptions are logged once per combination of clean orders and customers table versions.
    """
    silver.rebuild_validated(warehouse)
    silver.rebuild_quarantines(warehouse)
    label = state_label(warehouse[name] for name in ("orders_clean", "customers_clean"))
    logs.log_stored_exceptions(warehouse, run_time, label)


def withdraw_load(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Roll back the raw rows loaded on ``load_date``, and restate the silver tables without them.

    The rows move to the ``withdrawn_...`` tables. Logs, feeds and dimensions keep their record of
    what was known at the time. Rerunning an interrupted withdrawal completes it, and withdrawing
    a nonexistent load is a no-op. Returns each silver table's change counts and ``row_count``.
    """
    spark = warehouse.spark
    before_dfs = {name: warehouse.read(name) for name in silver.TABLE_KEYS}
    is_retained = F.col(LOAD_DATE) != day_literal(load_date)
    is_validated = warehouse["events_final"].has(silver.validation_label(warehouse))
    is_validated &= warehouse["events_valid"].has(silver.validation_label(warehouse))
    restated_keys: dict[str, KeySet] = {}

    def restate_entity(entity: Entity) -> bool:
        raw_table = warehouse[entity.raw_table]
        batch = build_batch(loaded_on(raw_table.read(), load_date), entity)
        keys = batch.keys()
        if batch.count:
            label = f"without-{load_date}.raw-{raw_table.version()}"
            warehouse[entity.withdrawn_table].append(batch.rows, label)
            keys = silver.restate_clean(
                warehouse,
                entity,
                load_date,
                raw_table.read().filter(is_retained),
                label,
            )
        restated_keys[entity.clean_table] = keys
        return batch.count > 0

    has_rows_flags = run_concurrently(
        spark, [partial(restate_entity, entity) for entity in ENTITIES]
    )
    # Validated rows are copies of clean rows, unless the validated tables were already stale.
    if is_validated:
        for table, source in silver.VALIDATED_TABLE_SOURCES.items():
            restated_keys[table] = restated_keys[source]
    if affected_entities := [
        entity for entity, has_rows in zip(ENTITIES, has_rows_flags) if has_rows
    ]:
        silver.rebuild_validated(warehouse)
        # Delete from the raw tables last: while they contain the load, a rerun finds pending work.
        run_concurrently(
            spark,
            [
                partial(warehouse[e.raw_table].keep_only, is_retained)
                for e in affected_entities
            ],
        )
    after_dfs = {name: warehouse.read(name) for name in silver.TABLE_KEYS}
    return change_counts(before_dfs, after_dfs, silver.TABLE_KEYS, restated_keys)


def compact_tables(
    warehouse: Warehouse, table_names: Sequence[str] = COMPACTED_TABLES
) -> None:
    """Compact each table that spans multiple folders into a single folder, including the logs."""
    run_concurrently(warehouse.spark, [warehouse[name].compact for name in table_names])
