"""Pipeline runs that build multiple warehouse tables and report on them."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.functions.times import day_literal
from packlane.model import EMPLOYEES, ENTITIES, EVENTS, INVENTORY, ORDERS
from packlane.plans import elt, gold, logs, routine, silver
from packlane.queries.defaults import CYCLE_DAYS, FAULTY_LOAD_DATE, MID_PERIOD, RUN_TIME
from packlane.session import materialize, run_concurrently, create_scratch_folder
from packlane.sources.raw_folder import RawFolder
from packlane.sources.warehouse import Warehouse

_VIEW_SOURCE_ENTITIES = (EVENTS, ORDERS, INVENTORY, EMPLOYEES)


def elt_full_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build every table and view from the staged files and return their row counts."""
    stage = RawFolder(spark, data_dir).stage()
    return elt.run_from_stage(
        spark, stage.location, create_scratch_folder(spark), run_time
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight silver tables and return a reconciliation of dropped rows."""
    return silver.build_silver(
        Warehouse.temporary(spark), RawFolder(spark, data_dir).all_raw()
    )


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load in order into the five clean tables and return change counts per load."""
    return silver.refresh_clean_tables(
        Warehouse.temporary(spark), RawFolder(spark, data_dir).all_raw()
    )


def gold_publish(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write the clean tables and anomaly log, publish all views and return the KPI summary."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    silver.rebuild_all_clean(
        warehouse, {e: folder.raw(e) for e in _VIEW_SOURCE_ENTITIES}
    )
    logs.detect_in_stored(warehouse, run_time)
    gold.publish_gold(warehouse)
    return gold.get_kpi_summary(spark)


def gold_live_views(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Snapshot the same live views at mid-period, after a refresh and after anomaly detection."""
    warehouse = Warehouse.temporary(spark)

    def refresh(folder: RawFolder) -> None:
        tasks = [
            partial(silver.take_in, warehouse, e, folder.raw(e))
            for e in _VIEW_SOURCE_ENTITIES
        ]
        run_concurrently(spark, tasks)

    def snapshot_kpis(label: str) -> DataFrame:
        return materialize(
            gold.get_kpi_summary(spark).select(F.lit(label).alias("reading"), "*")
        )

    refresh(RawFolder(spark, data_dir, through=MID_PERIOD))
    logs.detect_in_stored(warehouse, datetime.combine(MID_PERIOD, time()))
    gold.serve_views(warehouse)
    published = snapshot_kpis("published")
    refresh(RawFolder(spark, data_dir))
    refreshed = snapshot_kpis("refreshed")
    logs.detect_in_stored(warehouse, run_time)
    return published.union(refreshed).union(snapshot_kpis("detected"))


def elt_routine_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a maintenance cycle on each of ``CYCLE_DAYS`` and return table row counts per cycle."""
    location = create_scratch_folder(spark)

    def run_cycle(day: date) -> DataFrame:
        folder = RawFolder(
            spark, data_dir, through=None if day == CYCLE_DAYS[-1] else day
        )
        counts = routine.run_cycle(
            spark, location, datetime.combine(day, time()), folder.all_raw()
        )
        return counts.select(day_literal(day).alias("run_date"), "*")

    return reduce(DataFrame.union, map(run_cycle, CYCLE_DAYS))


def elt_withdraw_load(
    spark: SparkSession, data_dir: str, day: date = FAULTY_LOAD_DATE
) -> DataFrame:
    """Write the raw and silver tables, roll back the load for ``day`` and return change counts."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    writes = [
        partial(warehouse.store, entity.raw_table, folder.raw(entity))
        for entity in ENTITIES
    ]
    silver.rebuild_all_clean(
        warehouse, dict(zip(ENTITIES, run_concurrently(spark, writes)))
    )
    silver.rebuild_validated(warehouse)
    return routine.withdraw_load(warehouse, day)
