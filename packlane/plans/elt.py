"""Run the full pipeline from the stage or from raw tables. An interrupted run resumes on restart.

Every table that a run writes is tagged with the run's label, so the tables themselves are the
durable record of progress. ``run_journal`` records which tables each attempt planned to write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.model import DIMENSIONS, ENTITIES, ORDERS, Dimension, Entity
from packlane.plans import bronze, dimensions, gold, logs, silver
from packlane.plans.labels import run_label
from packlane.quality.anomalies import find_anomalies
from packlane.quality.exceptions import find_exceptions
from packlane.quality.flow_checks import broken_flows
from packlane.quality.lineage import lineage_entry, row_counts
from packlane.session import MAX_CONCURRENT_JOBS, run_concurrently
from packlane.sources.stage import open_stage
from packlane.sources.warehouse import TABLES, Warehouse

RAW_TABLES = tuple(entity.raw_table for entity in ENTITIES)
DERIVED_TABLES = (
    *silver.TABLE_KEYS,
    "anomaly_log",
    "exception_log",
    "data_lineage",
    *(dimension.table for dimension in DIMENSIONS),
)

_DONE_MARKER = ".done"


def run_from_stage(
    spark: SparkSession, stage_location: str, output_location: str, run_time: datetime
) -> DataFrame:
    """Rebuild the entire warehouse from the staged files, overwriting its existing contents.

    Returns the layer and row count of each table and view.
    """
    warehouse = Warehouse(spark, output_location)
    journal = warehouse["run_journal"]
    completed_builds = sum(label.endswith(_DONE_MARKER) for label in journal.labels())
    run = _PipelineRun(
        warehouse,
        run_time,
        f"{run_label(run_time)}-build-{completed_builds + 1}",
        afresh=True,
    )
    object_names = (*RAW_TABLES, *DERIVED_TABLES, *gold.VIEWS)

    run.begin_attempt((*RAW_TABLES, *DERIVED_TABLES))
    bronze.reload_stage(warehouse, open_stage(spark, stage_location), run.label)
    run.write_derived_tables(
        {entity: warehouse.read(entity.raw_table) for entity in ENTITIES}
    )
    gold.publish_gold(warehouse)
    journal.append(journal.empty(), run.label + _DONE_MARKER)

    layer_by_name = F.map_from_arrays(
        F.lit(list(object_names)), F.lit([TABLES[name].layer for name in object_names])
    )
    return row_counts({name: warehouse.read(name) for name in object_names}).select(
        layer_by_name[F.col("table_name")].alias("layer"),
        F.col("table_name").alias("object_name"),
        "row_count",
    )


def run_from_raw(
    warehouse: Warehouse,
    raw_by_entity: Mapping[Entity, DataFrame],
    run_time: datetime,
    at_once: int = MAX_CONCURRENT_JOBS,
) -> DataFrame:
    """Rebuild the silver tables, append to the logs and update the dimensions.

    A rerun with the same ``run_time`` writes only the pending tables. ``at_once`` limits
    concurrency; with ``at_once=1``, tables are written sequentially in ``DERIVED_TABLES`` order.
    Returns each table's row count and the attempt that completed it.
    """
    run = _PipelineRun(warehouse, run_time, run_label(run_time), at_once=at_once)
    run.begin_attempt(DERIVED_TABLES)
    run.write_derived_tables(raw_by_entity)

    attempts = warehouse.read("run_journal").filter(F.col("run") == run.label)
    final_attempts = attempts.groupBy("table_name").agg(
        F.max("attempt").alias("finished_in")
    )
    table_counts = row_counts({name: warehouse.read(name) for name in DERIVED_TABLES})
    return final_attempts.join(table_counts, "table_name", "right")


@dataclass(frozen=True)
class _PipelineRun:
    """A single pipeline run. If ``afresh`` is set, logs and dimensions are rebuilt from scratch."""

    warehouse: Warehouse
    time: datetime
    label: str
    afresh: bool = False
    at_once: int = MAX_CONCURRENT_JOBS

    def begin_attempt(self, table_names: Sequence[str]) -> None:
        journal = self.warehouse["run_journal"]
        prefix = f"{self.label}.attempt-"
        attempt = 1 + sum(label.startswith(prefix) for label in journal.labels())
        pending_tables = [
            name for name in table_names if not self.warehouse[name].has(self.label)
        ]
        entries = self.warehouse.spark.range(1, numPartitions=1).select(
            F.lit(self.label).alias("run"),
            F.lit(attempt).alias("attempt"),
            F.explode(F.lit(pending_tables).cast("array<string>")).alias("table_name"),
        )
        journal.append(entries, f"{prefix}{attempt}")

    def write_derived_tables(self, raw_by_entity: Mapping[Entity, DataFrame]) -> None:
        cleaning_jobs = [
            partial(
                silver.rebuild_clean,
                self.warehouse,
                entity,
                raw_by_entity[entity],
                self.label,
            )
            for entity in ENTITIES
        ]
        downstream_jobs = [
            partial(silver.rebuild_validated, self.warehouse, self.label),
            self._log_anomalies,
            self._log_exceptions,
            self._log_lineage,
            *(partial(self._write_dimension, dimension) for dimension in DIMENSIONS),
        ]
        for independent_jobs in (cleaning_jobs, downstream_jobs):
            run_concurrently(self.warehouse.spark, independent_jobs, self.at_once)

    def _log_anomalies(self) -> None:
        read = self.warehouse.read
        broken_flows_df = broken_flows(read("events_clean"))
        anomalies = find_anomalies(
            read("orders_clean"), read("inventory_clean"), broken_flows_df, self.time
        )
        self._log("anomaly_log", anomalies)

    def _log_exceptions(self) -> None:
        latest_orders = silver.read_latest_records(self.warehouse, ORDERS)
        customers = self.warehouse.read("customers_clean")
        self._log("exception_log", find_exceptions(latest_orders, customers, self.time))

    def _log_lineage(self) -> None:
        orders = self.warehouse.read(ORDERS.clean_table)
        self._log("data_lineage", lineage_entry(ORDERS.clean_table, orders, self.time))

    def _log(self, table_name: str, entries: DataFrame) -> None:
        if self.afresh:
            self.warehouse[table_name].replace(entries, self.label)
        else:
            logs.append_once(self.warehouse[table_name], entries, self.time)

    def _write_dimension(self, dimension: Dimension) -> None:
        clean_df = self.warehouse.read(dimension.entity.clean_table)
        run_date = self.time.date()
        if self.afresh or not self.warehouse[dimension.table].exists():
            dimensions.initialize_dimension(
                self.warehouse, dimension, clean_df, run_date, self.label
            )
        else:
            dimensions.merge_snapshot(self.warehouse, dimension, run_date, self.label)
