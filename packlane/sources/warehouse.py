"""Warehouse catalog: named tables in bronze, silver and gold layers under one root folder."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from packlane.model import DIMENSIONS, ENTITIES, EVENTS, LOAD_DATE, ORDERS, Entity
from packlane.operators.versions import PREVIOUS
from packlane.session import create_scratch_folder
from packlane.sources.tables import Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


class TableSpec(NamedTuple):
    """A table's layer, upsert key and declared schema, and whether it is a streaming source."""

    layer: str
    key: tuple[str, ...] = ()
    schema: str | None = None
    is_streamed: bool = False


def _clean_table_spec(entity: Entity) -> TableSpec:
    metadata_ddl = f"_{LOAD_DATE} date, {PREVIOUS} struct<{entity.schema}>"
    return TableSpec(SILVER, entity.key, f"{entity.schema}, {metadata_ddl}")


def _feed_table_spec(entity: Entity) -> TableSpec:
    schema = f"{LOAD_DATE} date, {entity.schema}, action string, is_update boolean"
    return TableSpec(SILVER, (*entity.key, LOAD_DATE, "action"), schema)


TABLES = {
    **{
        e.raw_table: TableSpec(BRONZE, schema=e.raw_schema, is_streamed=True)
        for e in ENTITIES
    },
    **{e.withdrawn_table: TableSpec(BRONZE, schema=e.raw_schema) for e in ENTITIES},
    "load_history": TableSpec(
        BRONZE,
        schema="file_name string, target_table string, status string, rows_parsed bigint, "
        "errors_seen bigint, rows_loaded bigint",
    ),
    "ingest_rejects": TableSpec(BRONZE),
    **{entity.clean_table: _clean_table_spec(entity) for entity in ENTITIES},
    **{entity.feed_table: _feed_table_spec(entity) for entity in ENTITIES},
    "orders_valid": TableSpec(SILVER, schema=ORDERS.schema),
    "events_valid": TableSpec(SILVER, schema=f"{EVENTS.schema}, _order_date date"),
    "events_final": TableSpec(SILVER, EVENTS.key, EVENTS.schema),
    "orders_quarantine": TableSpec(SILVER),
    "events_quarantine": TableSpec(SILVER),
    "broken_flows": TableSpec(SILVER, ORDERS.key, "order_id bigint"),
    "anomaly_log": TableSpec(
        SILVER,
        schema="id string, anomaly_type string, description string, created_at timestamp_ntz",
    ),
    "exception_log": TableSpec(
        GOLD,
        schema="table_name string, record_id string, error_type string, error_message string, "
        "created_at timestamp_ntz",
    ),
    "data_lineage": TableSpec(
        GOLD, schema="table_name string, load_time timestamp_ntz, records_loaded bigint"
    ),
    "run_journal": TableSpec(GOLD, schema="run string, attempt int, table_name string"),
    "employee_role_map": TableSpec(GOLD, schema="role_name string, hub_id bigint"),
    **{
        dim.table: TableSpec(GOLD, (dim.key, dim.surrogate_key), dim.schema)
        for dim in DIMENSIONS
    },
    "fact_orders": TableSpec(GOLD),
    "fact_events": TableSpec(GOLD),
    "kpi_sla_score": TableSpec(GOLD),
    "kpi_throughput_rate": TableSpec(
        GOLD,
        ("hub_id", "event_hour"),
        "hub_id bigint, event_hour timestamp_ntz, events_per_hour bigint",
    ),
    "kpi_employee_productivity": TableSpec(GOLD),
    "kpi_inventory_availability": TableSpec(GOLD),
    "kpi_anomaly_rate": TableSpec(GOLD),
    "vw_ship_time_per_order": TableSpec(GOLD),
    "vw_sla_status": TableSpec(
        GOLD,
        ORDERS.key,
        "order_id bigint, ship_time timestamp_ntz, promised_ship_date date, sla_status string",
    ),
    "vw_event_sequence": TableSpec(GOLD),
    "vw_event_count": TableSpec(GOLD),
    "vw_missing_shipments": TableSpec(GOLD),
    "vw_sla_breakdown": TableSpec(GOLD),
}

# Overrides the default sort column (the first key column), enabling data skipping on ID ranges.
SORT_COLUMNS = {"events_clean": "order_id"}


class Warehouse:
    """Provides the tables in ``TABLES`` under ``root``, a folder accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {
            name: Table(
                spark,
                f"{self.root}/{layer}/{name}",
                *table_args,
                SORT_COLUMNS.get(name),
            )
            for name, (layer, *table_args) in TABLES.items()
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark))

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        return self[name].read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        self[name].replace(df)
        return self.read(name)
