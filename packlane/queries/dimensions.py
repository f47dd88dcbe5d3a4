"""SCD Type 2 dimension queries: initial loads, single merges, full histories and reports.

Single-merge queries initialize the dimension as of ``MID_PERIOD`` and merge on ``RUN_DATE``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.model import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIMENSIONS,
    EMPLOYEES,
    ORDERS,
    Dimension,
)
from packlane.operators.scd2 import MergePolicy, build_version_history
from packlane.operators.versions import loaded_through
from packlane.plans.dimensions import (
    CUSTOMER_FEED,
    FULL_HISTORY,
    SEGMENT_MOVES,
    SNAPSHOT_MERGE,
    add_successor_versions,
    merge_dimension,
    initialize_dimension,
    update_history,
)
from packlane.queries.changes import cdc_customer_upserts
from packlane.queries.defaults import DAY_BEFORE_RUN, MID_PERIOD, RUN_DATE
from packlane.reports import history
from packlane.session import materialize, run_concurrently
from packlane.sources.raw_folder import RawFolder
from packlane.sources.tables import to_reader_view
from packlane.sources.warehouse import Warehouse


def _init_dimension_warehouse(
    folder: RawFolder, dimension: Dimension, day: date
) -> Warehouse:
    warehouse = Warehouse.temporary(folder.spark)
    initialize_dimension(warehouse, dimension, folder.clean(dimension.entity), day)
    return warehouse


def dim_customers_init(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Initialize the customer dimension with one current version per customer."""
    return _init_dimension_warehouse(
        RawFolder(spark, data_dir), DIM_CUSTOMERS, day
    ).read(DIM_CUSTOMERS.table)


def dim_employees_init(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Initialize the employee dimension, converting shift times to timestamps."""
    return _init_dimension_warehouse(
        RawFolder(spark, data_dir), DIM_EMPLOYEES, day
    ).read(DIM_EMPLOYEES.table)


def _init_mid_period_warehouse(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> Warehouse:
    return _init_dimension_warehouse(
        RawFolder(spark, data_dir, through=MID_PERIOD), dimension, MID_PERIOD
    )


def _build_merged_dimension(
    spark: SparkSession,
    data_dir: str,
    dimension: Dimension,
    source: DataFrame,
    policy: MergePolicy,
) -> DataFrame:
    warehouse = _init_mid_period_warehouse(spark, data_dir, dimension)
    merge_dimension(warehouse, dimension, source, RUN_DATE, policy)
    return warehouse.read(dimension.table)


def scd2_merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer snapshot once: expire changed rows and insert new customers."""
    snapshot = RawFolder(spark, data_dir).clean(CUSTOMERS)
    return _build_merged_dimension(
        spark, data_dir, DIM_CUSTOMERS, snapshot, SNAPSHOT_MERGE
    )


def scd2_merge_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the employee snapshot once: expire changed rows and insert new employees."""
    snapshot = RawFolder(spark, data_dir).clean(EMPLOYEES)
    return _build_merged_dimension(
        spark, data_dir, DIM_EMPLOYEES, snapshot, SNAPSHOT_MERGE
    )


def scd2_merge_segment_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge like :func:`scd2_merge_customers`, but expire rows only on a segment change."""
    snapshot = RawFolder(spark, data_dir).clean(CUSTOMERS)
    return _build_merged_dimension(
        spark, data_dir, DIM_CUSTOMERS, snapshot, SEGMENT_MOVES.closing_only()
    )


def scd2_customers_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer CDC feed: expire changed rows, insert new versions and new customers."""
    feed = cdc_customer_upserts(spark, data_dir)
    return _build_merged_dimension(spark, data_dir, DIM_CUSTOMERS, feed, CUSTOMER_FEED)


def scd2_merge_customers_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer CDC feed once: expire changed rows and insert only new customers."""
    feed = cdc_customer_upserts(spark, data_dir)
    return _build_merged_dimension(
        spark, data_dir, DIM_CUSTOMERS, feed, CUSTOMER_FEED.closing_only()
    )


def scd2_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new versions inserted by a second step after :func:`scd2_merge_customers_cdc`."""
    feed = materialize(cdc_customer_upserts(spark, data_dir))
    warehouse = _init_mid_period_warehouse(spark, data_dir, DIM_CUSTOMERS)
    merge_dimension(
        warehouse, DIM_CUSTOMERS, feed, RUN_DATE, CUSTOMER_FEED.closing_only()
    )
    add_successor_versions(warehouse, DIM_CUSTOMERS, feed, RUN_DATE, label="successors")
    return to_reader_view(warehouse[DIM_CUSTOMERS.table].written_by("successors"))


def scd2_apply_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer snapshot, leaving exactly one current version per customer."""
    snapshot = (
        RawFolder(spark, data_dir).clean(CUSTOMERS).filter(F.isnotnull("customer_id"))
    )
    return _build_merged_dimension(
        spark, data_dir, DIM_CUSTOMERS, snapshot, FULL_HISTORY
    )


def scd2_apply_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the employee snapshot, leaving exactly one current version per employee."""
    snapshot = (
        RawFolder(spark, data_dir).clean(EMPLOYEES).filter(F.isnotnull("employee_id"))
    )
    return _build_merged_dimension(
        spark, data_dir, DIM_EMPLOYEES, snapshot, FULL_HISTORY
    )


def _build_dimension_history(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    raw = RawFolder(spark, data_dir).raw(dimension.entity)
    warehouse = Warehouse.temporary(spark)
    update_history(warehouse, dimension, loaded_through(raw, DAY_BEFORE_RUN))
    update_history(warehouse, dimension, raw)
    return warehouse.read(dimension.table)


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill customer history before the run date, then apply later loads incrementally."""
    return _build_dimension_history(spark, data_dir, DIM_CUSTOMERS)


def dim_employees_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill employee history before the run date, then apply later loads incrementally."""
    return _build_dimension_history(spark, data_dir, DIM_EMPLOYEES)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order fact table with milestones and point-in-time customer surrogate keys."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    update_history(warehouse, DIM_CUSTOMERS, folder.raw(CUSTOMERS))
    versions = warehouse.read(DIM_CUSTOMERS.table)
    facts = history.order_facts(folder.clean(ORDERS), folder.scans(), versions)
    return warehouse.store("fact_orders", facts)


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event fact table and both dimensions, and return the joined star schema."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    updates = [
        partial(update_history, warehouse, d, folder.raw(d.entity)) for d in DIMENSIONS
    ]
    run_concurrently(spark, updates)
    dimensions = warehouse.read(DIM_EMPLOYEES.table), warehouse.read(
        DIM_CUSTOMERS.table
    )
    orders = folder.clean(ORDERS, "customer_id")
    facts = history.event_facts(folder.final_scans(), orders, *dimensions)
    return history.enrich_event_facts(
        warehouse.store("fact_events", facts), *dimensions
    )


def orders_by_segment_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly order count and value by customer segment as of the order date."""
    folder = RawFolder(spark, data_dir)
    versions = build_version_history(folder.raw(CUSTOMERS), DIM_CUSTOMERS)
    return history.orders_by_segment(folder.clean(ORDERS, "order_value"), versions)


def throughput_by_hub_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events by the employee's hub as of the event date."""
    folder = RawFolder(spark, data_dir)
    versions = build_version_history(folder.raw(EMPLOYEES), DIM_EMPLOYEES)
    return history.daily_throughput_by_hub(folder.scans(), versions)
