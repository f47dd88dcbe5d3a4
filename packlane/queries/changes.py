"""Net change data capture (CDC) feeds between the snapshot as of ``since`` and the latest load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packlane.operators.changes import changes_since, snapshot_changes, get_upserts
from packlane.queries.defaults import MID_PERIOD
from packlane.reports.shipping import ship_times, sla_status, with_ship_time
from packlane.sources.raw_folder import RawFolder


def cdc_customers(
    spark: SparkSession, data_dir: str, since: date = MID_PERIOD
) -> DataFrame:
    """Return the change feed of the clean customers table."""
    return changes_since(RawFolder(spark, data_dir).raw(CUSTOMERS), CUSTOMERS, since)


def cdc_employees(
    spark: SparkSession, data_dir: str, since: date = MID_PERIOD
) -> DataFrame:
    """Return the change feed of the clean employees table."""
    return changes_since(RawFolder(spark, data_dir).raw(EMPLOYEES), EMPLOYEES, since)


def cdc_orders(
    spark: SparkSession, data_dir: str, since: date = MID_PERIOD
) -> DataFrame:
    """Return the change feed of the clean orders table."""
    return changes_since(RawFolder(spark, data_dir).raw(ORDERS), ORDERS, since)


def cdc_events(
    spark: SparkSession, data_dir: str, since: date = MID_PERIOD
) -> DataFrame:
    """Return the change feed of the clean events table."""
    return changes_since(RawFolder(spark, data_dir).raw(EVENTS), EVENTS, since)


def cdc_customer_upserts(
    spark: SparkSession, data_dir: str, since: date = MID_PERIOD
) -> DataFrame:
    """Return the current rows of inserted and updated customers, for consumers to upsert."""
    return get_upserts(cdc_customers(spark, data_dir, since))


def cdc_sla_status(
    spark: SparkSession, data_dir: str, since: date = MID_PERIOD
) -> DataFrame:
    """Return the change feed of the SLA status view, for consumers with an earlier snapshot."""
    old, new = (
        sla_status(
            ship_times(with_ship_time(folder.clean(ORDERS, "order_id"), folder.scans()))
        )
        for folder in (
            RawFolder(spark, data_dir, through=since),
            RawFolder(spark, data_dir),
        )
    )
    return snapshot_changes(old, new, ORDERS.key)
