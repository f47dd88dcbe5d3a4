"""Queries that build the individual clean, validated and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS, Entity
from packlane.operators.versions import get_latest_records
from packlane.plans.silver import rebuild_clean
from packlane.quality import cleaning
from packlane.sources.raw_folder import RawFolder
from packlane.sources.warehouse import Warehouse


def _build_clean_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    rebuild_clean(warehouse, entity, RawFolder(spark, data_dir).raw(entity))
    return warehouse.read(entity.clean_table)


def customers_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per customer, comparing registration dates as strings."""
    return _build_clean_table(spark, data_dir, CUSTOMERS)


def employees_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per employee, comparing joining dates as strings."""
    return _build_clean_table(spark, data_dir, EMPLOYEES)


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per order, if it has items, a value and a valid promised date."""
    return _build_clean_table(spark, data_dir, ORDERS)


def inventory_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per SKU and warehouse, unless a quantity is negative."""
    return _build_clean_table(spark, data_dir, INVENTORY)


def events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per event, if it has one of the six known event types."""
    return _build_clean_table(spark, data_dir, EVENTS)


def customers_clean_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest record by parsed date; string order can keep a stale one."""
    return cleaning.clean(
        RawFolder(spark, data_dir).raw(CUSTOMERS), CUSTOMERS, by_calendar=True
    )


def employees_clean_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest record by parsed date; string order can keep a stale one."""
    return cleaning.clean(
        RawFolder(spark, data_dir).raw(EMPLOYEES), EMPLOYEES, by_calendar=True
    )


def orders_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders whose customer exists."""
    orders = RawFolder(spark, data_dir).valid_orders()
    return Warehouse.temporary(spark).store("orders_valid", orders)


def events_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events whose order is valid and whose employee exists."""
    events = RawFolder(spark, data_dir).valid_events()
    return Warehouse.temporary(spark).store("events_valid", events)


def events_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid events that occur on or after their order date."""
    events = cleaning.filter_valid_event_times(
        RawFolder(spark, data_dir).valid_events()
    )
    return Warehouse.temporary(spark).store("events_final", events)


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order rejected by cleaning or validation, with the first check it fails."""
    folder = RawFolder(spark, data_dir)
    rejected = cleaning.rejected_orders(
        get_latest_records(folder.raw(ORDERS), ORDERS), folder.ids(CUSTOMERS)
    )
    return Warehouse.temporary(spark).store("orders_quarantine", rejected)


def events_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event rejected by cleaning or validation, with the first check it fails."""
    folder = RawFolder(spark, data_dir)
    latest = get_latest_records(folder.raw(EVENTS), EVENTS)
    orders = folder.valid_orders("order_date")
    rejected = cleaning.rejected_events(latest, orders, folder.ids(EMPLOYEES))
    return Warehouse.temporary(spark).store("events_quarantine", rejected)
