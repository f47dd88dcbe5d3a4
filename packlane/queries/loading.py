"""Listing, validating and loading the staged CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS, Entity
from packlane.plans.bronze import load_stage
from packlane.sources.csv_records import bad_records, list_files
from packlane.sources.raw_folder import RawFolder
from packlane.sources.warehouse import Warehouse


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged files with their size, record count and upload time."""
    return list_files(RawFolder(spark, data_dir).stage().records())


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every bad record with its reason, so producers can fix a file in one pass."""
    rejects = bad_records(RawFolder(spark, data_dir).stage().records())
    return Warehouse.temporary(spark).store("ingest_rejects", rejects)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged files into the five raw tables and return a per-file load report."""
    return load_stage(Warehouse.temporary(spark), RawFolder(spark, data_dir).stage())


def _ingest(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    load_stage(warehouse, RawFolder(spark, data_dir).stage(), entity)
    return warehouse.read(entity.raw_table).select(*entity.columns)


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer files that have no bad records and return their typed rows."""
    return _ingest(spark, data_dir, CUSTOMERS)


def ingest_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee files that have no bad records and return their typed rows."""
    return _ingest(spark, data_dir, EMPLOYEES)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order files that have no bad records and return their typed rows."""
    return _ingest(spark, data_dir, ORDERS)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inventory files that have no bad records and return their typed rows."""
    return _ingest(spark, data_dir, INVENTORY)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event files that have no bad records and return their typed rows."""
    return _ingest(spark, data_dir, EVENTS)
