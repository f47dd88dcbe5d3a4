"""Data quality queries: anomalies, exceptions, lineage and profiling."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from packlane.model import CUSTOMERS, EVENTS, INVENTORY, ORDERS
from packlane.operators.versions import get_latest_records
from packlane.plans import logs
from packlane.quality import anomalies, exceptions
from packlane.quality.flow_checks import broken_flows, flow_faults
from packlane.quality.identity import identity_groups
from packlane.quality.profile import profile_columns
from packlane.queries.defaults import RUN_DATE, RUN_TIME
from packlane.sources.raw_folder import RawFolder
from packlane.sources.warehouse import Warehouse


def _read_promised_ship_dates(folder: RawFolder) -> DataFrame:
    return folder.clean(ORDERS, "promised_ship_date")


def _read_inventory(folder: RawFolder) -> DataFrame:
    return folder.clean(INVENTORY, "inventory_id", "on_hand_qty", "reserved_qty")


def detect_anomalies(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the three anomaly rules once and return the anomaly log."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    logs.detect_anomalies(
        warehouse,
        _read_promised_ship_dates(folder),
        _read_inventory(folder),
        folder.scans(),
        run_time,
    )
    return warehouse.read("anomaly_log")


def anomaly_sla_breach(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Dry-run the SLA breach rule (promised ship date has passed); nothing is logged."""
    return anomalies.sla_breaches(
        _read_promised_ship_dates(RawFolder(spark, data_dir)), today
    )


def anomaly_inventory_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the inventory mismatch rule (more reserved than on hand); nothing is logged."""
    return anomalies.inventory_mismatches(_read_inventory(RawFolder(spark, data_dir)))


def anomaly_sequence_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sequence error rule (invalid process flow); nothing is logged."""
    return anomalies.sequence_errors(broken_flows(RawFolder(spark, data_dir).scans()))


def _build_anomaly_log_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[date]]:
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_dates = logs.backfill_anomaly_runs(
        warehouse, *map(folder.raw, (ORDERS, INVENTORY, EVENTS))
    )
    return warehouse.read("anomaly_log"), run_dates


def anomaly_log_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append anomalies to one log after every load, and report new versus repeated anomalies."""
    return anomalies.log_growth(*_build_anomaly_log_history(spark, data_dir))


def anomaly_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per anomaly with when it was first and last logged and its open status."""
    log, run_dates = _build_anomaly_log_history(spark, data_dir)
    return anomalies.finding_ages(
        log, datetime.combine(max(run_dates, default=RUN_DATE), time())
    )


def _anomaly_rate(
    folder: RawFolder, run_time: datetime, order_rules_only: bool
) -> DataFrame:
    orders = _read_promised_ship_dates(folder)
    invalid_flows = broken_flows(folder.scans())
    log = anomalies.find_anomalies(
        orders, _read_inventory(folder), invalid_flows, run_time
    )
    return anomalies.anomaly_rate(orders, log, order_rules_only=order_rules_only)


def kpi_anomaly_rate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the percentage of orders whose ID appears in the anomaly log under any rule."""
    return _anomaly_rate(RawFolder(spark, data_dir), run_time, order_rules_only=False)


def kpi_order_anomaly_rate(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the anomaly rate, excluding inventory IDs that collide with an order ID."""
    return _anomaly_rate(RawFolder(spark, data_dir), run_time, order_rules_only=True)


def sequence_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing steps or ordering error for each order with an invalid flow."""
    return flow_faults(RawFolder(spark, data_dir).scans())


def exception_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Log orders with no matching customer or a promised ship date before the order date."""
    folder = RawFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    latest_orders = get_latest_records(
        folder.raw(ORDERS), ORDERS.narrowed("customer_id")
    )
    logs.log_exceptions(warehouse, latest_orders, folder.ids(CUSTOMERS), run_time)
    return warehouse.read("exception_log")


def exception_missing_customer(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the check for clean orders with no matching customer; nothing is logged."""
    folder = RawFolder(spark, data_dir)
    orders = folder.clean(ORDERS, "customer_id")
    return exceptions.find_exceptions(orders, folder.ids(CUSTOMERS), run_time)


def exception_timeline(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the check for promised ship dates before the order date; nothing is logged."""
    latest_orders = get_latest_records(
        RawFolder(spark, data_dir).raw(ORDERS), ORDERS.narrowed()
    )
    return exceptions.timeline_errors(latest_orders, run_time)


def data_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the row count of the clean orders table after each load."""
    warehouse = Warehouse.temporary(spark)
    logs.log_lineage(warehouse, ORDERS, RawFolder(spark, data_dir).raw(ORDERS))
    return warehouse.read("data_lineage")


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for each source column of the raw tables."""
    profiles = (
        profile_columns(entity.raw_table, df.select(*entity.columns))
        for entity, df in RawFolder(spark, data_dir).all_raw().items()
    )
    return reduce(DataFrame.unionByName, profiles)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customers with different IDs, linked by shared emails or phone numbers."""
    return identity_groups(
        RawFolder(spark, data_dir).clean(CUSTOMERS, "email", "phone")
    )
