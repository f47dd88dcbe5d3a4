"""Shipping KPIs and order views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packlane.operators.versions import get_load_dates, build_validity_history
from packlane.queries.defaults import RUN_DATE
from packlane.reports import history, shipping
from packlane.sources.raw_folder import RawFolder


def _read_orders_with_ship_time(
    spark: SparkSession, data_dir: str, *order_columns: str
) -> DataFrame:
    folder = RawFolder(spark, data_dir)
    orders = folder.clean(ORDERS, "promised_ship_date", *order_columns)
    return shipping.with_ship_time(orders, folder.scans())


def vw_ship_time_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first ship time and promised ship date."""
    return shipping.ship_times(_read_orders_with_ship_time(spark, data_dir))


def vw_sla_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as on time, late or not shipped."""
    return shipping.sla_status(vw_ship_time_per_order(spark, data_dir))


def vw_missing_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that never reached the ship step."""
    return shipping.missing_shipments(_read_orders_with_ship_time(spark, data_dir))


def vw_sla_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and on-time order counts."""
    return shipping.sla_breakdown(vw_sla_status(spark, data_dir))


def kpi_sla_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders shipped before the start of their promised ship date."""
    return shipping.sla_score(vw_sla_status(spark, data_dir))


def kpi_sla_score_end_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time percentage using an end-of-day deadline, as customers expect."""
    return shipping.sla_score(
        shipping.sla_status(
            _read_orders_with_ship_time(spark, data_dir), end_of_day=True
        )
    )


def kpi_shipped_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of orders shipped, whether on time or late."""
    return shipping.shipped_rate(_read_orders_with_ship_time(spark, data_dir))


def sla_on_validated_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SLA metrics between the clean and fully validated tables."""
    folder = RawFolder(spark, data_dir)
    orders = folder.clean(ORDERS, "customer_id", "promised_ship_date")
    customers = folder.ids(CUSTOMERS)
    employees = folder.ids(EMPLOYEES)
    return shipping.sla_by_basis(orders, folder.scans(), customers, employees)


def sla_by_segment_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SLA metrics and missed-SLA order value by segment, channel and priority."""
    statuses = shipping.sla_status(
        _read_orders_with_ship_time(spark, data_dir, "order_channel", "priority_flag")
    )
    customers = RawFolder(spark, data_dir).clean(CUSTOMERS, "segment")
    return shipping.sla_by_segment_and_channel(statuses, customers)


def sla_score_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA metrics per order week, as restated by each load."""
    folder = RawFolder(spark, data_dir)
    orders = folder.raw(ORDERS)
    events = folder.raw(EVENTS)
    return history.sla_score_by_load(
        build_validity_history(orders, ORDERS.narrowed("promised_ship_date")),
        build_validity_history(events, EVENTS.narrowed("event_type")),
        get_load_dates(orders, events),
    )


def overdue_orders(
    spark: SparkSession, data_dir: str, today: date = RUN_DATE
) -> DataFrame:
    """Return orders that actually missed their promised date, with the delay and last step."""
    folder = RawFolder(spark, data_dir)
    orders = folder.clean(ORDERS, "customer_id", "promised_ship_date")
    return shipping.overdue_orders(orders, folder.scans(), today)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of orders placed, orders shipped and open backlog."""
    return shipping.daily_backlog(_read_orders_with_ship_time(spark, data_dir))


def approx_ship_lead_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of shipping lead time per channel."""
    return shipping.lead_time_percentiles(
        _read_orders_with_ship_time(spark, data_dir, "order_channel")
    )
