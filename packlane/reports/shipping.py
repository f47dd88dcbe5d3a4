"""Reports on order ship times and SLA compliance.

An order is on time if it is shipped by midnight at the *start* of its promised ship date. Where
supported, ``end_of_day`` extends the deadline to the end of that date.

Arguments named ``shipped`` are results of :func:`with_ship_time`, and ``statuses`` of
:func:`sla_status`.

Events are always aggregated to one row per order before being joined to orders, so joins are
one-to-one and bulk orders don't cause skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.ratios import percentage
from packlane.functions.sketches import MAX_PARTIAL_SKETCHES
from packlane.functions.times import day_literal, hours_between, start_of_day
from packlane.model import EVENT_ORDER
from packlane.operators.joins import lookup_join
from packlane.operators.ordered import position
from packlane.quality.cleaning import with_rejection_reason

ON_TIME = "ON TIME"
LATE = "LATE"
NOT_SHIPPED = "NOT SHIPPED"

MONEY_TOTAL_TYPE = "decimal(20,2)"
_QUANTILE_ACCURACY = 10_000


def is_shipment() -> Column:
    return F.col("event_type") == "ship"


def is_shipped_on_time(ship_time: Column, *, end_of_day: bool = False) -> Column:
    promised_date = F.col("promised_ship_date")
    return (
        ship_time.cast("date") <= promised_date
        if end_of_day
        else ship_time <= start_of_day(promised_date)
    )


def lead_hours() -> Column:
    """Return the hours from the start of the order date to ``ship_time``, or null if negative."""
    hours = hours_between(start_of_day(F.col("order_date")), F.col("ship_time"))
    return F.when(hours >= 0, hours)


def with_ship_time(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add the earliest ``ship_time``, and ``is_shipped`` (true even if the event time is null)."""
    shipments = (
        events.filter(is_shipment())
        .groupBy("order_id")
        .agg(F.min("event_time").alias("ship_time"), F.lit(True).alias("is_shipped"))
    )
    return orders.join(shipments, "order_id", "left").fillna({"is_shipped": False})


def ship_times(shipped: DataFrame) -> DataFrame:
    """Return each order's first ship time and promised ship date."""
    return shipped.select("order_id", "ship_time", "promised_ship_date")


def sla_status(shipped: DataFrame, *, end_of_day: bool = False) -> DataFrame:
    """Add ``sla_status`` to orders. Requires a ``ship_time`` column."""
    status = (
        F.when(is_shipped_on_time(F.col("ship_time"), end_of_day=end_of_day), ON_TIME)
        .when(F.isnotnull("ship_time"), LATE)
        .otherwise(NOT_SHIPPED)
    )
    return shipped.withColumn("sla_status", status)


def _count_status(status: str) -> Column:
    return F.count_if(F.col("sla_status") == status)


def _status_counts() -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        _count_status(ON_TIME).alias("on_time_orders"),
        _count_status(LATE).alias("late_orders"),
        _count_status(NOT_SHIPPED).alias("unshipped_orders"),
        percentage(_count_status(ON_TIME), F.count("*")).alias("on_time_percentage"),
    ]


def sla_score(statuses: DataFrame) -> DataFrame:
    """Compute the percentage of orders shipped on time, excluding null order IDs."""
    metrics = statuses.filter("order_id IS NOT NULL").agg(*_status_counts())
    return metrics.select(F.col("on_time_percentage").alias("sla_score_percentage"))


def sla_breakdown(statuses: DataFrame) -> DataFrame:
    """Return the total and on-time order counts."""
    return statuses.agg(*_status_counts()).select("total_orders", "on_time_orders")


def sla_by_basis(
    orders: DataFrame, events: DataFrame, customers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute on-time metrics for the 'clean' tables and for their 'validated' subset.

    Valid rows are flagged instead of filtered, so both are computed in a single pass.
    """
    known_customers = customers.select("customer_id", F.lit(True).alias("has_customer"))
    flagged_events = with_rejection_reason(
        events.filter(is_shipment()), orders, employees
    )
    shipments = flagged_events.groupBy("order_id").agg(
        F.min("event_time").alias("any_time"),
        F.min(F.when(F.isnull("reason"), F.col("event_time"))).alias("valid_time"),
    )
    orders_by_basis = (
        lookup_join(
            orders.join(shipments, "order_id", "left"),
            known_customers,
            "customer_id",
            "left",
        )
        .selectExpr(
            "*",
            "stack(2, 'clean', any_time, 'validated', valid_time) (basis, ship_time)",
        )
        .filter("basis = 'clean' OR has_customer")
    )
    metrics = sla_status(orders_by_basis).groupBy("basis").agg(*_status_counts())
    bases = orders.sparkSession.sql("VALUES 'clean', 'validated'").toDF("basis")
    count_columns = [name for name in metrics.columns if name.endswith("_orders")]
    return bases.join(metrics, "basis", "left").fillna(0, count_columns)


def sla_by_segment_and_channel(statuses: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute on-time metrics and the value of orders that missed the SLA, for known customers."""
    missed_value = F.when(
        F.col("sla_status") != ON_TIME, F.col("order_value")
    ).otherwise(0)
    return (
        lookup_join(statuses, customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "order_channel", "priority_flag")
        .agg(
            *_status_counts(),
            F.sum(missed_value).cast(MONEY_TOTAL_TYPE).alias("missed_value"),
        )
    )


def shipped_rate(shipped: DataFrame) -> DataFrame:
    """Compute the percentage of orders that were shipped, excluding null order IDs."""
    rate = percentage(F.count_if("is_shipped"), F.count("*")).alias(
        "shipped_rate_percentage"
    )
    return shipped.filter("order_id IS NOT NULL").agg(rate)


def missing_shipments(shipped: DataFrame) -> DataFrame:
    """Return the IDs of orders that have no ship event."""
    return shipped.filter("NOT is_shipped").select("order_id")


def overdue_orders(orders: DataFrame, events: DataFrame, today: date) -> DataFrame:
    """Return orders not shipped by the end of their promised date, with their latest event type."""
    order_progress = (
        events.filter("event_time IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min(F.when(is_shipment(), F.col("event_time"))).alias("ship_time"),
            F.max_by("event_type", position(EVENT_ORDER)).alias("last_event_type"),
        )
    )
    ship_date_or_today = F.coalesce(F.col("ship_time").cast("date"), day_literal(today))
    return (
        orders.filter(F.col("promised_ship_date") < day_literal(today))
        .join(order_progress, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "promised_ship_date",
            "ship_time",
            F.datediff(ship_date_or_today, "promised_ship_date").alias("days_late"),
            "last_event_type",
        )
        .filter("days_late > 0")
    )


def daily_backlog(shipped: DataFrame) -> DataFrame:
    """Count daily orders opened, orders closed by shipment, and the end-of-day backlog."""
    ship_date = F.col("ship_time").cast("date")
    close_date = F.when(ship_date.isNotNull(), F.greatest(ship_date, "order_date"))
    backlog_changes = shipped.select(
        F.posexplode(F.array("order_date", close_date)).alias(
            "is_closing", "report_date"
        )
    )
    daily_counts = (
        backlog_changes.filter("report_date IS NOT NULL")
        .groupBy("report_date")
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    # An unpartitioned window is safe here: there is one row per day regardless of order volume.
    backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.orderBy("report_date")
    )
    return daily_counts.withColumn("backlog", backlog)


def lead_time_percentiles(shipped: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 order-to-ship lead times per channel, in hours."""
    quantiles = F.percentile_approx("hours", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        shipped.select("order_channel", lead_hours().alias("hours"))
        .filter("hours IS NOT NULL")
        .coalesce(MAX_PARTIAL_SKETCHES)
        .groupBy("order_channel")
        .agg(
            F.count("*").alias("shipped_orders"),
            quantiles[0].alias("p50_hours"),
            quantiles[1].alias("p90_hours"),
            quantiles[2].alias("p99_hours"),
        )
    )
