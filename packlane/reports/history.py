"""Point-in-time reports and fact tables built from load history and SCD2 dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.ratios import percentage
from packlane.functions.times import days_literal, week_start
from packlane.model import REQUIRED_STEPS
from packlane.operators.joins import lookup_join
from packlane.operators.scd2 import join_version_as_of
from packlane.operators.versions import is_valid_on
from packlane.reports.shipping import (
    MONEY_TOTAL_TYPE,
    is_shipment,
    is_shipped_on_time,
    sla_status,
)


def sla_score_by_load(
    orders: DataFrame, events: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Compute on-time metrics per order week as of each date in ``load_dates``.

    ``orders`` and ``events`` come from :func:`~packlane.operators.versions.build_validity_history`.
    Orders with the same validity and on-time intervals are pre-aggregated. Only these aggregates
    are exploded by load date, so the cost doesn't multiply with the number of loads.
    """
    # Each order's array has at most one element per (valid_from, valid_to) pair of load dates.
    shipments = (
        events.filter(is_shipment())
        .groupBy("order_id", F.struct("valid_from", "valid_to").alias("span"))
        .agg(F.min("event_time").alias("ship_time"))
        .groupBy("order_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("span", "ship_time"))).alias(
                "shipments"
            )
        )
    )
    on_time_shipments = F.filter(
        "shipments", lambda shipment: is_shipped_on_time(shipment["ship_time"])
    )
    cohorts = (
        orders.join(shipments, "order_id", "left")
        .select(
            week_start(F.col("order_date")).alias("order_week"),
            F.struct("valid_from", "valid_to").alias("span"),
            on_time_shipments["span"].alias("on_time_spans"),
        )
        .groupBy("order_week", "span", "on_time_spans")
        .agg(F.count("*").alias("orders"))
    )

    def contains_load_date(interval: Column) -> Column:
        return is_valid_on(
            F.col("load_date"), interval["valid_from"], interval["valid_to"]
        )

    total_count = F.sum("orders")
    on_time_count = F.sum(
        F.when(
            F.exists("on_time_spans", contains_load_date), F.col("orders")
        ).otherwise(0)
    )
    return (
        cohorts.withColumn("load_date", F.explode(days_literal(load_dates)))
        .filter(contains_load_date(F.col("span")))
        .groupBy("load_date", "order_week")
        .agg(
            total_count.alias("total_orders"),
            on_time_count.alias("on_time_orders"),
            percentage(on_time_count, total_count).alias("on_time_percentage"),
        )
    )


def order_facts(
    orders: DataFrame, events: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Build the order fact table: one row per order, with its milestone timestamps.

    ``customer_sk`` references the customer dimension version valid on the order date, or is null
    if there is none. Each ``<step>_time`` is when the order first reached that step.
    """
    event_type = F.col("event_type")
    event_time = F.col("event_time")
    milestones = events.groupBy("order_id").agg(
        *(
            F.min(F.when(event_type == step, event_time)).alias(f"{step}_time")
            for step in REQUIRED_STEPS
        ),
        F.count_if(event_type == "qc_failed").alias("failed_checks"),
    )
    facts = sla_status(
        orders.join(milestones, "order_id", "left").fillna({"failed_checks": 0})
    )
    versions = customer_versions.select(
        "customer_id", "customer_sk", "start_date", "end_date"
    )
    facts_with_sk = join_version_as_of(
        facts, versions, "customer_id", "order_date", "left"
    )
    return facts_with_sk.drop("start_date", "end_date")


def event_facts(
    final_events: DataFrame,
    orders: DataFrame,
    employee_versions: DataFrame,
    customer_versions: DataFrame,
) -> DataFrame:
    """Build the event fact table: one row per validated event, with its order's customer.

    ``employee_sk`` and ``customer_sk`` reference the dimension versions valid on the event date,
    and are null if no version matches.
    """
    events = final_events.select(
        "event_id", "order_id", "employee_id", "event_type", "event_time"
    )
    facts = lookup_join(events, orders.select("order_id", "customer_id"), "order_id")
    facts = facts.withColumn("day", F.col("event_time").cast("date"))
    for dimension, versions in (
        ("employee", employee_versions),
        ("customer", customer_versions),
    ):
        intervals = versions.select(
            f"{dimension}_id", f"{dimension}_sk", "start_date", "end_date"
        )
        facts = join_version_as_of(facts, intervals, f"{dimension}_id", "day", "left")
        facts = facts.drop("start_date", "end_date")
    id_columns = ("event_id", "order_id", "employee_id", "customer_id")
    return facts.select(
        *id_columns, "event_type", "event_time", "employee_sk", "customer_sk"
    )


def enrich_event_facts(
    facts: DataFrame, employee_versions: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Add role, hub and segment to :func:`event_facts` by joining on the surrogate keys."""
    employee_dim = employee_versions.selectExpr(
        "employee_sk", "start_date AS employee_since", "role", "hub_id"
    )
    customer_dim = customer_versions.selectExpr(
        "customer_sk", "start_date AS customer_since", "segment"
    )
    enriched = lookup_join(
        lookup_join(facts, employee_dim, "employee_sk", "left"),
        customer_dim,
        "customer_sk",
        "left",
    )
    fact_columns = facts.drop("employee_sk", "customer_sk").columns
    return enriched.select(*fact_columns, *employee_dim.columns, *customer_dim.columns)


def orders_by_segment(orders: DataFrame, customer_versions: DataFrame) -> DataFrame:
    """Aggregate monthly orders, customers and value by customer segment as of the order date."""
    versions = customer_versions.select(
        "customer_id", "segment", "start_date", "end_date"
    )
    return (
        join_version_as_of(orders, versions, "customer_id", "order_date", "left")
        .groupBy(
            F.trunc("order_date", "month").alias("order_month"),
            F.isnotnull("start_date").alias("has_version"),
            "segment",
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("order_value").cast(MONEY_TOTAL_TYPE).alias("total_value"),
        )
    )


def daily_throughput_by_hub(
    events: DataFrame, employee_versions: DataFrame
) -> DataFrame:
    """Count daily events per hub, using each employee's hub as of the event date.

    ``moved_events`` counts events for which that hub differs from the employee's latest hub.
    """
    latest_first_window = Window.partitionBy("employee_id").orderBy(
        F.desc("start_date")
    )
    hub_changed = ~F.col("hub_id").eqNullSafe(
        F.first("hub_id").over(latest_first_window)
    )
    versions = employee_versions.select(
        "employee_id",
        "hub_id",
        "start_date",
        "end_date",
        hub_changed.alias("has_moved"),
    )
    event_date = F.col("event_time").cast("date").alias("event_date")
    daily_counts = events.groupBy("employee_id", event_date).agg(
        F.count("*").alias("events")
    )
    return (
        join_version_as_of(daily_counts, versions, "employee_id", "event_date")
        .groupBy("hub_id", "event_date")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("employee_count"),
            F.sum(F.when(F.col("has_moved"), F.col("events")).otherwise(0)).alias(
                "moved_events"
            ),
        )
    )
