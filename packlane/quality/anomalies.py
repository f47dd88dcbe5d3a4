"""The three anomaly detection rules, and metrics over the anomaly log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.ratios import percentage
from packlane.functions.times import day_literal, days_literal, time_literal
from packlane.operators.spreading import spread

SLA_BREACH = "SLA_BREACH"
INVENTORY_MISMATCH = "INVENTORY_MISMATCH"
SEQUENCE_ERROR = "SEQUENCE_ERROR"

# The description logged for each anomaly type.
DESCRIPTIONS = {
    SLA_BREACH: "Late shipment",
    INVENTORY_MISMATCH: "Reserved > stock",
    SEQUENCE_ERROR: "Invalid process flow",
}


def _to_anomaly_rows(df: DataFrame, id_column: str, anomaly_type: str) -> DataFrame:
    return df.select(
        F.col(id_column).cast("string").alias("id"),
        F.lit(anomaly_type).alias("anomaly_type"),
        F.lit(DESCRIPTIONS[anomaly_type]).alias("description"),
    )


def is_past_promised_date(as_of_date: date) -> Column:
    return F.col("promised_ship_date") < day_literal(as_of_date)


def sla_breaches(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Flag orders whose promised ship date has passed, whether or not they were shipped."""
    return _to_anomaly_rows(
        orders.filter(is_past_promised_date(as_of_date)), "order_id", SLA_BREACH
    )


def inventory_mismatches(inventory: DataFrame) -> DataFrame:
    """Flag inventory records with more units reserved than on hand."""
    return _to_anomaly_rows(
        inventory.filter("reserved_qty > on_hand_qty"),
        "inventory_id",
        INVENTORY_MISMATCH,
    )


def sequence_errors(invalid_flows: DataFrame) -> DataFrame:
    """Flag the orders returned by :func:`~packlane.quality.flow_checks.broken_flows`."""
    return _to_anomaly_rows(invalid_flows, "order_id", SEQUENCE_ERROR)


def find_anomalies(
    orders: DataFrame,
    inventory: DataFrame,
    invalid_flows: DataFrame,
    run_time: datetime,
    as_of_date: date | None = None,
) -> DataFrame:
    """Run all rules and return the log entries. ``as_of_date`` defaults to the run date."""
    return (
        sla_breaches(orders, as_of_date or run_time.date())
        .unionByName(inventory_mismatches(inventory))
        .unionByName(sequence_errors(invalid_flows))
        .withColumn("created_at", time_literal(run_time))
    )


def anomaly_rate(
    orders: DataFrame, log: DataFrame, *, order_rules_only: bool = False
) -> DataFrame:
    """Return the percentage of orders whose id appears in the log.

    The log mixes order ids with inventory ids, so an inventory mismatch flags an unrelated order
    that happens to have the same id. ``order_rules_only`` excludes those log entries.
    """
    if order_rules_only:
        log = log.filter(F.col("anomaly_type") != INVENTORY_MISMATCH)
    order_ids = orders.select(F.col("order_id").cast("string").alias("id"))
    tagged_ids = order_ids.withColumn("in_log", F.lit(False)).unionByName(
        log.select("id", F.lit(True).alias("in_log"))
    )
    id_flags = tagged_ids.groupBy("id").agg(
        F.bool_or(~F.col("in_log")).alias("is_order"),
        F.bool_or("in_log").alias("is_logged"),
    )
    rate = percentage(F.count_if("is_logged"), F.count("*")).alias(
        "anomaly_rate_percentage"
    )
    return id_flags.filter("is_order AND id IS NOT NULL").agg(rate)


def finding_ages(log: DataFrame, last_run_time: datetime) -> DataFrame:
    """Return the age of each anomaly, deduplicated by type and id since every run logs it again.

    An anomaly ``is_open`` if the run at ``last_run_time`` still logged it.
    """
    first_logged, last_logged = (
        agg_fn("created_at").cast("date") for agg_fn in (F.min, F.max)
    )
    return (
        spread(log.filter("id IS NOT NULL"), log.count(), "anomaly_type", "id")
        .groupBy("anomaly_type", "id")
        .agg(
            first_logged.alias("first_logged"),
            last_logged.alias("last_logged"),
            F.datediff(last_logged, first_logged).alias("age_days"),
            (F.max("created_at") >= time_literal(last_run_time)).alias("is_open"),
        )
    )


def log_growth(log: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Count appended rows, first-seen ids and cumulative log rows per run date and anomaly type."""
    entries = log.select(
        "id", "anomaly_type", F.col("created_at").cast("date").alias("run_date")
    )
    first_entries = (
        spread(entries.filter("id IS NOT NULL"), log.count(), "id", "anomaly_type")
        .groupBy("id", "anomaly_type")
        .agg(F.min("run_date").alias("run_date"))
    )
    date_spine = (
        log.sparkSession.range(1, numPartitions=1)
        .select(F.explode(days_literal(run_dates)).alias("run_date"))
        .withColumn("anomaly_type", F.explode(F.lit(list(DESCRIPTIONS))))
    )
    counts = (
        entries.withColumn("is_row", F.lit(True))
        .unionByName(
            first_entries.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("run_date", "anomaly_type")
        .agg(
            F.count("is_row").alias("rows_appended"), F.count("is_new").alias("new_ids")
        )
    )
    run_window = Window.partitionBy("anomaly_type").orderBy("run_date")
    return counts.withColumn("log_rows", F.sum("rows_appended").over(run_window))
