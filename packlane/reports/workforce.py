"""Throughput, productivity and quality reports for hubs and employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.ratios import percentage, ratio
from packlane.functions.sketches import distinct_sketch
from packlane.functions.times import (
    truncate_to_hour,
    hour_boundaries_between,
    parse_shift,
    week_start,
)
from packlane.model import EVENT_ORDER
from packlane.operators.joins import lookup_join
from packlane.operators.ordered import position, with_lead_columns
from packlane.operators.ranking import first_per_group, top_n_per_group
from packlane.reports.shipping import is_shipment, is_shipped_on_time

PRODUCTIVITY_COLUMNS = ("total_events", "shift_hours", "productivity_index")


def hourly_throughput(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Count events by known employees per hub and hour. Hours without events are omitted.

    Events are aggregated to one row per employee and hour first, so shared logins don't skew the join.
    """
    event_hour = truncate_to_hour(F.col("event_time")).alias("event_hour")
    hourly_counts = events.groupBy("employee_id", event_hour).count()
    return (
        lookup_join(
            hourly_counts, employees.select("employee_id", "hub_id"), "employee_id"
        )
        .groupBy("hub_id", "event_hour")
        .agg(F.sum("count").alias("events_per_hour"))
    )


def distinct_orders_by_hub(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and approximate distinct orders per hub and week. Hub totals have a null week.

    Totals are computed by merging the weekly HLL sketches, so the events are aggregated only once.
    """
    weekly_sketches = (
        lookup_join(events, employees.select("employee_id", "hub_id"), "employee_id")
        .dropna(subset=["hub_id", "order_id", "event_time"])
        .groupBy(
            "hub_id", week_start(F.col("event_time").cast("date")).alias("week_start")
        )
        .agg(
            F.count("*").alias("events"),
            distinct_sketch(F.col("order_id")).alias("orders"),
        )
    )
    return weekly_sketches.groupingSets(
        [["hub_id", "week_start"], ["hub_id"]], "hub_id", "week_start"
    ).agg(
        F.sum("events").alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
    )


def with_productivity(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Add each employee's ``total_events``, ``shift_hours`` and their ratio.

    ``productivity_index`` is null for an unparseable or zero-hour shift, and negative for
    a shift that ends before it starts.
    """
    event_counts = events.groupBy("employee_id").agg(
        F.count("event_id").alias("total_events")
    )
    shift_columns = {
        name: parse_shift(F.col(name)) for name in ("shift_start", "shift_end")
    }
    return (
        employees.withColumns(shift_columns)
        .withColumn(
            "shift_hours",
            hour_boundaries_between(F.col("shift_start"), F.col("shift_end")),
        )
        .join(event_counts, "employee_id", "left")
        .fillna({"total_events": 0})
        .withColumn(
            "productivity_index", ratio(F.col("total_events"), F.col("shift_hours"))
        )
    )


def employee_productivity(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each employee's event count divided by shift length in hours."""
    productivity = with_productivity(employees, events)
    return productivity.select("employee_id", *PRODUCTIVITY_COLUMNS)


def top_employees(
    employees: DataFrame, events: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top ``places`` employees by productivity for each hub and role."""
    productivity = with_productivity(employees, events)
    productivity = productivity.filter("employee_id IS NOT NULL AND shift_hours > 0")
    order_by = ["productivity_index DESC", "employee_id"]
    return top_n_per_group(productivity, ["hub_id", "role"], order_by, places).select(
        "hub_id", "role", "place", "employee_id", "total_events", "productivity_index"
    )


def first_pass_yield(employees: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each known employee's packed orders that passed their first check.

    Each order counts once, at its first quality check after a pack, ignoring other event types in
    between. The result is attributed to the last packer before the check, not to the inspector.
    """
    timestamped_events = events.dropna(subset=["order_id", "event_time"])
    steps = timestamped_events.filter("event_type IN ('pack', 'qc', 'qc_failed')")
    steps = steps.select("order_id", *EVENT_ORDER, "event_type", "employee_id")
    checked_packs = with_lead_columns(steps, "order_id", EVENT_ORDER).filter(
        "event_type = 'pack' AND next_event_type != 'pack'"
    )
    checked_count = F.count("*")
    passed_count = F.count_if(F.col("next_event_type") == "qc")
    yield_by_employee = (
        first_per_group(
            checked_packs, ["order_id"], [f"{name} NULLS LAST" for name in EVENT_ORDER]
        )
        .groupBy("employee_id")
        .agg(
            checked_count.alias("checked_orders"),
            passed_count.alias("passed_orders"),
            percentage(passed_count, checked_count).alias("yield_percentage"),
        )
    )
    return employees.select("employee_id", "hub_id").join(
        yield_by_employee, "employee_id"
    )


def work_in_progress(employees: DataFrame, final_events: DataFrame) -> DataFrame:
    """Count waits ``started`` and ``ended``, and orders still ``waiting``, per hub, step and hour.

    Each event before an order's first shipment starts a wait that ends at the next event. The wait
    is attributed to the hub of the employee who recorded the starting event. Hours in which no
    wait starts or ends are omitted.
    """
    steps = final_events.select("order_id", *EVENT_ORDER, "event_type", "employee_id")
    first_ship = F.min(position(EVENT_ORDER)).alias("first_ship")
    shipments = steps.filter(is_shipment()).groupBy("order_id").agg(first_ship)
    waits = lookup_join(
        with_lead_columns(steps, "order_id", EVENT_ORDER), shipments, "order_id", "left"
    ).filter(F.isnull("first_ship") | (position(EVENT_ORDER) < F.col("first_ship")))
    wait_boundaries = lookup_join(
        waits, employees.select("employee_id", "hub_id"), "employee_id"
    ).selectExpr(
        "hub_id",
        "event_type AS last_step",
        "stack(2, event_time, TRUE, next_event_time, FALSE) AS (time, starts)",
    )
    # The window runs after aggregation, so each partition has one row per hour.
    cumulative_window = Window.partitionBy("hub_id", "last_step").orderBy("event_hour")
    return (
        wait_boundaries.filter("time IS NOT NULL")
        .groupBy(
            "hub_id", "last_step", truncate_to_hour(F.col("time")).alias("event_hour")
        )
        .agg(
            F.count_if("starts").alias("started"),
            F.count_if(~F.col("starts")).alias("ended"),
        )
        .withColumn(
            "waiting", F.sum(F.col("started") - F.col("ended")).over(cumulative_window)
        )
    )


def hub_scorecard(
    employees: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Summarize headcount, events, QC failure rate and first-shipment metrics per hub."""
    event_type = F.col("event_type")
    event_counts = events.groupBy("employee_id").agg(
        F.count("*").alias("events"),
        F.count_if(event_type.isin("qc", "qc_failed")).alias("checks"),
        F.count_if(event_type == "qc_failed").alias("failed"),
    )
    first_shipments = (
        events.filter(is_shipment() & F.isnotnull("event_time"))
        .groupBy("order_id")
        .agg(
            F.min_by("employee_id", position(EVENT_ORDER)).alias("employee_id"),
            F.min("event_time").alias("ship_time"),
        )
    )
    shipment_counts = (
        orders.join(first_shipments, "order_id")
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("shipped"),
            F.count_if(is_shipped_on_time(F.col("ship_time"))).alias("on_time"),
        )
    )
    return (
        employees.join(event_counts, "employee_id", "left")
        .join(shipment_counts, "employee_id", "left")
        .fillna(0, ["events", "shipped"])
        .groupBy("hub_id")
        .agg(
            F.count("*").alias("employee_count"),
            F.sum("events").alias("event_count"),
            percentage(F.sum("failed"), F.sum("checks")).alias("qc_fail_percentage"),
            F.sum("shipped").alias("shipped_orders"),
            percentage(F.sum("on_time"), F.sum("shipped")).alias("on_time_percentage"),
        )
    )
