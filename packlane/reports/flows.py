"""Order process paths and wait times between steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import seconds_between
from packlane.model import EVENT_ORDER, EVENT_TYPES
from packlane.operators.ordered import (
    slice_window,
    concat_ordered_text,
    with_lead_columns,
)
from packlane.operators.ranking import rank_descending
from packlane.operators.statistics import summarize

STEP_SEPARATOR = " -> "


def event_counts(events: DataFrame) -> DataFrame:
    """Count events per order ID, including the null ID."""
    return events.groupBy("order_id").agg(F.count("*").alias("total_events"))


def event_sequences(events: DataFrame) -> DataFrame:
    """The whole path of each order id, such as 'pick -> pack -> qc -> ship'."""
    paths = concat_ordered_text(
        events, "order_id", EVENT_ORDER, "event_type", STEP_SEPARATOR
    )
    return paths.withColumnRenamed("event_type", "event_sequence")


def path_frequencies(events: DataFrame) -> DataFrame:
    """Return each distinct path with its order count, share of orders and rank."""
    paths = (
        event_sequences(events.filter("order_id IS NOT NULL"))
        .groupBy("event_sequence")
        .agg(F.count("*").alias("order_count"))
    )
    return rank_descending(paths, "order_count").select(
        "event_sequence",
        "order_count",
        (F.col("order_count") / F.col("all_scores")).alias("share"),
        F.col("rank").alias("path_rank"),
    )


def moves(events: DataFrame) -> DataFrame:
    """Return each order's event transitions: ``from_type``, ``to_type`` and ``wait`` in seconds.

    ``to_type`` and ``wait`` are null for an order's last event.
    """
    steps = events.filter("order_id IS NOT NULL").select(
        "order_id", *EVENT_ORDER, "event_type"
    )
    return with_lead_columns(steps, "order_id", EVENT_ORDER).select(
        "order_id",
        "slice",
        *EVENT_ORDER,
        F.col("event_type").alias("from_type"),
        F.col("next_event_type").alias("to_type"),
        seconds_between(F.col("event_time"), F.col("next_event_time")).alias("wait"),
    )


def step_waiting_times(events: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum wait for each pair of consecutive steps."""
    transitions = moves(events.filter("event_time IS NOT NULL"))
    return summarize(transitions, ["from_type", "to_type"], "wait").withColumnsRenamed(
        {
            "count": "moves",
            "mean": "mean_seconds",
            "median": "median_seconds",
            "max": "max_seconds",
        }
    )


def step_ship_probability(events: DataFrame) -> DataFrame:
    """Compute the shipment probability and expected remaining transitions for each step.

    Transitions up to each order's first shipment define an absorbing Markov chain, whose
    absorbing states are shipment and the end of the order's events. Spark counts the transitions,
    and the driver solves a linear system with one equation per known event type.
    """
    counts_df = _count_transitions_until_shipment(
        events.filter(F.col("event_type").isin(*EVENT_TYPES))
    )
    counts = {(source, target): count for source, target, count in counts_df.collect()}
    return events.sparkSession.createDataFrame(_solve_markov_chain(counts))


def _count_transitions_until_shipment(events: DataFrame) -> DataFrame:
    """Count transitions between each pair of steps, up to each order's first shipment."""
    is_from_ship = F.col("from_type") == "ship"
    preceding = slice_window(["order_id"], EVENT_ORDER).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hot_order = F.when(F.isnotnull("slice"), F.col("order_id")).alias("hot_order")
    slice_counts = (
        moves(events)
        .withColumn("earlier_ships", F.count_if(is_from_ship).over(preceding))
        .filter("earlier_ships = 0")
        .groupBy(hot_order, "slice", "from_type", "to_type")
        .count()
    )
    # Hot (skewed) orders are split into slices; drop those after the first slice with a shipment.
    ship_slice = F.min(F.when(is_from_ship, F.col("slice"))).over(
        Window.partitionBy("hot_order")
    )
    return (
        slice_counts.withColumn("shipped_in", ship_slice)
        .filter(~is_from_ship & F.expr("shipped_in IS NULL OR slice <= shipped_in"))
        .groupBy("from_type", "to_type")
        .sum("count")
    )


def _solve_markov_chain(counts: dict[tuple[str, str | None], int]) -> pa.Table:
    steps = sorted({source for source, _ in counts})
    targets = [*steps, "ship", None]
    matrix = np.array(
        [counts.get((src, dst), 0) for src in steps for dst in targets], np.int64
    )
    matrix = matrix.reshape(len(steps), len(targets))
    visits = matrix.sum(axis=1)
    transition_probs = matrix / visits[:, None]
    coefficients = np.eye(len(steps)) - transition_probs[:, : len(steps)]
    return pa.table(
        {
            "event_type": pa.array(steps, pa.string()),
            "visits": visits,
            "ship_chance": np.linalg.solve(
                coefficients, transition_probs[:, targets.index("ship")]
            ),
            "expected_moves": np.linalg.solve(coefficients, np.ones(len(steps))),
        }
    )
