"""Validate that each order's events follow the sequence pick, pack, qc, ship.

The check uses a running count of an order's QC events. A flow is valid if and only if that count
is higher at the last ship than at the first pack that follows a pick. The counts can be computed
per slice and merged afterwards, so a skewed order's events are never processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import days_literal
from packlane.model import EVENT_ORDER, REQUIRED_STEPS
from packlane.operators.ordered import slice_window, assign_slices
from packlane.operators.spreading import spread
from packlane.operators.versions import is_valid_on

# The two validation flags, and the event types that each accepts as the QC step.
_QC_STEPS_BY_FLAG = {"is_sound": ["qc"], "is_checked": ["qc", "qc_failed"]}


def validate_flows(
    events: DataFrame, failing: str | None = None, at_most: int = 0
) -> DataFrame:
    """Return one row of validation flags per order id, including the null id.

    ``has_<step>`` marks which required steps occur. ``is_sound`` is true if all occur in order,
    with any other events in between. ``is_checked`` is the same, but also accepts ``qc_failed`` as
    the QC step. Pass either flag name as ``failing`` to return only the flows that fail it.
    ``at_most`` is an upper bound on the event count, used to size the partitions.
    """
    steps = events.select("order_id", *EVENT_ORDER, "event_type")
    sliced = spread(
        assign_slices(steps, "order_id", EVENT_ORDER), at_most, "order_id", "slice"
    )
    return _merge_slice_summaries(sliced, ["order_id"], failing)


def broken_flows(events: DataFrame, at_most: int = 0) -> DataFrame:
    """Return the ids of the orders to record as sequence errors in the anomaly log."""
    return validate_flows(events, failing="is_checked", at_most=at_most).select(
        "order_id"
    )


def broken_flow_timeline(
    events: DataFrame, load_dates: Sequence[date], at_most: int = 0
) -> DataFrame:
    """Return :func:`broken_flows` as of each load date. Input and output use validity intervals.

    An order is validated once per load that changed its events, so the work doesn't multiply
    with the number of loads. Only a skewed order, whose slices are processed independently, is
    validated for every load. ``at_most`` is an upper bound on the event count, used to size the
    partitions.
    """
    steps = events.select(
        "order_id", *EVENT_ORDER, "event_type", "valid_from", "valid_to"
    )
    window = Window.partitionBy("order_id", "slice")
    change_dates = F.array_union(
        *(F.collect_set(column).over(window) for column in ("valid_from", "valid_to"))
    )
    snapshot_dates = F.when(F.isnull("slice"), F.sort_array(change_dates)).otherwise(
        days_literal(load_dates)
    )
    snapshots = (
        spread(
            assign_slices(steps, "order_id", EVENT_ORDER), at_most, "order_id", "slice"
        )
        .withColumn("days", snapshot_dates)
        .select("*", F.posexplode("days").alias("place", "state_from"))
        .filter(
            is_valid_on(F.col("state_from"), F.col("valid_from"), F.col("valid_to"))
        )
        .withColumn("state_to", F.expr("get(days, place + 1)"))
    )
    invalid_flows = _merge_slice_summaries(
        snapshots, ["order_id", "state_from", "state_to"], failing="is_checked"
    )
    return invalid_flows.selectExpr(
        "order_id", "state_from AS valid_from", "state_to AS valid_to"
    )


def flow_faults(events: DataFrame) -> DataFrame:
    """Return the ``cause`` and ``missing_steps`` for each order that fails ``is_sound``.

    ``logged`` is false for orders that pass the anomaly rule only because it accepts ``qc_failed``.
    """
    missing_steps = F.concat_ws(
        ",", *(F.when(~F.col(f"has_{step}"), step) for step in REQUIRED_STEPS)
    )
    cause = (
        F.when(~F.col("has_ship"), "NOT_SHIPPED")
        .when(missing_steps != "", "SKIPPED_STEP")
        .otherwise("OUT_OF_ORDER")
    )
    invalid_flows = validate_flows(
        events.filter("order_id IS NOT NULL"), failing="is_sound"
    )
    return invalid_flows.select(
        "order_id",
        cause.alias("cause"),
        missing_steps.alias("missing_steps"),
        (~F.col("is_checked")).alias("logged"),
    )


def _merge_slice_summaries(
    steps: DataFrame, group_keys: Sequence[str], failing: str | None
) -> DataFrame:
    """Merge the per-slice partial aggregates into one row of validation flags per group."""
    prior_slices = (
        Window.partitionBy(*group_keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = {"picked_earlier": F.bool_or("has_pick").over(prior_slices)}
    flag_aggs = [
        F.bool_or(f"has_{step}").alias(f"has_{step}") for step in REQUIRED_STEPS
    ]
    for flag in _QC_STEPS_BY_FLAG:
        prefix_aggs[f"{flag}_before"] = F.coalesce(
            F.sum(f"{flag}_at_end").over(prior_slices), F.lit(0)
        )
        qc_count_at_pack = f"IF(picked_earlier, {flag}_at_pack, {flag}_at_picked_pack)"
        qc_count_increased = f"min({flag}_before + {qc_count_at_pack}) < max({flag}_before + {flag}_at_ship)"
        flag_aggs.append(F.expr(f"({qc_count_increased}) IS TRUE").alias(flag))

    slices = _summarize_slices(steps, group_keys)
    if failing:
        # Most flows are unsliced and already known to pass, so drop them before the next shuffle.
        passes = f"slice IS NULL AND {failing}_at_picked_pack < {failing}_at_ship"
        slices = slices.filter(f"({passes}) IS NOT TRUE")
    results = slices.withColumns(prefix_aggs).groupBy(*group_keys).agg(*flag_aggs)
    return results.filter(f"NOT {failing}") if failing else results


def _summarize_slices(steps: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate each slice: the steps present, and the running QC count at pack, ship and end."""
    event_type = F.col("event_type")
    running_window = slice_window(group_keys, EVENT_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    qc_counts = {
        flag: F.count_if(event_type.isin(types)).over(running_window)
        for flag, types in _QC_STEPS_BY_FLAG.items()
    }
    with_counts = steps.withColumns(
        {"picked": F.bool_or(event_type == "pick").over(running_window), **qc_counts}
    )

    def build_qc_aggs(flag: str) -> list[Column]:
        return [
            F.expr(f"min({flag}) FILTER (WHERE event_type = 'pack') AS {flag}_at_pack"),
            F.expr(f"min({flag}) FILTER (WHERE event_type = 'pack' AND picked)").alias(
                f"{flag}_at_picked_pack"
            ),
            F.expr(f"max({flag}) FILTER (WHERE event_type = 'ship') AS {flag}_at_ship"),
            F.expr(f"max({flag}) AS {flag}_at_end"),
        ]

    return with_counts.groupBy(*group_keys, "slice").agg(
        *(
            F.bool_or(event_type == step).alias(f"has_{step}")
            for step in REQUIRED_STEPS
        ),
        *(agg_expr for flag in _QC_STEPS_BY_FLAG for agg_expr in build_qc_aggs(flag)),
    )
