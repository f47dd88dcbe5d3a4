"""Outlier detection for orders that do not violate any anomaly rule.

The model is a set of histograms (Goldstein and Dengel, "Histogram-based Outlier Score", 2012),
one per feature group and context, e.g. the step after pack, the wait between pack and qc, or the
value and scan count of orders with about four items. An observation's surprisal is log2 of the
modal bin's count divided by its own bin's count. The model is nonparametric, all feature groups
share one scale, and every score can be traced to a single observation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import hours_between, start_of_day
from packlane.operators.joins import lookup_join_null_safe
from packlane.operators.ranking import rank_descending
from packlane.operators.statistics import log_bin
from packlane.quality.anomalies import is_past_promised_date
from packlane.quality.flow_checks import broken_flows
from packlane.reports.flows import moves
from packlane.reports.shipping import overdue_orders
from packlane.session import materialize

FEATURE_GROUPS = ("step", "wait", "scans", "value")

# An order with this score is about a thousand times less likely than the most typical order.
OUTLIER_THRESHOLD = 10.0


def score_order_outliers(
    orders: DataFrame,
    events: DataFrame,
    today: date,
    threshold: float = OUTLIER_THRESHOLD,
    *,
    with_kept_promises: bool = False,
) -> DataFrame:
    """Fit on all orders, then score and rank those not flagged by the anomaly rules.

    ``score`` sums an order's maximum surprisal per feature group, and ``reason`` describes its
    highest-surprisal observation. ``is_unusual`` is true if the score is at least ``threshold``.

    The rules eventually flag every order, once its promised date passes. ``with_kept_promises``
    also ranks orders that were flagged only for that reason and were not actually overdue.
    """
    # Transitions are clustered by order, so partial aggregation per order reduces shuffle size.
    transitions = materialize(moves(events))
    events = transitions.withColumnRenamed("from_type", "event_type")
    if with_kept_promises:
        late_orders = overdue_orders(orders, events, today)
    else:
        late_orders = orders.filter(is_past_promised_date(today))
    flagged = broken_flows(events).union(late_orders.select("order_id"))
    unflagged = orders.select("order_id").join(flagged, "order_id", "left_anti")

    scores = _score_observations(_build_observations(orders, transitions))
    ranked = rank_descending(materialize(scores.join(unflagged, "order_id")), "score")
    is_unusual = (F.col("score") >= threshold).alias("is_unusual")
    surprisal_columns = (f"{group}_surprise" for group in FEATURE_GROUPS)
    return ranked.select(
        "order_id", "rank", "score", is_unusual, "reason", *surprisal_columns
    )


def _build_observations(orders: DataFrame, transitions: DataFrame) -> DataFrame:
    """Build rows of ``order_id``, ``aspect``, ``context``, ``bin`` and the unbinned ``amount``."""

    def numeric_feature(group: str, context: Column, amount: Column) -> Column:
        return feature_struct(group, context, log_bin(amount, 1), amount)

    def feature_struct(
        group: str, context: Column, bin_name: Column, amount: Column
    ) -> Column:
        return F.struct(
            F.lit(group).alias("aspect"),
            context.alias("context"),
            bin_name.cast("string").alias("bin"),
            amount.cast("double").alias("amount"),
        )

    def concat(*parts: Column | str) -> Column:
        return F.concat(*(F.lit(part) for part in parts))

    from_type = F.col("from_type")
    to_type = F.col("to_type")
    next_step = F.coalesce(to_type, F.lit("none"))
    transition_features = F.array(
        feature_struct(
            "step", concat("step after ", from_type), next_step, F.lit(None)
        ),
        numeric_feature(
            "wait",
            concat("minutes from ", from_type, " to ", to_type),
            F.col("wait") / 60,
        ),
    )

    scan_stats = transitions.groupBy("order_id").agg(
        F.count("*").alias("scans"), F.min("event_time").alias("first_scan")
    )
    min_items = F.pow(2, F.floor(F.log2("item_count"))).cast("long")
    size_label = concat(" for ", min_items, " to ", min_items * 2 - 1, " items")
    hours_to_first_scan = hours_between(
        start_of_day(F.col("order_date")), F.col("first_scan")
    )
    order_features = F.array(
        numeric_feature(
            "wait", F.lit("hours until the first scan"), hours_to_first_scan
        ),
        numeric_feature("scans", concat("scans", size_label), F.col("scans")),
        numeric_feature("value", concat("value", size_label), F.col("order_value")),
    )
    return (
        transitions.select("order_id", F.inline(transition_features))
        .union(
            orders.join(scan_stats, "order_id", "left").select(
                "order_id", F.inline(order_features)
            )
        )
        .filter("bin IS NOT NULL")
    )


def _score_observations(observations: DataFrame) -> DataFrame:
    # Contexts come from the event types and bins are logarithmic, so the model is always small.
    bin_keys = ["context", "bin"]
    max_bin_count = F.max("count").over(Window.partitionBy("context"))
    model = observations.groupBy(*bin_keys).count()
    model = model.select(
        *bin_keys, F.log2(max_bin_count / F.col("count")).alias("surprise")
    )

    surprisal = F.col("surprise")
    max_surprisals = {
        f"{group}_surprise": F.max(
            F.when(F.col("aspect") == group, surprisal).otherwise(0)
        )
        for group in FEATURE_GROUPS
    }
    top_feature = F.max(F.struct("surprise", "context", "amount", "bin"))
    top_value = F.coalesce(
        F.round(top_feature["amount"], 1).cast("string"), top_feature["bin"]
    )
    return (
        lookup_join_null_safe(observations, F.broadcast(model), bin_keys)
        .groupBy("order_id")
        .agg(
            F.round(sum(max_surprisals.values()), 2).alias("score"),
            F.concat_ws(": ", top_feature["context"], top_value).alias("reason"),
            *(F.round(value, 2).alias(name) for name, value in max_surprisals.items()),
        )
    )
