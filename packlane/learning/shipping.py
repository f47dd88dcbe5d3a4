"""Predict an order's lead time and late-shipment risk at the time it is placed.

Both are linear models over hashed features. They train in a few distributed passes and need no
vocabulary, so they handle null and unseen values. To avoid target leakage, features use only data
available when the order is placed, never its status or events.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.functions.text import normalize_text
from packlane.functions.times import day_literal
from packlane.operators.statistics import log_bin
from packlane.reports.shipping import ON_TIME, lead_hours, sla_status
from packlane.session import materialize

_NUM_HASHED_FEATURES = 1024
_NUM_DAILY_BINS = 10
_L2_REG_PARAM = 0.01


def _order_features() -> dict[str, Column]:
    return {
        "channel": normalize_text(F.col("order_channel")),
        "priority": F.col("priority_flag").cast("string"),
        "weekday": F.weekday("order_date").cast("string"),
        "log_items": log_bin(F.col("item_count"), 8) / 8,
    }


def _promised_date_features() -> dict[str, Column]:
    """Extend the order features with the days until the promised date and its feature crosses.

    The weekday cross captures whether those days span a weekend. The first ``_NUM_DAILY_BINS``
    days get one bin each; after that, bins double in width.
    """
    days = F.datediff("promised_ship_date", "order_date")
    extra_days = days - _NUM_DAILY_BINS
    days_bin = F.when(
        extra_days > 0, _NUM_DAILY_BINS + log_bin(extra_days, 1)
    ).otherwise(days)
    features = _order_features()
    crosses = {
        f"days_and_{name}": F.concat_ws("/", days_bin, features[name])
        for name in ("channel", "priority", "weekday")
    }
    item_rate = features["log_items"] / (days + 1)
    return {
        **features,
        **crosses,
        "days": days_bin.cast("string"),
        "log_items_per_day": item_rate,
    }


def _train_test_split(
    orders: DataFrame, features: dict[str, Column], label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled orders into train (placed before ``cutoff``) and test (on or after) sets."""
    is_train = F.col("order_date") < day_literal(cutoff)
    columns = [feature.alias(name) for name, feature in features.items()]
    valid_df = orders.filter("order_id IS NOT NULL")
    examples = materialize(
        valid_df.select("order_id", label, is_train.alias("is_past"), *columns)
    )
    return examples.filter("is_past"), examples.filter("NOT is_past")


def _hash_features(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(df)


def late_shipment_risk(shipped: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders placed before ``cutoff`` and predict ``risk`` for later orders.

    ``risk`` is the probability that the order does not ship on time; ``missed`` is the true label.
    """
    features = _promised_date_features()
    missed = (F.col("sla_status") != ON_TIME).alias("missed")
    train_df, test_df = _train_test_split(sla_status(shipped), features, missed, cutoff)
    # Aggregate identical examples into one weighted row to keep training iterations cheap.
    label = F.col("missed").cast("double").alias("label")
    weighted_df = materialize(train_df.groupBy(*features, label).count())
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        smoothed_rate = (label_counts.get(1.0, 0) + 1) / (
            sum(label_counts.values()) + 2
        )
        return test_df.select("order_id", "missed", F.lit(smoothed_rate).alias("risk"))
    estimator = LogisticRegression(
        weightCol="count", regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4
    )
    model = estimator.fit(_hash_features(weighted_df, features))
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(_hash_features(test_df, features)).select(
        "order_id", "missed", risk
    )


def lead_time_estimate(shipped: DataFrame, cutoff: date) -> DataFrame:
    """Train on orders placed before ``cutoff`` and return ``predicted_hours`` for later orders.

    The model is fitted to log-transformed hours, so it predicts a typical lead time that is not
    skewed by a few stalled orders.
    """
    features = _order_features()
    train_df, test_df = _train_test_split(
        shipped, features, lead_hours().alias("actual_hours"), cutoff
    )
    weighted_df = materialize(
        train_df.filter("actual_hours IS NOT NULL")
        .groupBy(*features)
        .agg(F.avg(F.log1p("actual_hours")).alias("label"), F.count("*").alias("count"))
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored_df = test_df.withColumn("prediction", F.lit(max_label or 0.0))
    else:
        estimator = LinearRegression(
            weightCol="count", regParam=_L2_REG_PARAM, solver="normal"
        )
        scored_df = estimator.fit(_hash_features(weighted_df, features)).transform(
            _hash_features(test_df, features)
        )
    clipped_prediction = F.greatest(
        F.least("prediction", F.lit(max_label)), F.lit(min_label)
    )
    predicted_hours = F.expm1(clipped_prediction).alias("predicted_hours")
    return scored_df.select("order_id", "actual_hours", predicted_hours)
