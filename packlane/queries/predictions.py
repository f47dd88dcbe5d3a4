"""Model predictions, alongside actual outcomes where available."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from packlane.learning import forecast, outliers, shipping
from packlane.model import ORDERS
from packlane.queries.defaults import (
    HISTORY_END,
    PERIOD_START,
    RUN_DATE,
    TRAINING_CUTOFF,
)
from packlane.queries.workforce import kpi_throughput_rate
from packlane.reports.shipping import with_ship_time
from packlane.sources.raw_folder import RawFolder


def _read_orders_with_ship_time(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = RawFolder(spark, data_dir)
    return with_ship_time(
        folder.clean(ORDERS, "order_channel", "priority_flag"), folder.scans()
    )


def late_shipment_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the late-shipment probability for each order placed on or after ``cutoff``."""
    return shipping.late_shipment_risk(
        _read_orders_with_ship_time(spark, data_dir), cutoff
    )


def ship_lead_time_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the shipping lead time in hours for each order placed on or after ``cutoff``."""
    return shipping.lead_time_estimate(
        _read_orders_with_ship_time(spark, data_dir), cutoff
    )


def hub_throughput_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = PERIOD_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Forecast daily events per hub for the two weeks after the ``start`` to ``end`` history."""
    return forecast.hub_forecast(kpi_throughput_rate(spark, data_dir), start, end)


def unusual_order_flows(
    spark: SparkSession,
    data_dir: str,
    today: date = RUN_DATE,
    threshold: float = outliers.OUTLIER_THRESHOLD,
    with_kept_promises: bool = False,
) -> DataFrame:
    """Rank orders not flagged by the anomaly rules by outlier score on steps, waits and value.

    See :func:`packlane.learning.outliers.score_order_outliers` for the parameters.
    """
    folder = RawFolder(spark, data_dir)
    orders = folder.clean(ORDERS, "order_value", "item_count")
    return outliers.score_order_outliers(
        orders, folder.scans(), today, threshold, with_kept_promises=with_kept_promises
    )
