"""Daily volume forecasts per hub, used for staffing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import day_literal

# Half-life of the exponential decay that weights past days when estimating a hub's share.
_HALF_LIFE_DAYS = 28

# Prior strength: at this many events, a hub's weekday seasonality weighs as much as the network's.
_PATTERN_PRIOR_EVENTS = 200


def hub_forecast(
    throughput: DataFrame,
    history_start: date,
    history_end: date,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily volume after ``history_end`` for every hub active in the history period.

    The forecast is the network's median volume for that weekday (robust to promotion spikes),
    multiplied by the hub's share of network volume and a hub-specific weekday seasonality factor.
    ``throughput`` holds hourly counts; those after ``history_end`` only populate ``actual_events``.

    All steps after the first aggregation operate on one row per hub and day.
    """
    start_date = day_literal(history_start)
    end_date = day_literal(history_end)
    horizon_end = day_literal(history_end + timedelta(days=horizon_days))
    day = F.col("day")
    daily_counts = (
        throughput.withColumn("day", F.col("event_hour").cast("date"))
        .filter(F.isnotnull("hub_id") & day.between(start_date, horizon_end))
        .groupBy("hub_id", "day")
        .agg(F.sum("events_per_hour").alias("events"))
    )
    calendar = (
        daily_counts.groupBy("hub_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "events"))).alias(
                "by_day"
            )
        )
        .filter(F.array_min(F.map_keys("by_day")) <= end_date)
        .withColumn("day", F.explode(F.sequence(start_date, horizon_end)))
        .select(
            "hub_id",
            "day",
            F.weekday("day").alias("weekday"),
            F.coalesce(F.try_element_at("by_day", day), F.lit(0)).alias("events"),
        )
        .withColumn("network", F.sum("events").over(Window.partitionBy("day")))
    )

    def decayed_sum(column: str) -> Column:
        weight = F.pow(0.5, F.datediff(end_date, day) / _HALF_LIFE_DAYS)
        return F.sum(F.when(day <= end_date, weight * F.col(column)).otherwise(0))

    hub_window = Window.partitionBy("hub_id")
    weekday_window = Window.partitionBy("hub_id", "weekday")
    network_median = F.median(F.when(day <= end_date, F.col("network")))
    volume = F.coalesce(
        network_median.over(weekday_window), network_median.over(hub_window)
    )
    share = decayed_sum("events").over(hub_window) / decayed_sum("network").over(
        hub_window
    )
    observed = decayed_sum("events").over(weekday_window)
    expected = decayed_sum("network").over(weekday_window)
    seasonality = (observed + _PATTERN_PRIOR_EVENTS) / (
        expected * share + _PATTERN_PRIOR_EVENTS
    )
    return calendar.select(
        "hub_id",
        day.alias("forecast_date"),
        F.col("events").alias("actual_events"),
        (volume * share * seasonality).alias("forecast_events"),
    ).filter(F.col("forecast_date") > end_date)
