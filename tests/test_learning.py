"""Test model accuracy on held-out orders and days, and check for data leakage."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from packlane.learning import forecast, outliers, shipping
from packlane.model import EVENTS, ORDERS
from packlane.queries import predictions, sql
from packlane.queries.defaults import (
    HISTORY_END,
    PERIOD_START,
    RUN_DATE,
    TRAINING_CUTOFF,
)
from packlane.reports.shipping import with_ship_time
from tests.building import at, make_clean_df, day, make_df
from tests.comparing import assert_same_rows, sorted_rows, run_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def orders(data_dir):
    return run_sql(sql.statement("orders_with_status"), data_dir).to_pandas()


def test_late_shipment_risk_meets_auc_threshold_and_is_calibrated(
    spark, data_dir, orders
):
    scored = predictions.late_shipment_risk(spark, data_dir).toArrow().to_pandas()
    scored = scored.merge(orders[orders.promised_ship_date < RUN_DATE], on="order_id")
    num_late = scored.missed.sum()
    num_on_time = (~scored.missed).sum()
    u_statistic = (
        scored.risk.rank()[scored.missed].sum() - num_late * (num_late + 1) / 2
    )
    assert u_statistic / (num_late * num_on_time) >= 0.75
    assert scored.risk.mean() == pytest.approx(scored.missed.mean(), abs=0.05)


def test_lead_time_estimate_outperforms_median_baseline(spark, data_dir, orders):
    scored = (
        predictions.ship_lead_time_estimate(spark, data_dir)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    median = orders[orders.order_date < TRAINING_CUTOFF].lead_hours.median()
    mae = (scored.actual_hours - scored.predicted_hours).abs().mean()
    assert mae <= 0.9 * (scored.actual_hours - median).abs().mean()


def test_forecast_outperforms_hub_mean_baseline(spark, data_dir):
    forecasts = (
        predictions.hub_throughput_forecast(spark, data_dir).toArrow().to_pandas()
    )
    throughput = (
        run_sql(sql.statement("kpi_throughput_rate"), data_dir).to_pandas().dropna()
    )
    history = throughput[
        throughput.event_hour.dt.date.between(PERIOD_START, HISTORY_END)
    ]
    baseline = forecasts.hub_id.map(
        history.groupby("hub_id").events_per_hour.sum() / 70
    )
    squared_error = ((forecasts.actual_events - forecasts.forecast_events) ** 2).sum()
    assert squared_error < ((forecasts.actual_events - baseline) ** 2).sum()


@pytest.mark.parametrize(
    "model", [shipping.late_shipment_risk, shipping.lead_time_estimate]
)
def test_held_out_outcomes_do_not_leak_into_predictions(odd_folder, model):
    orders_df = with_ship_time(odd_folder.clean(ORDERS), odd_folder.scans())
    is_before_cutoff = F.col("order_date") < TRAINING_CUTOFF
    masked_df = orders_df.withColumns(
        {
            "ship_time": F.when(is_before_cutoff, F.col("ship_time")),
            "status": F.lit("unknown"),
        }
    )
    scores_df, masked_scores_df = (
        model(df, TRAINING_CUTOFF) for df in (orders_df, masked_df)
    )
    assert_same_rows(scores_df, masked_scores_df, ignoring=["missed", "actual_hours"])


def test_forecast_captures_weekly_seasonality_and_ignores_spike(spark):
    baseline = {n: 10 if day(n).weekday() >= 5 else 100 for n in range(1, 36)}
    volumes = baseline | {10: 900} | {n: 5000 for n in range(29, 36)}
    hourly_rows = [
        (hub, at(n, 9), hub * volume) for n, volume in volumes.items() for hub in (1, 3)
    ]
    schema = "hub_id bigint, event_hour timestamp_ntz, events_per_hour bigint"
    forecast_df = forecast.hub_forecast(
        make_df(spark, schema, hourly_rows), day(1), day(28), horizon_days=7
    )
    assert sorted_rows(forecast_df) == [
        (hub, day(n), hub * 5000, pytest.approx(hub * baseline[n]))
        for hub in (1, 3)
        for n in range(29, 36)
    ]


def test_risk_distinguishes_long_promised_lead_times(spark):
    def make_order(key, promised_days, order_day):
        ship_time = at(order_day, 24 * 20)
        return (
            key,
            day(order_day),
            day(order_day + promised_days),
            1,
            "web",
            0,
            ship_time,
        )

    rows = [
        make_order(key, days, 1 if key < 200 else 60)
        for key, days in enumerate([12, 400] * 101)
    ]
    schema = (
        "order_id bigint, order_date date, promised_ship_date date, item_count int, "
        "order_channel string, priority_flag int, ship_time timestamp_ntz"
    )
    risk_df = shipping.late_shipment_risk(make_df(spark, schema, rows), day(50))
    (_, _, near_deadline_risk), (_, _, far_deadline_risk) = sorted_rows(risk_df)
    assert near_deadline_risk > 0.9 > 0.1 > far_deadline_risk


def make_orders_and_scans(spark, paths, stalled):
    """Build orders due to ship on day 9 and their scans. ``stalled`` orders wait 90 hours for QC."""
    rng, scans = random.Random(2), []
    for order_id, path in paths.items():
        hours = 8.0
        for step in path.split():
            hours += 90 if order_id in stalled and step == "qc" else rng.uniform(1, 3)
            scan = {
                "order_id": order_id,
                "event_type": step,
                "event_time": at(1, hours),
            }
            scans.append(scan | {"event_id": len(scans)})
    order_rows = [
        {"order_id": order_id, "promised_ship_date": day(9)} for order_id in paths
    ]
    order_rows[3]["order_value"] = Decimal("50000.00")
    return make_clean_df(spark, ORDERS, *order_rows), make_clean_df(
        spark, EVENTS, *scans
    )


DEFAULT_PATHS = dict.fromkeys(range(200), "pick pack qc ship")


def test_injected_outliers_rank_highest_with_reasons(spark):
    paths = DEFAULT_PATHS | {1: "pick pack qc ship rework ship", 4: "rework ship"}
    input_dfs = make_orders_and_scans(spark, paths, stalled={2})
    scores_df = outliers.score_order_outliers(
        *input_dfs, day(30), with_kept_promises=True
    )
    reasons = dict(
        sorted_rows(scores_df.filter("rank <= 3").select("order_id", "reason"))
    )
    assert reasons == {
        1: "step after ship: rework",
        2: "minutes from pack to qc: 5400.0",
        3: "value for 1 to 1 items: 50000.0",
    }
    assert outliers.score_order_outliers(*input_dfs, day(30)).isEmpty()


def test_all_orders_meeting_outlier_threshold_are_flagged(spark):
    stalled = range(0, 20)
    scores_df = outliers.score_order_outliers(
        *make_orders_and_scans(spark, DEFAULT_PATHS, stalled), day(9), threshold=2
    )
    scored = sorted_rows(scores_df.select("order_id", "score", "is_unusual"))
    assert [key for key, *_ in scored] == list(DEFAULT_PATHS)
    assert all(is_unusual == (score >= 2) for _, score, is_unusual in scored)
    assert all(is_unusual for key, _, is_unusual in scored if key in stalled)
