from __future__ import annotations

import pytest

from packlane.model import EMPLOYEES, EVENTS, INVENTORY, ORDERS
from packlane.reports import shipping, stock, workforce
from packlane.reports.flows import event_sequences, step_ship_probability
from tests.building import at, make_clean_df, day, make_flow_events, raw
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def shipped(spark):
    """Return orders placed on day 1 and promised for day 3, with their ship times."""
    ship_times = [
        (1, at(3)),
        (1, at(9)),
        (2, at(3, 9)),
        (3, None),
        (5, at(0)),
        (None, at(2)),
    ]
    events = [
        {"order_id": o, "event_time": time, "event_type": "ship"}
        for o, time in ship_times
    ]
    orders = make_clean_df(
        spark, ORDERS, *({"order_id": key} for key in (1, 2, 3, 4, 5, None))
    )
    return shipping.with_ship_time(
        orders, make_clean_df(spark, EVENTS, {"order_id": 4}, *events)
    )


def test_sla_deadline_is_start_of_promised_day_unless_end_of_day_is_set(shipped):
    statuses = shipping.sla_status(shipped)
    assert dict(sorted_rows(statuses.select("order_id", "sla_status"))) == {
        1: "ON TIME",
        2: "LATE",
        3: "NOT SHIPPED",
        4: "NOT SHIPPED",
        5: "ON TIME",
        None: "NOT SHIPPED",
    }
    assert sorted_rows(shipping.sla_breakdown(statuses)) == [(6, 2)]
    assert sorted_rows(shipping.sla_score(statuses)) == [(40.0,)]
    assert sorted_rows(
        shipping.sla_score(shipping.sla_status(shipped, end_of_day=True))
    ) == [(60.0,)]


def test_ship_event_with_null_time_counts_as_shipped(shipped):
    assert sorted_rows(shipping.missing_shipments(shipped)) == [(4,), (None,)]
    assert sorted_rows(shipping.shipped_rate(shipped)) == [(80.0,)]


def test_backlog_never_closes_order_before_order_date(shipped):
    assert sorted_rows(shipping.daily_backlog(shipped)) == [
        (day(1), 6, 1, 5),
        (day(3), 0, 2, 3),
    ]


def test_event_sequences_sort_by_time_then_id_with_nulls_last(spark):
    steps = [
        (1, None, "ship"),
        (None, at(1), "qc"),
        (3, at(1), "pack"),
        (2, at(1), "pick"),
    ]
    rows = (
        dict(zip(("event_id", "event_time", "event_type"), s, strict=True))
        for s in steps
    )
    sequences = event_sequences(make_clean_df(spark, EVENTS, *rows))
    assert sorted_rows(sequences) == [(1, "pick -> pack -> qc -> ship")]


def test_ship_probability_handles_loops_and_ignores_events_after_shipment(spark):
    events = make_flow_events(
        spark, {1: "pick pick ship pack", 2: "pick", 3: "qc pick ship"}
    )
    assert sorted_rows(step_ship_probability(events)) == [
        ("pick", 4, pytest.approx(2 / 3), pytest.approx(4 / 3)),
        ("qc", 1, pytest.approx(2 / 3), pytest.approx(7 / 3)),
    ]


def test_productivity_with_overnight_zero_length_and_unparseable_shifts(spark):
    shift_ends = {
        1: "01-01-2024 16:00",
        2: "01-01-2024",
        3: "01-01-2024 08:59",
        4: "tbd",
    }
    shifts = ({"employee_id": key, "shift_end": end} for key, end in shift_ends.items())
    employees = make_clean_df(spark, EMPLOYEES, *shifts)
    events = make_clean_df(
        spark, EVENTS, {"event_id": None}, *({"employee_id": k} for k in (1, 2, 3))
    )
    assert sorted_rows(workforce.employee_productivity(employees, events)) == [
        (1, 1, 8, 0.13),
        (2, 1, -8, -0.13),
        (3, 1, 0, None),
        (4, 0, None, None),
    ]


def test_first_pass_yield_attributes_first_qc_to_most_recent_packer(spark):
    # A trailing digit is the ID of the employee who performed the step.
    paths = {
        1: "pick pack1 qc_failed rework pack1 qc ship",
        2: "pick pack2 pick qc_failed rework qc ship",
        3: "qc pack1 pack2 qc ship",
        4: "pick pack1 ship",
    }
    events = [
        {
            "order_id": order_id,
            "event_type": step.rstrip("12"),
            "employee_id": int(step[-1]) if step[-1].isdigit() else 3,
            "event_time": at(1, step_index),
            "event_id": 10 * order_id + step_index,
        }
        for order_id, path in paths.items()
        for step_index, step in enumerate(path.split())
    ]
    employees = make_clean_df(
        spark, EMPLOYEES, *({"employee_id": key} for key in (1, 2, 3))
    )
    yields = workforce.first_pass_yield(
        employees, make_clean_df(spark, EVENTS, *events)
    )
    assert sorted_rows(yields.drop("hub_id")) == [(1, 1, 0, 0.0), (2, 2, 1, 50.0)]


def test_work_in_progress_counts_orders_per_step_until_first_shipment(spark):
    events = make_flow_events(spark, {1: "pick pack ship rework", 2: "pick"})
    wip_df = workforce.work_in_progress(make_clean_df(spark, EMPLOYEES, {}), events)
    assert sorted_rows(wip_df.drop("hub_id")) == [
        ("pack", at(1, 1), 1, 0, 1),
        ("pack", at(1, 2), 0, 1, 0),
        ("pick", at(1, 0), 2, 0, 2),
        ("pick", at(1, 1), 0, 1, 1),
    ]


def test_shortage_spans_loads_without_updates_until_covered_or_dropped(spark):
    reserved_by_day = {1: 12, 3: 15, 4: 2, 5: 11, 6: -1, 7: 13}
    rows = (
        {"load_date": day(n), "reserved_qty": units}
        for n, units in reserved_by_day.items()
    )
    other_sku_row = {"sku_id": 2, "load_date": day(2)}
    periods = stock.shortage_periods(raw(spark, INVENTORY, *rows, other_sku_row))
    assert sorted_rows(periods.drop("warehouse_id", "sku_id")) == [
        (day(1), day(4), 3, 5, "COVERED"),
        (day(5), day(6), 1, 1, "DROPPED"),
        (day(7), None, 1, 3, "OPEN"),
    ]


def test_reorder_list_suggests_warehouse_with_largest_surplus(spark):
    on_hand = {1: 0, 2: 7, 3: 8, 5: 17, 4: 17, None: 99}
    rows = (
        {"warehouse_id": key, "on_hand_qty": units} for key, units in on_hand.items()
    )
    assert sorted_rows(stock.reorder_list(make_clean_df(spark, INVENTORY, *rows))) == [
        (1, 1, -2, 7, 21, 4)
    ]
