from __future__ import annotations

import itertools
import re
from decimal import Decimal

import pytest

from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, INVENTORY, ORDERS
from packlane.operators import ordered
from packlane.plans import logs
from packlane.quality import cleaning
from packlane.quality.anomalies import anomaly_rate
from packlane.quality.exceptions import find_exceptions
from packlane.quality.flow_checks import broken_flows, flow_faults, validate_flows
from packlane.quality.identity import identity_groups
from packlane.session import materialize
from tests.building import at, make_clean_df, day, make_flow_events, raw
from tests.comparing import sorted_rows


@pytest.mark.parametrize("rows_per_slice", [2, 10**9])
def test_flow_validation_matches_regex_on_all_short_paths(
    spark, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    steps = ("pick", "pack", "qc", "ship", "qc_failed")
    paths = [
        " ".join(path)
        for n in range(1, 7)
        for path in itertools.product(steps, repeat=n)
    ]
    events_df = materialize(make_flow_events(spark, dict(enumerate(paths))))
    expected = [
        (
            order_id,
            *(bool(re.search(f"pick.*pack.*{qc}.*ship", path)) for qc in ("qc ", "qc")),
        )
        for order_id, path in enumerate(paths)
    ]
    assert (
        sorted_rows(
            validate_flows(events_df).select("order_id", "is_sound", "is_checked")
        )
        == expected
    )
    assert sorted_rows(broken_flows(events_df)) == [
        row[:1] for row in expected if not row[2]
    ]


def test_flow_faults_report_cause_and_missing_steps(spark):
    paths = {
        1: "pick pick pack qc_failed rework qc ship",
        2: "rework",
        3: "pick pack qc_failed ship",
        4: "pack pick qc ship",
        None: "pick",
    }
    assert sorted_rows(flow_faults(make_flow_events(spark, paths))) == [
        (2, "NOT_SHIPPED", "pick,pack,qc,ship", True),
        (3, "SKIPPED_STEP", "qc", False),
        (4, "OUT_OF_ORDER", "", True),
    ]


def test_anomaly_detection_is_idempotent_per_run_time(spark, warehouse):
    orders_df = make_clean_df(
        spark, ORDERS, {"order_id": 1}, {"order_id": 2, "promised_ship_date": day(4)}
    )
    inventory_df = make_clean_df(
        spark, INVENTORY, {"inventory_id": 2, "reserved_qty": 11}, {"reserved_qty": 10}
    )
    events_df = make_flow_events(spark, {1: "pick pack qc ship", None: "pick"})
    for run_time in (at(4), at(4), at(4, 1)):
        status = logs.detect_anomalies(
            warehouse, orders_df, inventory_df, events_df, run_time
        )
    log_df = warehouse.read("anomaly_log")

    assert status == "ANOMALY DETECTION COMPLETED"
    expected = [
        ("1", "SLA_BREACH", "Late shipment"),
        ("2", "INVENTORY_MISMATCH", "Reserved > stock"),
        (None, "SEQUENCE_ERROR", "Invalid process flow"),
    ]
    assert sorted_rows(log_df) == [
        (*anomaly, time) for anomaly in expected for time in (at(4), at(4, 1))
    ]
    assert sorted_rows(anomaly_rate(orders_df, log_df)) == [(100.0,)]
    assert sorted_rows(anomaly_rate(orders_df, log_df, order_rules_only=True)) == [
        (50.0,)
    ]


def test_each_order_has_at_most_one_exception(spark):
    orders_df = make_clean_df(
        spark,
        ORDERS,
        {"order_id": 1},
        {"order_id": 2, "customer_id": None},
        {"order_id": 3, "customer_id": 9, "promised_ship_date": day(0)},
        {"order_id": 4, "customer_id": 9, "promised_ship_date": None},
    )
    customers_df = make_clean_df(
        spark, CUSTOMERS, {"customer_id": 1}, {"customer_id": None}
    )
    exceptions_df = find_exceptions(orders_df, customers_df, at(5)).select(
        "record_id", "error_type"
    )
    assert sorted_rows(exceptions_df) == [
        ("2", "MISSING_CUSTOMER"),
        ("3", "TIMELINE_ERROR"),
    ]


def test_every_event_is_final_or_rejected_with_first_error(spark):
    events_by_reason = {
        None: {"event_time": at(1)},
        "BAD_TYPE": {"event_type": "PICK", "order_id": None},
        "UNKNOWN_ORDER": {"order_id": None, "employee_id": 9},
        "UNKNOWN_EMPLOYEE": {"employee_id": None, "event_time": None},
        "NO_TIME": {"event_time": None},
        "BEFORE_ORDER": {"event_time": at(1, -0.001)},
    }
    events_df = make_clean_df(
        spark,
        EVENTS,
        *(row | {"remarks": reason} for reason, row in events_by_reason.items()),
    )
    orders_df = make_clean_df(spark, ORDERS, {}, {"order_id": None})
    employees_df = make_clean_df(spark, EMPLOYEES, {}, {"employee_id": None})
    rejected_df = cleaning.rejected_events(events_df, orders_df, employees_df).select(
        "remarks", "reason"
    )
    final_df = cleaning.filter_valid_event_times(
        cleaning.valid_events(events_df, orders_df, employees_df)
    )
    assert sorted_rows(rejected_df) == sorted(
        (reason, reason) for reason in events_by_reason if reason
    )
    assert sorted_rows(final_df.select("remarks")) == [(None,)]


def test_lineage_appends_only_new_loads(spark, warehouse):
    loads = [{"order_id": 1}, {"order_id": 1, "item_count": 0, "load_date": day(2)}]
    logs.log_lineage(warehouse, ORDERS, raw(spark, ORDERS, *loads[:1]))
    logs.log_lineage(warehouse, ORDERS, raw(spark, ORDERS, *loads))
    lineage_rows = sorted_rows(warehouse.read("data_lineage"))
    assert lineage_rows == [("orders_clean", at(1), 1), ("orders_clean", at(2), 0)]


def test_identity_resolution_is_transitive_and_ignores_placeholders(spark):
    # Synthetic contact details.
    contacts = {
        4: (" Ona@Test.example", 0),
        2: ("ona@test.example ", 5551),
        3: (None, 5551),
        5: ("none", 0),
        6: ("none", None),
        7: ("É@test.example", None),
        8: ("é@test.example", 5552),
        None: ("ona@test.example", 5552),
    }
    rows = [
        {
            "customer_id": key,
            "email": email,
            "phone": None if phone is None else Decimal(phone),
        }
        for key, (email, phone) in contacts.items()
    ]
    groups = sorted_rows(identity_groups(make_clean_df(spark, CUSTOMERS, *rows)))
    assert groups == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        *((key, key, 1) for key in (5, 6, 7, 8)),
    ]
