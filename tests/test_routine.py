"""Tests for warehouse maintenance: cycles, load withdrawals, live views, reports and retention."""

from __future__ import annotations

import pytest

from packlane import access
from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packlane.plans import gold, logs, reporting, routine, silver
from packlane.quality.anomalies import finding_ages
from packlane.reports import workforce
from packlane.sources.warehouse import Warehouse
from tests.building import at, day, make_df, raw
from tests.comparing import assert_same_rows, sorted_rows
from tests.stopping import Stopped, vacuum_tables, fail_before_commit


def append_raw_rows(warehouse, entity, *rows):
    warehouse[entity.raw_table].append(raw(warehouse.spark, entity, *rows))


def get_table_versions(warehouse):
    return {name: table.version() for name, table in warehouse.tables.items()}


def test_completed_cycle_is_not_rerun_even_after_vacuum(spark, warehouse):
    append_raw_rows(warehouse, ORDERS, {"customer_id": 9})
    append_raw_rows(warehouse, CUSTOMERS, {})
    routine.run_cycle(spark, warehouse.root, at(5))
    append_raw_rows(warehouse, CUSTOMERS, {"load_date": day(5), "segment": "Trade"})
    counts = dict(sorted_rows(routine.run_cycle(spark, warehouse.root, at(5, 1))))
    assert [
        counts[log] for log in ("anomaly_log", "exception_log", "data_lineage")
    ] == [2, 2, 2]
    assert sorted_rows(warehouse.read("dim_customers").select("segment")) == [
        ("Trade",)
    ]

    routine.compact_tables(warehouse)
    vacuum_tables(*warehouse.tables.values())
    append_raw_rows(warehouse, ORDERS, {"order_id": 2, "load_date": day(6)})
    versions_before = get_table_versions(warehouse)
    assert dict(sorted_rows(routine.run_cycle(spark, warehouse.root, at(5)))) == counts
    assert get_table_versions(warehouse) == versions_before


def test_refresh_does_not_reapply_loads_after_vacuum(spark, warehouse):
    loads = [{"order_id": number, "load_date": day(number)} for number in (1, 2, 3)]
    silver.refresh_clean_tables(warehouse, {ORDERS: raw(spark, ORDERS, *loads[:2])})
    vacuum_tables(warehouse["orders_clean"])
    report = silver.refresh_clean_tables(
        warehouse, {ORDERS: raw(spark, ORDERS, *loads)}
    )
    assert sorted_rows(report) == [("orders_clean", day(3), 1, 0, 0, 3)]


def test_failed_withdrawal_resumes_idempotently_and_load_stays_excluded(warehouse):
    bad_load = {"load_date": day(2)}
    append_raw_rows(warehouse, CUSTOMERS, bad_load)
    append_raw_rows(
        warehouse,
        ORDERS,
        {},
        bad_load | {"order_date": day(2)},
        bad_load | {"order_id": 2},
    )
    for entity in (CUSTOMERS, ORDERS):
        silver.take_in(warehouse, entity, warehouse.read(entity.raw_table))
    with fail_before_commit(warehouse["raw_orders"]), pytest.raises(Stopped):
        routine.withdraw_load(warehouse, day(2))
    routine.withdraw_load(warehouse, day(2))
    versions_before = get_table_versions(warehouse)
    rerun_report = routine.withdraw_load(warehouse, day(2))
    assert rerun_report.filter("inserted + updated + deleted > 0").isEmpty()
    assert get_table_versions(warehouse) == versions_before
    assert [
        warehouse.read(name).count() for name in ("withdrawn_orders", "orders_valid")
    ] == [2, 0]

    append_raw_rows(warehouse, ORDERS, {"load_date": day(3), "status": "closed"})
    silver.take_in(warehouse, ORDERS, warehouse.read("raw_orders"))
    assert sorted_rows(warehouse.read("orders_clean").select("order_id", "status")) == [
        (1, "closed")
    ]


def test_views_read_published_snapshot_unless_stale(spark, warehouse):
    append_raw_rows(warehouse, ORDERS, {})
    silver.take_in(warehouse, ORDERS, warehouse.read("raw_orders"))
    gold.publish_gold(warehouse)
    assert all(
        "/gold/" in file for file in spark.table("vw_sla_breakdown").inputFiles()
    )
    append_raw_rows(warehouse, ORDERS, {"order_id": 2, "load_date": day(2)})
    routine.run_cycle(spark, warehouse.root, at(2))
    assert sorted_rows(spark.sql("SELECT total_orders FROM vw_sla_breakdown")) == [(2,)]


@pytest.fixture(scope="module")
def staffed(spark, odd_folder):
    warehouse = Warehouse.temporary(spark)
    silver.rebuild_all_clean(
        warehouse, {e: odd_folder.raw(e) for e in (EMPLOYEES, EVENTS, ORDERS)}
    )
    grants = make_df(
        spark, "role_name string, hub_id bigint", [("EAST", 1), ("EAST", 2)]
    )
    warehouse.store("employee_role_map", grants)
    return warehouse


@pytest.mark.parametrize(
    ("name", "report", "reads"),
    [
        ("hubs", workforce.hub_scorecard, ("events_clean", "orders_clean")),
        ("top-employees", workforce.top_employees, ("events_clean",)),
        ("packer-yield", workforce.first_pass_yield, ("events_clean",)),
    ],
)
def test_served_report_includes_only_employees_visible_to_role(
    staffed, name, report, reads
):
    actual = reporting.serve_report(staffed, name, day(85), "EAST").drop("viewer_role")
    visible_employees = access.read_as(staffed, "employees_clean", "EAST")
    assert 0 < visible_employees.count() < staffed.read("employees_clean").count()
    assert_same_rows(actual, report(visible_employees, *map(staffed.read, reads)))


def test_resolved_anomaly_is_closed_by_next_run_on_same_day(spark, warehouse):
    schema = warehouse["anomaly_log"].schema
    for hour, ids in [(9, "12"), (10, "2")]:
        entries = make_df(
            spark, schema, [(key, "SEQUENCE_ERROR", "", at(1, hour)) for key in ids]
        )
        logs.append_once(warehouse["anomaly_log"], entries, at(1, hour))
    ages = finding_ages(warehouse.read("anomaly_log"), at(1, 10))
    assert sorted_rows(ages.select("id", "is_open")) == [("1", False), ("2", True)]
