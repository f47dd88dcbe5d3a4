"""Tests for full runs and incremental refreshes, including recovery from failures."""

from __future__ import annotations

from functools import partial

import pytest

from packlane.model import ORDERS
from packlane.operators.versions import loaded_through
from packlane.plans.elt import DERIVED_TABLES, run_from_raw, run_from_stage
from packlane.plans.reporting import REPORTS, compute_report
from packlane.plans.silver import (
    rebuild_clean,
    rebuild_quarantines,
    refresh_clean_tables,
)
from packlane.queries import sql
from packlane.session import run_concurrently
from packlane.sources.warehouse import Warehouse
from tests.building import at, day, raw
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.odd_tables import LOAD_DATES
from tests.stopping import Stopped, fail_before_commit


@pytest.fixture(scope="module")
def unbroken(spark, odd_folder):
    warehouse = Warehouse.temporary(spark)
    run_from_raw(warehouse, odd_folder.all_raw(), at(85))
    return warehouse


def test_quarantines_are_rebuilt_from_stored_tables_only(unbroken, odd_folder):
    rebuild_quarantines(unbroken)
    for name in ("orders_quarantine", "events_quarantine"):
        assert_same_rows(
            unbroken.read(name), run_sql(sql.statement(name), odd_folder.path)
        )


def test_all_reports_run_on_stored_tables(spark, unbroken, odd_folder):
    def collect_report(name):
        return name, compute_report(unbroken, name, day(85)).toArrow()

    reports = dict(
        run_concurrently(spark, [partial(collect_report, name) for name in REPORTS])
    )
    for name, statement in {
        "overdue": "overdue_orders",
        "hubs": "hub_scorecard",
    }.items():
        assert_same_rows(
            reports[name], run_sql(sql.statement(statement), odd_folder.path)
        )


def test_resumed_run_matches_uninterrupted_run(spark, warehouse, unbroken, odd_folder):
    tables = odd_folder.all_raw()
    with fail_before_commit(warehouse["exception_log"]), pytest.raises(Stopped):
        run_from_raw(warehouse, tables, at(85), at_once=1)
    assert warehouse.read("exception_log").isEmpty()
    committed_files = {
        name: warehouse.read(name).inputFiles() for name in DERIVED_TABLES[:9]
    }

    report = run_from_raw(Warehouse(spark, warehouse.root), tables, at(85))
    attempts = dict(sorted_rows(report.select("table_name", "finished_in")))
    assert attempts == {
        name: 1 if name in committed_files else 2 for name in DERIVED_TABLES
    }
    assert committed_files == {
        name: warehouse.read(name).inputFiles() for name in committed_files
    }
    for name in DERIVED_TABLES:
        assert_same_rows(warehouse.read(name), unbroken.read(name))


def test_later_run_extends_logs_and_dimension_history(warehouse, odd_folder):
    tables = odd_folder.all_raw()
    earlier_tables = {
        entity: loaded_through(df, day(43)) for entity, df in tables.items()
    }
    run_from_raw(warehouse, earlier_tables, at(43))
    for _ in range(2):
        run_from_raw(warehouse, tables, at(85))

    assert sorted_rows(warehouse.read("data_lineage").select("load_time")) == [
        (at(43),),
        (at(85),),
    ]
    versions = warehouse.read("dim_customers")
    assert not versions.filter("current_flag = 'N'").isEmpty()
    assert_same_rows(
        versions.filter("current_flag = 'Y'").select("customer_id"),
        warehouse.read("customers_clean").select("customer_id"),
    )


def test_rerun_from_stage_overwrites_all_tables(spark, warehouse, odd_folder):
    args = (spark, odd_folder.stage().location, warehouse.root, at(85))
    first_report = sorted_rows(run_from_stage(*args))
    files = {
        name: set(warehouse.read(name).inputFiles()) for _, name, _ in first_report
    }
    assert sorted_rows(run_from_stage(*args)) == first_report
    assert all(
        old.isdisjoint(warehouse.read(name).inputFiles()) for name, old in files.items()
    )


def test_late_arriving_stale_version_does_not_restore_invalidated_order(
    spark, warehouse
):
    raw_orders = raw(
        spark,
        ORDERS,
        {"load_date": day(1)},
        {"load_date": day(2), "status": "closed"},
        {"load_date": day(3), "status": "closed"},
        {"load_date": day(4), "order_date": day(2), "item_count": 0},
        {"load_date": day(5)},
    )
    assert sorted_rows(
        refresh_clean_tables(warehouse, {ORDERS: raw_orders}).drop("table_name")
    ) == [
        (day(1), 1, 0, 0, 1),
        (day(2), 0, 1, 0, 1),
        (day(3), 0, 0, 0, 1),
        (day(4), 0, 0, 1, 0),
        (day(5), 0, 0, 0, 0),
    ]
    assert warehouse.read("orders_clean").isEmpty()


def test_refresh_resumes_from_first_unapplied_load(warehouse, odd_folder):
    raw_orders = odd_folder.raw(ORDERS)
    refresh_clean_tables(warehouse, {ORDERS: loaded_through(raw_orders, LOAD_DATES[2])})
    with fail_before_commit(warehouse["orders_clean"]), pytest.raises(Stopped):
        refresh_clean_tables(warehouse, {ORDERS: raw_orders})

    report = sorted_rows(
        refresh_clean_tables(warehouse, {ORDERS: raw_orders}).select(
            "load_date", "row_count"
        )
    )
    assert [load_date for load_date, _ in report] == LOAD_DATES[3:]
    assert report[-1][1] == odd_folder.clean(ORDERS).count()
    assert refresh_clean_tables(warehouse, {ORDERS: raw_orders}).isEmpty()
    assert_same_rows(warehouse.read("orders_clean"), odd_folder.clean(ORDERS))


def test_refresh_applies_second_batch_with_same_load_date(spark, warehouse):
    rows = [{"order_id": 1}, {"order_id": 2}]
    refresh_clean_tables(warehouse, {ORDERS: raw(spark, ORDERS, rows[0])})
    report = refresh_clean_tables(warehouse, {ORDERS: raw(spark, ORDERS, *rows)})
    assert sorted_rows(report) == [("orders_clean", day(1), 1, 0, 0, 2)]


def test_rebuilt_table_can_be_refreshed(warehouse, odd_folder):
    raw_orders = odd_folder.raw(ORDERS)
    rebuild_clean(warehouse, ORDERS, loaded_through(raw_orders, LOAD_DATES[2]))
    refresh_clean_tables(warehouse, {ORDERS: raw_orders})
    assert_same_rows(warehouse.read("orders_clean"), odd_folder.clean(ORDERS))
