"""Tests that streaming output matches the reference SQL over all rows, in any arrival order."""

from __future__ import annotations

import itertools
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from packlane.model import CUSTOMERS, DIM_EMPLOYEES, EMPLOYEES, ENTITIES, EVENTS, ORDERS
from packlane.operators.changes import changes_by_load
from packlane.operators.versions import loaded_after, loaded_through
from packlane.plans.silver import refresh_clean_tables
from packlane.queries import sql
from packlane.queries.defaults import RUN_DATE
from packlane.sources.warehouse import Warehouse
from packlane.streaming import jobs
from packlane.streaming.runner import start_jobs
from tests.building import at, day, make_df, raw
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.odd_tables import LOAD_DATES
from tests.stopping import Stopped, fail_before_commit


def run_with_failure_and_restart(warehouse, table, *stream_jobs):
    with fail_before_commit(warehouse[table]), pytest.raises(
        Exception, match="Stopped"
    ):
        start_jobs(warehouse, *stream_jobs).awaitTermination()
    start_jobs(
        Warehouse(warehouse.spark, warehouse.root), *stream_jobs
    ).awaitTermination()


@pytest.fixture(scope="module")
def shuffled(spark, odd_folder):
    """Stream three batches split by row hash, not load date; fail and retry the second batch."""
    warehouse = Warehouse.temporary(spark)
    stream_jobs = (
        jobs.final_events(),
        jobs.sla_status(),
        jobs.hourly_throughput_job(),
        jobs.anomaly_detection_job(RUN_DATE),
    )
    for bucket in range(3):
        for entity in ENTITIES:
            raw_df = odd_folder.raw(entity)
            warehouse[entity.raw_table].append(
                raw_df.filter(F.pmod(F.hash("*"), 3) == bucket)
            )
        if bucket == 1:
            run_with_failure_and_restart(warehouse, "vw_sla_status", *stream_jobs)
        else:
            start_jobs(warehouse, *stream_jobs).awaitTermination()
    return warehouse


@pytest.mark.parametrize(
    "table",
    [
        *(e.clean_table for e in ENTITIES),
        "events_final",
        "vw_sla_status",
        "kpi_throughput_rate",
    ],
)
def test_output_is_unaffected_by_arrival_order_and_restarts(
    shuffled, odd_folder, table
):
    assert_same_rows(
        shuffled.read(table), run_sql(sql.statement(table), odd_folder.path)
    )


def test_each_batch_logs_all_anomalies_once(shuffled, odd_folder):
    log = shuffled["anomaly_log"]
    expected = run_sql(sql.statement("detect_anomalies"), odd_folder.path)
    assert_same_rows(
        log.written_by(log.labels()[-1]), expected, ignoring=["created_at"]
    )
    assert log.read().select("created_at").distinct().count() == 3


@pytest.fixture(scope="module")
def load_by_load(spark, odd_folder):
    """Stream several complete loads per batch; fail and retry the second batch."""
    warehouse = Warehouse.temporary(spark)
    stream_jobs = (
        jobs.change_feed_job(ORDERS),
        jobs.customer_segments(),
        jobs.dimension_history_job(DIM_EMPLOYEES),
    )
    for entity in (ORDERS, CUSTOMERS, EMPLOYEES):
        warehouse[entity.raw_table].append(
            loaded_through(odd_folder.raw(entity), LOAD_DATES[1])
        )
    start_jobs(warehouse, *stream_jobs).awaitTermination()
    for entity in (ORDERS, CUSTOMERS, EMPLOYEES):
        warehouse[entity.raw_table].append(
            loaded_after(odd_folder.raw(entity), LOAD_DATES[1])
        )
    run_with_failure_and_restart(warehouse, "dim_customers", *stream_jobs)
    return warehouse


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("orders_changes", "order_changes_by_load"),
        ("dim_customers", "customer_segment_history"),
        ("dim_employees", "dim_employees_history"),
    ],
)
def test_loads_are_applied_sequentially_exactly_once(
    load_by_load, odd_folder, table, statement
):
    expected = run_sql(sql.statement(statement), odd_folder.path)
    assert_same_rows(
        load_by_load.read(table), expected, ignoring=["customer_sk", "employee_sk"]
    )


def test_event_is_revalidated_when_customer_arrives_or_order_date_changes(
    spark, warehouse
):
    def ingest_and_read_event_ids(*records):
        for entity, row in records:
            warehouse[entity.raw_table].append(raw(spark, entity, row))
        start_jobs(warehouse, jobs.final_events()).awaitTermination()
        return sorted_rows(warehouse.read("events_final").select("event_id"))

    assert ingest_and_read_event_ids((EVENTS, {}), (ORDERS, {}), (EMPLOYEES, {})) == []
    assert ingest_and_read_event_ids((CUSTOMERS, {})) == [(1,)]
    assert ingest_and_read_event_ids((ORDERS, {"order_date": day(2)})) == []


def test_new_stream_ignores_overwritten_raw_rows_and_replaces_stale_view(
    spark, warehouse
):
    for order_id in (1, 2):
        warehouse.store("raw_orders", raw(spark, ORDERS, {"order_id": order_id}))
    warehouse.store("vw_sla_status", make_df(spark, "order_id bigint", [(3,)]))
    start_jobs(warehouse, jobs.sla_status()).awaitTermination()
    assert sorted_rows(warehouse.read("vw_sla_status")) == [
        (2, None, day(3), "NOT SHIPPED")
    ]


def test_running_stream_processes_backlog_and_stays_active(spark, warehouse):
    warehouse["raw_events"].append(raw(spark, EVENTS, {}))
    stream = start_jobs(warehouse, jobs.clean_table(EVENTS), keep_running=True)
    try:
        for _ in range(300):
            if stream.lastProgress or stream.awaitTermination(0.2):
                break
        assert stream.isActive
        assert warehouse.read("events_clean").count() == 1
    finally:
        stream.stop()


def test_default_trigger_intervals():
    assert (jobs.anomaly_detection_job().minutes, jobs.customer_segments().minutes) == (
        10,
        5,
    )


def append_raw_rows(warehouse, entity, *rows):
    warehouse[entity.raw_table].append(raw(warehouse.spark, entity, *rows).coalesce(1))


def read_order_ids(warehouse, table):
    return [key for (key,) in sorted_rows(warehouse.read(table).select("order_id"))]


def test_restarted_stream_processes_rows_merged_by_batch_refresh(warehouse):
    stream_jobs = (jobs.sla_status(), jobs.change_feed_job(ORDERS), jobs.final_events())
    append_raw_rows(warehouse, CUSTOMERS, {})
    append_raw_rows(warehouse, EMPLOYEES, {})
    append_raw_rows(warehouse, ORDERS, {"order_id": 1})
    append_raw_rows(warehouse, EVENTS, {"order_id": 1}, {"event_id": 2, "order_id": 2})
    start_jobs(warehouse, *stream_jobs).awaitTermination()
    append_raw_rows(warehouse, ORDERS, {"order_id": 2, "load_date": day(2)})
    refresh_clean_tables(warehouse, {ORDERS: warehouse.read("raw_orders")})
    start_jobs(warehouse, *stream_jobs).awaitTermination()
    for table in ("orders_clean", "vw_sla_status", "orders_changes", "events_final"):
        assert read_order_ids(warehouse, table) == [1, 2]


def test_jobs_on_same_entity_track_progress_independently(warehouse):
    for order_id in (1, 2):
        append_raw_rows(warehouse, ORDERS, {"order_id": order_id})
        for job in (
            jobs.clean_table(ORDERS),
            jobs.change_feed_job(ORDERS),
            jobs.sla_status(),
        ):
            start_jobs(warehouse, job).awaitTermination()
    assert (
        read_order_ids(warehouse, "orders_changes")
        == read_order_ids(warehouse, "vw_sla_status")
        == [1, 2]
    )


def test_stream_ignores_uncommitted_write(warehouse):
    append_raw_rows(warehouse, ORDERS, {"order_id": 1})
    with fail_before_commit(warehouse["raw_orders"]), pytest.raises(Stopped):
        append_raw_rows(warehouse, ORDERS, {"order_id": 2})
    append_raw_rows(warehouse, ORDERS, {"order_id": 3})
    start_jobs(warehouse, jobs.clean_table(ORDERS)).awaitTermination()
    assert (
        read_order_ids(warehouse, "orders_clean")
        == read_order_ids(warehouse, "raw_orders")
        == [1, 3]
    )


def test_load_split_across_two_batches_matches_single_batch(warehouse):
    def make_update(key, segment, registration_date):
        row = {
            "customer_id": key,
            "segment": segment,
            "registration_date": registration_date,
        }
        return row | {"load_date": day(2)}

    append_raw_rows(warehouse, CUSTOMERS, {"customer_id": 1}, {"customer_id": 2})
    append_raw_rows(
        warehouse,
        CUSTOMERS,
        make_update(1, "Trade", "02-01-2020"),
        make_update(2, "Trade", "02-01-2020"),
    )
    stream_jobs = (jobs.customer_segments(), jobs.change_feed_job(CUSTOMERS))
    start_jobs(warehouse, *stream_jobs, max_files=1).awaitTermination()
    initial_rows = sorted_rows(
        warehouse.read("dim_customers").filter("start_date = '2024-01-01'")
    )
    append_raw_rows(
        warehouse,
        CUSTOMERS,
        make_update(1, "Staff", "03-01-2020"),
        make_update(2, "Retail", "03-01-2020"),
    )
    start_jobs(warehouse, *stream_jobs).awaitTermination()

    versions = warehouse.read("dim_customers")
    assert sorted_rows(
        versions.select("customer_id", "start_date", "end_date", "segment")
    ) == [
        (1, day(1), day(2), "Retail"),
        (1, day(2), None, "Staff"),
        (2, day(1), None, "Retail"),
    ]
    assert {row[:2] for row in initial_rows} < {
        row[:2] for row in sorted_rows(versions)
    }
    expected = changes_by_load(warehouse.read("raw_customers"), CUSTOMERS)
    assert_same_rows(warehouse.read("customers_changes"), expected)


def test_running_stream_logs_sla_breach_without_new_input(warehouse):
    append_raw_rows(warehouse, ORDERS, {"promised_ship_date": day(3)})
    times = (at(3, 23 + tick) for tick in itertools.count())
    job = replace(jobs.anomaly_detection_job(clock=times.__next__), minutes=0)
    stream = start_jobs(warehouse, job, keep_running=True)
    log = warehouse["anomaly_log"]
    try:
        for _ in range(600):
            if len(log.labels()) > 1 or stream.awaitTermination(0.2):
                break
    finally:
        stream.stop()
    anomalies = log.written_by(*log.labels()[:2]).select("anomaly_type", "created_at")
    assert sorted_rows(anomalies) == [("SLA_BREACH", at(4))]
