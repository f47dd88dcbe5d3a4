"""Test that loads with too many keys to broadcast produce the same rows with minimal shuffling."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from packlane.model import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    EVENTS,
    ORDERS,
    REQUIRED_STEPS,
)
from packlane.operators import joins, spreading
from packlane.operators.changes import changes_by_load
from packlane.plans import logs, routine, silver
from packlane.quality import anomalies, cleaning
from packlane.sources import tables
from packlane.streaming import jobs, runner
from packlane.streaming.runner import Job, start_jobs
from tests.building import at, day, raw, settings
from tests.comparing import assert_same_rows, sorted_rows

FIRST, SECOND = range(1, 11), range(11, 21)
SECOND_LOAD = {"load_date": day(2)}
CORRECTION = SECOND_LOAD | {
    "event_id": 1,
    "order_id": 1,
    "event_type": "pack",
    "event_time": at(1, 10),
}


@pytest.fixture(autouse=True)
def low_limits(spark, monkeypatch):
    """Limit broadcasts to five keys and target ten rows per task."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5 * joins._BYTES_PER_ROW)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def nodes_behind(monkeypatch, capsys):
    """Return a function that finds nodes matching a pattern in the plan of a table's last write."""
    last_writes = {}
    original_save = tables.Table._save

    def save_spy(table, df, folder):
        if not folder.endswith("-compact-"):
            last_writes[table.path.rpartition("/")[2]] = df
        original_save(table, df, folder)

    def find_plan_nodes(table_name, pattern=r"\) Exchange\nInput.*remarks"):
        last_writes[table_name].explain("formatted")
        return [
            node
            for node in capsys.readouterr().out.split("\n\n")
            if re.search(pattern, node)
        ]

    monkeypatch.setattr(tables.Table, "_save", save_spy)
    return find_plan_nodes


@pytest.fixture
def events_shuffled(spark, monkeypatch):
    """Return a function that counts the full event rows shuffled by the last upsert."""
    upserted_dfs = []
    original_upsert = tables.Table.upsert

    def upsert_spy(table, df, *args, **kwargs):
        upserted_dfs.append(df)
        original_upsert(table, df, *args, **kwargs)

    def sum_shuffle_records(node):
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if node.nodeName() == "Exchange" and "remarks" in node.output().toString():
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    def count_shuffled_events():
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df = upserted_dfs[-1].select("*")
            df.collect()
            return sum_shuffle_records(df._jdf.queryExecution().executedPlan())

    monkeypatch.setattr(tables.Table, "upsert", upsert_spy)
    return count_shuffled_events


def load_related_rows(warehouse, ids, overrides, *extra_events):
    """Append a related customer, employee, order and event to the raw tables for each ID."""
    for entity in (CUSTOMERS, EMPLOYEES, ORDERS, EVENTS):
        id_columns = [name for name in entity.columns if name.endswith("_id")]
        rows = [dict.fromkeys(id_columns, key) | overrides for key in ids]
        rows += extra_events if entity == EVENTS else []
        warehouse[entity.raw_table].append(raw(warehouse.spark, entity, *rows))


def test_load_rollback_shuffles_only_events_whose_latest_version_changes(
    warehouse, nodes_behind
):
    invalid_events = [
        {"order_id": 99},
        {"order_id": None},
        {"employee_id": 99},
        {"employee_id": None},
    ]
    invalid_events += [
        {"event_time": at(0)},
        {"event_time": None, "order_id": 2},
        {"order_id": 11},
    ]
    load_related_rows(
        warehouse,
        FIRST,
        {},
        *(row | {"event_id": -n or None} for n, row in enumerate(invalid_events)),
    )
    load_related_rows(warehouse, SECOND, SECOND_LOAD, CORRECTION)
    silver.build_silver(warehouse, {e: warehouse.read(e.raw_table) for e in ENTITIES})
    counts = {
        name: rest
        for name, *rest in sorted_rows(routine.withdraw_load(warehouse, day(2)))
    }
    assert counts["events_clean"] == [0, 1, 10, 17]
    assert counts["events_valid"] == [0, 1, 11, 12]
    assert counts["events_final"] == [0, 1, 11, 10]
    assert len(nodes_behind("events_clean")) == 1 and not nodes_behind("events_valid")


def test_pending_events_are_finalized_without_shuffle_or_compaction(
    warehouse, nodes_behind, monkeypatch
):
    monkeypatch.setattr(tables, "_PLAINLY_SMALL_BYTES", 0)
    load_related_rows(
        warehouse, FIRST, {}, *({"event_id": -n, "order_id": 11} for n in FIRST)
    )
    start_jobs(warehouse, jobs.final_events()).awaitTermination()
    load_related_rows(
        warehouse,
        SECOND,
        SECOND_LOAD,
        CORRECTION,
        SECOND_LOAD | {"event_id": 2, "order_id": 99},
    )
    start_jobs(warehouse, jobs.final_events()).awaitTermination()
    final_rows = sorted_rows(
        warehouse.read("events_final").select("event_id", "event_type")
    )
    assert final_rows == [
        (n, "pack" if n == 1 else "pick") for n in range(-10, 21) if n not in (0, 2)
    ]
    assert (
        not nodes_behind("events_final")
        and not warehouse["events_final"].is_compacted()
    )


def test_cycle_does_not_rewrite_or_compare_unchanged_rows(
    spark, warehouse, nodes_behind
):
    load_related_rows(warehouse, FIRST, {})
    routine.run_cycle(spark, warehouse.root, at(1))
    segment_update = SECOND_LOAD | {"customer_id": 7, "segment": "Trade"}
    warehouse["raw_customers"].append(raw(spark, CUSTOMERS, segment_update))
    counts = dict(sorted_rows(routine.run_cycle(spark, warehouse.root, at(2))))
    assert (
        counts["customers_clean"],
        counts["dim_customers"],
        counts["events_final"],
    ) == (10, 11, 10)
    assert not warehouse["customers_clean"].is_compacted()
    scans = nodes_behind("dim_customers", "ReadSchema: struct<customer_sk")
    assert scans and all("GreaterThanOrEqual(customer_id,7)" in scan for scan in scans)


def test_change_feed_does_not_remerge_refreshed_rows(warehouse, nodes_behind):
    load_related_rows(
        warehouse, FIRST, {}, {"event_id": None}, {"event_id": -1, "event_type": "hold"}
    )
    start_jobs(warehouse, jobs.change_feed_job(EVENTS)).awaitTermination()
    load_related_rows(
        warehouse,
        SECOND,
        SECOND_LOAD,
        CORRECTION,
        {"event_id": None, "event_time": at(1, 11)},
    )
    silver.take_in(warehouse, EVENTS, warehouse.read("raw_events"))
    refreshed_version = warehouse["events_clean"].version()
    start_jobs(warehouse, jobs.change_feed_job(EVENTS)).awaitTermination()
    expected_df = changes_by_load(warehouse.read("raw_events"), EVENTS)
    assert_same_rows(warehouse.read("events_changes"), expected_df)
    assert warehouse["events_clean"].version() == refreshed_version
    assert not nodes_behind(
        "events_changes", r"(?s)\) SortMergeJoin.*Join type: LeftSemi"
    )


def test_flow_validation_and_finding_age_partitions_scale_with_row_count(
    spark, warehouse, monkeypatch, capsys
):
    def explain_and_materialize(df, materialize=logs.materialize):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(logs, "materialize", explain_and_materialize)
    events_df = raw(
        spark, EVENTS, *({"event_id": n, "order_id": n} for n in range(110))
    )
    other_dfs = map(warehouse.read, ("raw_orders", "raw_inventory"))
    logs.backfill_anomaly_runs(warehouse, *other_dfs, events_df)
    assert re.search(
        r"hashpartitioning\(order_id#\w+, slice#\w+, 11\)", capsys.readouterr().out
    )
    ages_df = anomalies.finding_ages(warehouse.read("anomaly_log"), at(1))
    assert (ages_df.count(), ages_df.rdd.getNumPartitions()) == (110, 11)


def test_log_growth_partitions_scale_with_log_size(spark, capsys):
    errors_df = anomalies.sequence_errors(
        spark.range(110).selectExpr("id DIV 2 AS order_id")
    )
    log_df = errors_df.selectExpr("*", "TIMESTAMP_NTZ '2024-01-01' AS created_at")
    growth_df = anomalies.log_growth(log_df, [day(1)])
    growth_df.explain()
    assert re.search(r"hashpartitioning\(id#\w+, \S+, 11\)", capsys.readouterr().out)
    assert (day(1), "SEQUENCE_ERROR", 110, 55, 110) in sorted_rows(growth_df)


def test_batch_scan_prunes_columns_of_other_entities(warehouse, capsys):
    def explain(batch):
        batch.arrivals[ORDERS].keys().keys.explain()

    load_related_rows(warehouse, [1], {})
    job = Job("explaining", (ORDERS, EVENTS), explain, on_timer=True)
    start_jobs(warehouse, job, as_tick=True).awaitTermination()
    assert re.search(r"InMemoryTableScan \[order_id#\w+\]", capsys.readouterr().out)


def test_anomaly_detection_caches_per_entity_and_unpersists_after_batch(
    warehouse, monkeypatch
):
    cached_dfs, original_cached = [], runner.cached
    monkeypatch.setattr(
        runner, "cached", lambda df: cached_dfs.append(df) or original_cached(df)
    )
    load_related_rows(warehouse, [1], {})
    start_jobs(warehouse, jobs.anomaly_detection_job(day(9))).awaitTermination()
    assert [df.columns[0] for df in cached_dfs] == [
        "order_id",
        "inventory_id",
        "event_id",
    ]
    assert not any(df.storageLevel.useMemory for df in cached_dfs)
    log_df = warehouse.read("anomaly_log").select("id", "anomaly_type")
    assert sorted_rows(log_df) == [("1", "SEQUENCE_ERROR"), ("1", "SLA_BREACH")]


def test_refresh_shuffles_only_existing_rows_updated_by_load(warehouse, nodes_behind):
    load_related_rows(warehouse, FIRST, {}, {"event_id": None})
    load_related_rows(
        warehouse,
        SECOND,
        SECOND_LOAD,
        CORRECTION,
        SECOND_LOAD | {"event_id": None, "event_type": "hold"},
    )
    report_df = silver.refresh_clean_tables(
        warehouse, {EVENTS: warehouse.read("raw_events")}
    )
    assert [row[1:] for row in sorted_rows(report_df)] == [
        (day(1), 11, 0, 0, 11),
        (day(2), 10, 1, 1, 20),
    ]
    assert not nodes_behind(
        "events_clean", r"(?s)\) SortMergeJoin.*Join type: LeftSemi"
    )


def test_large_batch_looks_up_order_events_without_shuffle(
    spark, warehouse, nodes_behind
):
    def make_event(order_id, step):
        event_type = REQUIRED_STEPS[step]
        ids = {"event_id": (order_id or 0) * 10 + step, "order_id": order_id}
        return ids | {"event_type": event_type, "event_time": at(1, step)}

    def run_detection(*events):
        warehouse["raw_events"].append(raw(spark, EVENTS, *events))
        start_jobs(warehouse, jobs.anomaly_detection_job(day(9))).awaitTermination()

    order_ids = range(1, 201)
    shipped_later = range(1, 201, 4)
    run_detection(
        *(make_event(key, step) for key in order_ids for step in range(4 - key % 2))
    )
    run_detection(
        *(make_event(key, 3) for key in shipped_later),
        make_event(2, 3) | SECOND_LOAD | {"order_id": None},
    )
    flows_table = warehouse["broken_flows"]
    assert Counter(sorted_rows(flows_table.read())) == Counter(
        (n,) for n in [None, 2, *range(3, 201, 4)]
    )
    assert (
        flows_table.written_by(flows_table.last_label()).count()
        == len(shipped_later) + 2
    )
    assert not nodes_behind(
        "broken_flows", r"(?s)\) SortMergeJoin.*Join type: LeftSemi"
    )
    assert nodes_behind(
        "broken_flows", r"hashpartitioning\(order_id#\w+, slice#\w+, 74\)"
    )


@pytest.mark.parametrize(
    ("corrected", "most_shuffled"),
    [(1, 10), (60, 530), (390, 1200)],
    ids=["one broadcast", "several broadcasts", "too many for broadcasts"],
)
def test_shuffled_event_count_scales_with_corrections(
    spark, warehouse, events_shuffled, monkeypatch, corrected, most_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 50 * joins._BYTES_PER_ROW)
    first_batch = [{"event_id": n} for n in [None, *range(400)]]
    second_batch = [SECOND_LOAD | {"event_id": n} for n in [*range(400, 800), 500]]
    second_batch += [CORRECTION | {"event_id": n} for n in range(corrected)]
    second_batch += [CORRECTION | {"event_id": None, "event_type": "hold"}]
    second_batch += [CORRECTION | {"event_id": 399, "event_time": at(0)}]
    events_df = raw(spark, EVENTS, *first_batch, *second_batch)
    report = [
        row[1:]
        for row in sorted_rows(
            silver.refresh_clean_tables(warehouse, {EVENTS: events_df})
        )
    ]
    assert report == [(day(1), 401, 0, 0, 401), (day(2), 400, corrected, 1, 800)]
    assert_same_rows(warehouse.read("events_clean"), cleaning.clean(events_df, EVENTS))
    assert 0 < events_shuffled() <= most_shuffled
