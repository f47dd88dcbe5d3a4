"""Tests for the physical plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS
from packlane.operators import joins
from packlane.operators.arrivals import build_batch
from packlane.operators.joins import lookup_join
from packlane.operators.key_sets import KeySet, filter_by_key_sets
from packlane.plans.bronze import load_stage
from packlane.plans.silver import refresh_clean_tables
from packlane.quality.flow_checks import broken_flows
from packlane.queries import (
    changes,
    dimensions,
    flows,
    quality,
    shipping,
    stock,
    workforce,
)
from packlane.sources import tables
from packlane.sources.csv_records import parse_records
from packlane.sources.raw_folder import RawFolder
from packlane.sources.stage import FileStage
from packlane.streaming import jobs
from packlane.streaming.runner import start_jobs
from tests.building import make_clean_df, day, raw, settings
from tests.comparing import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE thresholds so that a few hundred thousand rows count as a skewed partition.
SMALL_PARTITIONS = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return run_and_explain


@pytest.fixture
def skewed_events(spark):
    """Return events with a third of the rows belonging to order 0."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "id AS event_id",
        "IF(id % 3 = 0, 0, id DIV 5) AS order_id",
        "elt(CAST(id % 4 + 1 AS INT), 'pick', 'pack', 'qc', 'ship') AS event_type",
        "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS event_time",
    )


def test_lookup_join_to_aggregate_splits_skewed_partition(
    spark, skewed_events, plan_of
):
    first_events = skewed_events.groupBy("order_id").agg(
        F.min("event_id").alias("first")
    )
    joined = lookup_join(skewed_events, first_events, "order_id", "left")
    spans = joined.groupBy("order_id").agg(
        F.max(F.col("event_id") - F.col("first")).alias("span")
    )
    with settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in plan_of(spans.agg(F.max("span")))


@pytest.fixture(scope="module")
def skewed_folder(spark, tmp_path_factory):
    """Write raw tables where one customer, order and employee each have a third of the rows."""
    folder = tmp_path_factory.mktemp("skewed")
    skewed_key_expr = "IF(id % 3 = 0, 0, id DIV 5)"
    column_overrides = {
        CUSTOMERS: {},
        EMPLOYEES: {},
        ORDERS: {
            "customer_id": skewed_key_expr,
            "order_value": "CAST(id AS DECIMAL(10, 2))",
        },
        EVENTS: {
            "order_id": skewed_key_expr,
            "employee_id": skewed_key_expr,
            "event_type": "'ship'",
            "event_time": "CAST(timestamp_seconds(1710000000 + id) AS TIMESTAMP_NTZ)",
        },
    }
    for entity, columns in column_overrides.items():
        base_df = raw(spark, entity, {}).withColumn(
            "id", F.expr("explode(sequence(0L, 90000L))")
        )
        values = {
            name: F.expr(value)
            for name, value in {entity.key[0]: "id", **columns}.items()
        }
        path = str(folder / f"{entity.raw_table}.parquet")
        base_df.withColumns(values).drop("id").write.parquet(path)
    return RawFolder(spark, str(folder))


@pytest.mark.parametrize(
    ("query", "hot_joins"),
    [
        (lambda spark, path: RawFolder(spark, path).valid_events(), 3),
        (dimensions.orders_by_segment_at_order_date, 1),
        (quality.exception_missing_customer, 1),
        (shipping.sla_by_segment_and_channel, 1),
        (shipping.sla_on_validated_data, 3),
        (workforce.approx_orders_per_hub, 1),
    ],
)
def test_all_hot_key_joins_use_skew_optimization(
    spark, skewed_folder, plan_of, query, hot_joins
):
    with settings(spark, SMALL_PARTITIONS | NO_PARTITION_COALESCING):
        plan = plan_of(query(spark, skewed_folder.path))
    assert plan.count("skew=true") == hot_joins


def test_flow_check_aggregates_slices_before_shuffling_by_order(
    spark, skewed_events, plan_of
):
    with settings(spark, SMALL_PARTITIONS):
        plan = plan_of(broken_flows(skewed_events))
    summary_keys, event_keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert "slice" in event_keys
    assert "HashAggregate" in plan[plan.index(summary_keys) : plan.rindex(event_keys)]


def test_deduplication_applies_partial_group_limit_before_single_shuffle(
    odd_folder, plan_of
):
    plan = plan_of(odd_folder.clean(EVENTS))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_order_status_reuses_partitioning_and_prunes_unused_columns(
    spark, odd_folder, plan_of
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(shipping.vw_sla_status(spark, odd_folder.path))
    assert plan.count("Exchange") == 3
    assert "remarks" not in plan and "order_channel" not in plan


@pytest.mark.parametrize(
    "query",
    [
        changes.cdc_events,
        flows.process_path_frequencies,
        flows.step_waiting_times,
        shipping.sla_score_by_load,
        stock.reorder_list,
        workforce.hub_scorecard,
    ],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(
    spark, odd_folder, plan_of, query
):
    with settings(spark, NO_BROADCAST):
        plan = plan_of(query(spark, odd_folder.path))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", plan)


@pytest.mark.parametrize(
    ("bound", "join"), [(10, "BroadcastHashJoin"), (10**7, "SortMergeJoin")]
)
def test_key_sets_are_broadcast_only_up_to_the_limit(spark, plan_of, bound, join):
    with settings(spark, NO_BROADCAST):
        filtered_df = KeySet(spark.range(10), bound).pick(spark.range(100))
        assert join in plan_of(filtered_df)
        assert filtered_df.count() == 10


def test_key_set_selects_same_rows_with_and_without_broadcast(spark):
    df = spark.range(100_000).selectExpr(
        "nullif(id DIV 2, 0) AS a", "nullif(id % 2, 0) AS b"
    )
    expected = df.filter("a IS NULL OR a % 50 = 0")
    for key_set in (KeySet.measured(expected), KeySet(expected, at_most=10**9)):
        assert_same_rows(key_set.pick(df), expected)


def test_batch_key_range_is_pushed_down_to_scan(spark, odd_folder, plan_of):
    batch = build_batch(
        raw(spark, EVENTS, *({"event_id": n} for n in (7, 9, None))), EVENTS
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(batch.keys().pick(odd_folder.raw(EVENTS)))
    assert "GreaterThanOrEqual(event_id,7),LessThanOrEqual(event_id,9)" in plan


def test_read_after_small_upserts_does_not_shuffle(
    spark, warehouse, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "_PLAINLY_SMALL_BYTES", 0)
    for order_id in (1, 2):
        warehouse["events_final"].upsert(
            make_clean_df(spark, EVENTS, {"order_id": order_id})
        )
    with settings(spark, NO_BROADCAST):
        assert "hashpartitioning" not in plan_of(warehouse.read("events_final"))


def test_large_upserts_are_compacted_so_reads_need_no_exchange(
    spark, warehouse, plan_of, monkeypatch
):
    monkeypatch.setattr(tables, "_PLAINLY_SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    for order_id in (1, 2):
        warehouse["events_final"].upsert(
            make_clean_df(spark, EVENTS, {"order_id": order_id})
        )
    assert "Exchange" not in plan_of(warehouse.read("events_final"))


def test_read_after_refresh_needs_no_exchange(spark, warehouse, plan_of):
    refresh_clean_tables(
        warehouse,
        {ORDERS: raw(spark, ORDERS, {}, {"load_date": day(2), "status": "x"})},
    )
    with settings(spark, NO_BROADCAST):
        assert "Exchange" not in plan_of(warehouse.read("orders_clean"))


@pytest.fixture
def scans_behind(monkeypatch, capsys):
    """Return a function listing a source table's file scans in a target's last write plan."""
    last_writes = {}
    original_save = tables.Table._save

    def record_and_save(table, df, folder):
        last_writes[table.path.rpartition("/")[2]] = df
        original_save(table, df, folder)

    def get_scans(target, source):
        last_writes[target].explain("formatted")
        nodes = capsys.readouterr().out.split("\n\n")
        return [node for node in nodes if "Location:" in node and source in node]

    monkeypatch.setattr(tables.Table, "_save", record_and_save)
    return get_scans


def test_small_batch_scans_only_its_key_range(spark, warehouse, scans_behind):
    stream_jobs = (
        jobs.sla_status(),
        jobs.anomaly_detection_job(),
        jobs.customer_segments(),
    )
    for key in (1, 77):
        warehouse["raw_events"].append(
            raw(spark, EVENTS, {"event_id": key, "order_id": key})
        )
        warehouse["raw_orders"].append(raw(spark, ORDERS, {"order_id": key}))
        warehouse["raw_customers"].append(raw(spark, CUSTOMERS, {"customer_id": key}))
        start_jobs(warehouse, *stream_jobs).awaitTermination()
    for target, source, key in [
        ("vw_sla_status", "events_clean/00000001", "order_id"),
        ("broken_flows", "events_clean/00000001", "order_id"),
        ("dim_customers", "dim_customers/00000001", "customer_id"),
        ("dim_customers", "raw_customers/00000001", "customer_id"),
    ]:
        scans = scans_behind(target, source)
        assert scans and all(f"GreaterThanOrEqual({key},77)" in scan for scan in scans)


def test_filter_by_key_sets_pushes_all_ranges_into_one_scan(spark, odd_folder, plan_of):
    events = odd_folder.raw(EVENTS)
    key_sets = [
        KeySet.measured(spark.range(3, 5).toDF(col))
        for col in ("order_id", "employee_id")
    ]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(filter_by_key_sets(events, *key_sets))
    assert plan.count("FileScan") == 1
    assert (
        "GreaterThanOrEqual(order_id,3)" in plan
        and "LessThanOrEqual(employee_id,4)" in plan
    )
    expected = events.filter("order_id IN (3, 4) OR employee_id IN (3, 4)")
    assert_same_rows(filter_by_key_sets(events, *key_sets), expected)


def test_csv_files_are_split_into_records_in_one_scan(spark, tmp_path, plan_of):
    (tmp_path / "lines.csv").write_text('one\n"two\nlines"\n')
    assert plan_of(FileStage(spark, str(tmp_path)).records()).count("FileScan") == 1


def test_all_staged_files_are_validated_in_one_scan(odd_folder, plan_of):
    assert plan_of(parse_records(odd_folder.stage().records())).count("FileScan") == 1


def test_load_history_and_raw_writes_do_not_rescan_stage(
    warehouse, odd_folder, scans_behind
):
    load_stage(warehouse, odd_folder.stage())
    for target in ("load_history", "raw_events"):
        assert scans_behind(target, "/rows") and not scans_behind(
            target, "stage_records"
        )
