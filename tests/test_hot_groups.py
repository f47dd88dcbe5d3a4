"""Test operators that avoid per-group sorts or lists against brute-force results on skewed data."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import defaultdict

import pytest

from packlane.operators import ordered
from packlane.operators.components import connected_components
from packlane.operators.ordered import (
    assign_slices,
    concat_ordered_text,
    with_lead_columns,
)
from packlane.operators.ranking import (
    NUM_ID_BUCKETS,
    rank_descending,
    generate_unique_id,
)
from packlane.operators.statistics import summarize
from packlane.queries import flows, quality, sql, workforce
from tests.building import make_df
from tests.comparing import assert_same_rows, sorted_rows, run_sql

STEP_SCHEMA = "flow int, time int, id int, step string"
ORDER = ("time", "id")


@pytest.fixture(scope="module")
def steps():
    """Generate skewed rows: a third in flow 0, many with a null flow, most times tied or null."""
    rng = random.Random(3)
    return [
        (
            rng.choice([0, 0, None, *[rng.randrange(1, 60)] * 3]),
            rng.choice([None, 5, 5, rng.randrange(20)]),
            row_id or None,
            rng.choice("abc"),
        )
        for row_id in range(900)
    ]


def reference_flows(steps):
    steps_by_flow = defaultdict(list)
    for step in sorted(
        steps, key=lambda row: [(value is None, value) for value in row[1:3]]
    ):
        steps_by_flow[step[0]].append(step)
    return steps_by_flow


@pytest.mark.parametrize("rows_per_slice", [1, 10, 10**9])
def test_ordered_concat_is_independent_of_slice_size(spark, steps, rows_per_slice):
    result_df = concat_ordered_text(
        make_df(spark, STEP_SCHEMA, steps), "flow", ORDER, "step", "-", rows_per_slice
    )
    expected = {
        flow: "-".join(row[3] for row in rows)
        for flow, rows in reference_flows(steps).items()
    }
    assert sorted(sorted_rows(result_df), key=str) == sorted(expected.items(), key=str)


@pytest.mark.parametrize("rows_per_slice", [1, 10, 10**9])
def test_lead_columns_are_independent_of_slice_size(spark, steps, rows_per_slice):
    result_df = with_lead_columns(
        make_df(spark, STEP_SCHEMA, steps), "flow", ORDER, rows_per_slice
    )
    expected = [
        (*row, *next_row[1:])
        for rows in reference_flows(steps).values()
        for row, next_row in itertools.pairwise([*rows, (None,) * 4])
    ]
    assert sorted(sorted_rows(result_df.drop("slice")), key=str) == sorted(
        expected, key=str
    )


def test_hot_key_is_split_into_small_slices_despite_tied_times(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id DIV 5) AS flow", "1 AS time", "id"
    )
    sizes_df = (
        assign_slices(df, "flow", ORDER, rows_per_slice=1000)
        .groupBy("flow", "slice")
        .count()
    )
    assert sorted_rows(sizes_df.selectExpr("sum(count)", "max(count) < 10000")) == [
        (300_000, True)
    ]


def test_small_groups_do_not_exhaust_split_points_needed_by_hot_key(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_MAX_CUTS", 63)
    flow_expr = "IF(id % 50 = 0, 0, id DIV 4) AS flow"
    df = spark.range(2_000_000).selectExpr(flow_expr, "1 AS time", "id")
    hot_key_df = assign_slices(df, "flow", ORDER, rows_per_slice=1000).filter(
        "flow = 0"
    )
    assert sorted_rows(
        hot_key_df.groupBy("slice").count().selectExpr("avg(count) < 2000")
    ) == [(True,)]


@pytest.mark.parametrize(
    "query",
    [
        flows.step_ship_chance,
        flows.step_waiting_times,
        flows.vw_event_sequence,
        quality.anomaly_log_repeated_runs,
        quality.anomaly_sequence_error,
        quality.sequence_error_causes,
        workforce.first_pass_yield,
        workforce.hub_work_in_progress,
    ],
)
def test_queries_match_reference_sql_when_most_orders_are_sliced(
    spark, odd_folder, monkeypatch, query
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 2)
    expected = run_sql(sql.statement(query.__name__), odd_folder.path)
    assert_same_rows(query(spark, odd_folder.path), expected)


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "one": [7.5],
        "far apart": [0.0, 1e9],
        "one bin": [1e6 + rng.random() for _ in range(200)],
        "mostly equal": [3.0] * 50 + [1.0, 9.0, 9.0],
        None: [rng.uniform(-50, 500) for _ in range(501)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    summary_df = summarize(
        make_df(spark, "name string, value double", rows), ["name"], "value"
    )
    assert {name: stats for name, *stats in sorted_rows(summary_df)} == {
        name: [len(v), pytest.approx(statistics.mean(v)), statistics.median(v), max(v)]
        for name, v in groups.items()
    }


def test_ties_share_a_rank(spark):
    ranked_df = rank_descending(
        make_df(spark, "score int", [(1,), (5,), (5,), (2,)]), "score"
    )
    assert sorted_rows(ranked_df) == [
        (1, 4, 4, 13),
        (2, 3, 4, 13),
        (5, 1, 4, 13),
        (5, 1, 4, 13),
    ]


def test_generated_ids_are_unique_compact_and_independent_of_partitioning(spark):
    def collect_with_ids(num_partitions):
        df = spark.range(50_000, numPartitions=num_partitions)
        return sorted_rows(
            df.select("id", generate_unique_id(["id"], above=100).alias("number"))
        )

    rows = collect_with_ids(3)
    generated_ids = {generated_id for _, generated_id in rows}
    assert rows == collect_with_ids(7)
    assert len(generated_ids) == len(rows)
    assert (
        100 < min(generated_ids)
        and max(generated_ids) < len(rows) + 20 * NUM_ID_BUCKETS
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 1200), 200)
    star = [2999, *range(2000, 2300)]
    cycle = [-3, 8, -5, 4]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle * 2),
        (9, 9),
    ]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = (chain, star, cycle)
    assert sorted_rows(result_df) == sorted(
        (n, min(nodes)) for nodes in components for n in nodes if n > min(nodes)
    )
