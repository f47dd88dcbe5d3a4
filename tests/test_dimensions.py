from __future__ import annotations

import pytest

from packlane.model import CUSTOMERS, DIM_CUSTOMERS, DIM_EMPLOYEES, EMPLOYEES
from packlane.operators.scd2 import build_version_history
from packlane.operators.versions import loaded_through
from packlane.plans.dimensions import (
    CUSTOMER_FEED,
    FULL_HISTORY,
    SEGMENT_MOVES,
    SNAPSHOT_MERGE,
    add_successor_versions,
    merge_dimension,
    initialize_dimension,
    update_history,
)
from tests.building import make_clean_df, day, raw
from tests.comparing import assert_same_rows, sorted_rows
from tests.odd_tables import LOAD_DATES
from tests.stopping import Stopped, fail_before_commit

BEFORE = {1: {}, 2: {}, 3: {}, 4: {}, 5: {"city": ""}, 6: {}, 7: {}}
AFTER = {
    1: {},
    2: {"segment": "Trade"},
    3: {"city": "Birch"},
    4: {"city": None},
    5: {"city": None},
    6: {"customer_name": "Uma"},
    8: {},
}


def customers(spark, overrides):
    return make_clean_df(
        spark, CUSTOMERS, *(v | {"customer_id": key} for key, v in overrides.items())
    )


def ids(dim_df, condition):
    return [
        key for (key,) in sorted_rows(dim_df.filter(condition).select("customer_id"))
    ]


@pytest.fixture
def started(spark, warehouse):
    initialize_dimension(warehouse, DIM_CUSTOMERS, customers(spark, BEFORE), day(1))
    return warehouse


@pytest.mark.parametrize(
    ("policy", "closed", "opened"),
    [
        (FULL_HISTORY, [2, 3, 4, 5], [2, 3, 4, 5, 8]),
        (SNAPSHOT_MERGE, [2, 3], [8]),
        (CUSTOMER_FEED, [2, 3, 4, 6], [2, 3, 4, 6, 8]),
        (SEGMENT_MOVES, [2], [2, 8]),
    ],
)
def test_merge_policy_determines_closed_and_opened_versions(
    spark, started, policy, closed, opened
):
    key_columns = ("customer_sk", "customer_id", "start_date")
    keys_before = sorted_rows(started.read("dim_customers").select(*key_columns))
    merge_dimension(started, DIM_CUSTOMERS, customers(spark, AFTER), day(2), policy)
    dim_df = started.read("dim_customers")

    assert ids(dim_df, "current_flag = 'N' AND end_date = '2024-01-02'") == closed
    assert ids(dim_df, "current_flag = 'Y' AND start_date = '2024-01-02'") == opened
    assert sorted_rows(dim_df.select(*key_columns))[: len(BEFORE)] == keys_before


def test_second_close_only_merge_adds_successors_and_third_is_noop(spark, started):
    close_only_policy = FULL_HISTORY.closing_only()
    for _ in range(3):
        merge_dimension(
            started, DIM_CUSTOMERS, customers(spark, AFTER), day(2), close_only_policy
        )
    dim_df = started.read("dim_customers")
    assert ids(dim_df, "current_flag = 'Y'") == list(range(1, 9))
    assert ids(dim_df, "current_flag = 'N'") == [2, 3, 4, 5]


def test_successors_are_added_once_and_only_for_keys_closed_that_day(spark, started):
    merge_dimension(
        started, DIM_CUSTOMERS, customers(spark, {2: AFTER[2]}), day(2), SNAPSHOT_MERGE
    )
    merge_dimension(
        started, DIM_CUSTOMERS, customers(spark, {3: AFTER[3]}), day(3), SNAPSHOT_MERGE
    )
    for _ in range(2):
        add_successor_versions(started, DIM_CUSTOMERS, customers(spark, AFTER), day(3))
    assert ids(started.read("dim_customers"), "start_date > '2024-01-01'") == [3]


def test_end_date_never_precedes_start_date(spark, started):
    merge_dimension(started, DIM_CUSTOMERS, customers(spark, {2: AFTER[2]}), day(0))
    intervals_df = (
        started.read("dim_customers")
        .filter("customer_id = 2")
        .select("start_date", "end_date")
    )
    assert sorted_rows(intervals_df) == [(day(1), day(1)), (day(1), None)]


def test_failed_merge_leaves_dimension_unchanged(spark, started):
    rows_before = sorted_rows(started.read("dim_customers"))
    with fail_before_commit(started["dim_customers"]), pytest.raises(Stopped):
        merge_dimension(started, DIM_CUSTOMERS, customers(spark, AFTER), day(2))
    assert sorted_rows(started.read("dim_customers")) == rows_before


def test_history_ignores_name_and_format_changes_but_tracks_reverted_values(spark):
    raw_df = raw(
        spark,
        EMPLOYEES,
        {"load_date": day(1)},
        {"load_date": day(2), "name": "Ivo B", "shift_start": "2024-01-01 08:00:00"},
        {"load_date": day(3), "hub_id": None},
        {"load_date": day(4)},
        {"load_date": day(5), "hub_id": 7, "join_date": "01-01-2019"},
    )
    history_df = build_version_history(raw_df, DIM_EMPLOYEES)
    assert sorted_rows(
        history_df.select("start_date", "end_date", "hub_id", "current_flag")
    ) == [
        (day(1), day(3), 1, "N"),
        (day(3), day(4), None, "N"),
        (day(4), None, 1, "Y"),
    ]


def test_incremental_history_matches_full_rebuild(warehouse, odd_folder):
    raw_df = odd_folder.raw(CUSTOMERS)
    update_history(warehouse, DIM_CUSTOMERS, loaded_through(raw_df, LOAD_DATES[1]))
    update_history(warehouse, DIM_CUSTOMERS, raw_df)
    merged_df = warehouse.read("dim_customers")
    assert_same_rows(
        merged_df,
        build_version_history(raw_df, DIM_CUSTOMERS),
        ignoring=["customer_sk"],
    )

    update_history(warehouse, DIM_CUSTOMERS, raw_df)
    assert_same_rows(warehouse.read("dim_customers"), merged_df)
