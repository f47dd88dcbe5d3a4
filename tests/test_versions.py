"""Tests for deduplication, point-in-time snapshots and change data feeds."""

from __future__ import annotations

from collections import Counter

import pytest

from packlane.model import CUSTOMERS, ENTITIES, EVENTS, INVENTORY, ORDERS
from packlane.operators.changes import changes_since, net_counts, snapshot_changes
from packlane.operators.versions import as_of, loaded_through, build_validity_history
from packlane.quality.cleaning import clean
from tests.building import day, make_df, raw
from tests.comparing import assert_same_rows, sorted_rows
from tests.odd_tables import LOAD_DATES


def test_string_dates_compare_lexicographically_unless_by_calendar_is_set(spark):
    dates = {
        1: ["31-01-2020", "01-12-2024"],
        2: ["01-01-2020", None],
        3: ["01-01-2020", "soon"],
    }
    rows = [
        {"customer_id": key, "registration_date": text}
        for key in dates
        for text in dates[key]
    ]
    raw_df = raw(spark, CUSTOMERS, *rows)

    def get_latest_dates(**options):
        return [row[-1] for row in sorted_rows(clean(raw_df, CUSTOMERS, **options))]

    assert get_latest_dates() == ["31-01-2020", None, "soon"]
    assert get_latest_dates(by_calendar=True) == [
        "01-12-2024",
        "01-01-2020",
        "01-01-2020",
    ]


def test_deduplication_breaks_ties_by_latest_load_then_ascending_column_values(spark):
    raw_df = raw(
        spark,
        ORDERS,
        {"status": "a", "load_date": day(1)},
        {"status": None, "load_date": day(2)},
        {"status": "c", "load_date": day(2)},
        {"status": "b", "load_date": day(2)},
        {"status": "b", "load_date": day(2)},
    )
    assert sorted_rows(clean(raw_df, ORDERS).select("status")) == [("b",)]


def test_clean_drops_keys_with_invalid_latest_record_and_deduplicates_null_keys(spark):
    raw_df = raw(
        spark,
        ORDERS,
        {"order_id": 1},
        {"order_id": 1, "order_date": day(2), "item_count": 0},
        {"order_id": 2, "order_value": None},
        {"order_id": None},
        {"order_id": None, "order_date": day(2)},
    )
    assert sorted_rows(clean(raw_df, ORDERS).select("order_id", "order_date")) == [
        (None, day(2))
    ]


def test_column_pruning_keeps_tiebreaker_columns():
    assert EVENTS.narrowed("order_id").columns == EVENTS.columns[:-1]
    assert CUSTOMERS.narrowed("email").columns == [
        *CUSTOMERS.columns[:3],
        "registration_date",
    ]
    assert "reorder_level" not in INVENTORY.narrowed().columns


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_column_pruning_preserves_deduplication_results(odd_folder, entity):
    pruned = entity.narrowed(entity.columns[1])
    raw_df = odd_folder.raw(entity)
    assert_same_rows(
        clean(raw_df, pruned), clean(raw_df, entity).select(*pruned.columns)
    )


def test_validity_history_reproduces_snapshot_for_each_load_date(odd_folder):
    raw_df = odd_folder.raw(INVENTORY)
    history_df = build_validity_history(raw_df, INVENTORY)
    for load in LOAD_DATES:
        assert_same_rows(
            as_of(history_df, load), clean(loaded_through(raw_df, load), INVENTORY)
        )


def test_snapshot_changes_emits_updates_as_delete_insert_pairs(spark):
    schema = "id int, value string"
    old_df = make_df(
        spark, schema, [(1, "same"), (2, None), (3, "gone"), (None, None), (5, None)]
    )
    new_df = make_df(
        spark, schema, [(1, "same"), (2, ""), (4, "new"), (None, "x"), (5, None)]
    )
    changes_df = snapshot_changes(old_df, new_df, ["id"])
    assert sorted_rows(changes_df) == [
        (2, "", "INSERT", True),
        (2, None, "DELETE", True),
        (3, "gone", "DELETE", False),
        (4, "new", "INSERT", False),
        (None, "x", "INSERT", True),
        (None, None, "DELETE", True),
    ]
    assert sorted_rows(net_counts(changes_df, "id")) == [(3, -1), (4, 1)]
    assert snapshot_changes(new_df, new_df, ["id"]).isEmpty()


def test_applying_change_feed_to_old_snapshot_produces_current_snapshot(odd_folder):
    raw_df = odd_folder.raw(INVENTORY)
    row_counts = Counter(
        sorted_rows(clean(loaded_through(raw_df, LOAD_DATES[1]), INVENTORY))
    )
    for *row, action, _ in sorted_rows(changes_since(raw_df, INVENTORY, LOAD_DATES[1])):
        row_counts[tuple(row)] += 1 if action == "INSERT" else -1
    assert row_counts == Counter(sorted_rows(clean(raw_df, INVENTORY)))
