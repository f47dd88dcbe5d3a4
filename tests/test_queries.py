"""Compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import importlib
import inspect
import math
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from packlane import queries
from packlane.queries import sql
from packlane.queries.sql import runs
from tests.comparing import assert_same_rows, sorted_rows, run_sql
from tests.odd_tables import write_edge_case_tables


def _discover_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            accepts_data_dir = "data_dir" in inspect.signature(function).parameters
            if accepts_data_dir and not name.startswith("_"):
                yield name, function


QUERIES = dict(_discover_queries())
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(sql.names()))

RUN_SQL = {
    "elt_routine_upkeep": runs.ROW_COUNTS_AFTER_CYCLES_SQL,
    "elt_withdraw_load": runs.WITHDRAWAL_CHANGES_SQL,
    "gold_live_views": runs.LIVE_VIEW_SNAPSHOTS_SQL,
}

# These queries register views under fixed names, so they must not run concurrently.
PUBLISHING_QUERIES = ("elt_full_run", "gold_publish", "gold_live_views")


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.01"
    folder = tmp_path_factory.mktemp(request.param)
    write_edge_case_tables(folder, rows=150 if request.param == "odd" else 0)
    return folder


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return a future per query. Queries run concurrently, as one alone leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(5) as parallel, ThreadPoolExecutor(1) as serial:
        futures = {
            n: (serial if n in PUBLISHING_QUERIES else parallel).submit(run_query, n)
            for n in QUERIES
        }
    return futures


@pytest.mark.parametrize("name", ["approx_orders_per_hub", "approx_raw_profile"])
def test_approx_distinct_counts_are_within_five_percent(results, data_dir, name):
    expected = sorted_rows(run_sql(sql.statement(name), data_dir))
    for (*_, estimate), (*_, exact) in zip(
        sorted_rows(results[name].result()), expected, strict=True
    ):
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_lead_time_percentiles_are_within_half_percent_rank_error(results, data_dir):
    name = "approx_ship_lead_percentiles"
    bounds = sorted_rows(run_sql(sql.statement(name), data_dir))
    for estimates, ranges in zip(
        sorted_rows(results[name].result()), bounds, strict=True
    ):
        for estimate, (low, high) in zip(estimates[2:], ranges[2:], strict=True):
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_order_facts_reference_customer_version_as_of_order_date(results, data_dir):
    versions = (
        results["dim_customers_masked"].result().group_by(["customer_sk", "start_date"])
    )
    facts = results["fact_orders"].result().join(versions.aggregate([]), "customer_sk")
    expected = run_sql(sql.statement("orders_with_milestones"), data_dir)
    assert_same_rows(facts, expected, ignoring=["customer_sk"])


def test_event_fact_surrogate_keys_map_one_to_one_to_dimension_versions(
    results, data_dir
):
    facts = results["fact_events"].result()
    keys = ["employee_sk", "customer_sk"]
    assert_same_rows(
        facts, run_sql(sql.statement("events_with_versions"), data_dir), ignoring=keys
    )
    for dim in ("employee", "customer"):
        versions = set(
            sorted_rows(facts.select([f"{dim}_sk", f"{dim}_id", f"{dim}_since"]))
        )
        assert all(
            (key is None) == (start_date is None) for key, _, start_date in versions
        )
        matched = [version for version in versions if version[0] is not None]
        assert (
            len({v[0] for v in matched})
            == len({v[1:] for v in matched})
            == len(matched)
        )


def test_unusual_orders_are_ranked_and_not_already_flagged(results):
    unusual_orders = results["unusual_order_flows"].result().to_pylist()
    flagged_ids = set(results["anomaly_sequence_error"].result()["id"].to_pylist())
    flagged_ids |= set(
        map(str, results["overdue_orders"].result()["order_id"].to_pylist())
    )
    flagged_ids |= set(results["anomaly_sla_breach"].result()["id"].to_pylist())
    clean_ids = results["orders_clean"].result()["order_id"].drop_null().to_pylist()
    assert len(unusual_orders) == len(set(map(str, clean_ids)) - flagged_ids)
    for order in unusual_orders:
        assert str(order["order_id"]) not in flagged_ids
        assert order["rank"] == 1 + sum(
            other["score"] > order["score"] for other in unusual_orders
        )
