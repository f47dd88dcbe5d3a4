"""Append to the anomaly, exception and lineage logs. Each run time is logged at most once."""

from __future__ import annotations

import logging
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.functions.times import time_literal
from packlane.model import EVENTS, INVENTORY, ORDERS, Entity
from packlane.operators.versions import as_of, get_load_dates, build_validity_history
from packlane.plans.labels import run_label
from packlane.plans.silver import read_latest_records
from packlane.quality.anomalies import find_anomalies
from packlane.quality.exceptions import find_exceptions
from packlane.quality.flow_checks import broken_flow_timeline, broken_flows
from packlane.quality.lineage import lineage_by_load, lineage_entry
from packlane.session import materialize, run_concurrently
from packlane.sources.tables import Table
from packlane.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DETECTION_COMPLETED = "ANOMALY DETECTION COMPLETED"


def is_logged(log_table: Table, run_time: datetime) -> bool:
    """Return whether the log contains the run's entries, even if compaction removed their folder."""
    if log_table.has(run_label(run_time)):
        return True
    if not log_table.is_compacted():
        return False
    entries = log_table.read()
    logged_at = F.col("created_at" if "created_at" in entries.columns else "load_time")
    return not entries.filter(logged_at == time_literal(run_time)).isEmpty()


def append_once(
    log_table: Table, entries: DataFrame, run_time: datetime, label: str = ""
) -> None:
    """Append a run's entries, unless that run or one with the same ``label`` is already logged."""
    if not is_logged(log_table, run_time):
        log_table.append(entries, label or run_label(run_time))


def detect_anomalies(
    warehouse: Warehouse,
    orders: DataFrame,
    inventory: DataFrame,
    events: DataFrame,
    run_time: datetime,
) -> str:
    """Run the three anomaly rules on clean tables, log all anomalies and report completion."""
    return _log_anomalies(warehouse, orders, inventory, broken_flows(events), run_time)


def detect_in_stored(warehouse: Warehouse, run_time: datetime) -> str:
    """Run :func:`detect_anomalies` on the warehouse's stored clean tables."""
    clean_dfs = map(warehouse.read, ("orders_clean", "inventory_clean", "events_clean"))
    return detect_anomalies(warehouse, *clean_dfs, run_time)


def backfill_anomaly_runs(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    raw_inventory: DataFrame,
    raw_events: DataFrame,
) -> list[date]:
    """Backfill anomaly detection for every load without a logged run, and return all load dates.

    Each run uses a point-in-time snapshot of the tables as of its load date. All snapshots are
    computed in a single pass over the raw rows, so each run only filters and appends.
    """
    load_dates = get_load_dates(raw_orders, raw_inventory, raw_events)
    run_times = (datetime.combine(load_date, time()) for load_date in load_dates)
    pending_runs = [
        run_time
        for run_time in run_times
        if not is_logged(warehouse["anomaly_log"], run_time)
    ]
    if pending_runs:
        event_history = build_validity_history(
            raw_events, EVENTS.narrowed("event_type")
        )
        timelines = (
            build_validity_history(raw_orders, ORDERS.narrowed("promised_ship_date")),
            build_validity_history(
                raw_inventory, INVENTORY.narrowed("inventory_id", "reserved_qty")
            ),
            broken_flow_timeline(event_history, load_dates, raw_events.count()),
        )
        materialized_dfs = run_concurrently(
            warehouse.spark, [partial(materialize, df) for df in timelines]
        )
        for run_time in pending_runs:
            orders, inventory, broken_flows_df = (
                as_of(df, run_time.date()) for df in materialized_dfs
            )
            _log_anomalies(warehouse, orders, inventory, broken_flows_df, run_time)
    return load_dates


def _log_anomalies(
    warehouse: Warehouse,
    orders: DataFrame,
    inventory: DataFrame,
    broken_flows_df: DataFrame,
    run_time: datetime,
) -> str:
    anomalies = find_anomalies(orders, inventory, broken_flows_df, run_time)
    append_once(warehouse["anomaly_log"], anomalies, run_time)
    logger.info(DETECTION_COMPLETED)
    return DETECTION_COMPLETED


def log_exceptions(
    warehouse: Warehouse,
    latest_orders: DataFrame,
    customers: DataFrame,
    run_time: datetime,
    label: str = "",
) -> None:
    """Append the exceptions found in the latest order records to the exception log."""
    exceptions = find_exceptions(latest_orders, customers, run_time)
    append_once(warehouse["exception_log"], exceptions, run_time, label)


def log_stored_exceptions(
    warehouse: Warehouse, run_time: datetime, label: str = ""
) -> None:
    """Run :func:`log_exceptions` on the warehouse's stored clean tables."""
    latest_orders = read_latest_records(warehouse, ORDERS)
    customers = warehouse.read("customers_clean")
    log_exceptions(warehouse, latest_orders, customers, run_time, label)


def log_row_count(
    warehouse: Warehouse, table_name: str, run_time: datetime, label: str = ""
) -> None:
    """Append a lineage row with a stored table's current row count."""
    entry = lineage_entry(table_name, warehouse.read(table_name), run_time)
    append_once(warehouse["data_lineage"], entry, run_time, label)


def log_lineage(warehouse: Warehouse, entity: Entity, raw: DataFrame) -> None:
    """Append a lineage row for every load in ``raw`` that has not been logged yet."""
    log_table = warehouse["data_lineage"]
    entries = lineage_by_load(raw, entity)
    log_table.append(
        entries.join(log_table.read(), ["table_name", "load_time"], "left_anti")
    )
