"""Job definitions for :func:`packlane.streaming.runner.start_jobs`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, date, datetime

from packlane.model import DIM_CUSTOMERS, EVENTS, INVENTORY, ORDERS, Dimension, Entity
from packlane.operators.changes import changes_by_load, single_version_changes
from packlane.operators.scd2 import MergePolicy, get_states_by_load
from packlane.plans.dimensions import FULL_HISTORY, SEGMENT_MOVES, merge_states
from packlane.quality.anomalies import find_anomalies
from packlane.streaming import upkeep
from packlane.streaming.runner import Batch, Job

ANOMALY_INTERVAL_MINUTES = 10
DIMENSION_INTERVAL_MINUTES = 5


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def clean_table(entity: Entity) -> Job:
    """Create a job that maintains an entity's clean table."""
    return Job(entity.clean_table, (entity,))


def _make_refresh_job(table: upkeep.DerivedTable) -> Job:
    return Job(table.name, table.reads, lambda batch: table.catch_up(batch.warehouse))


def final_events() -> Job:
    """Create a job that maintains ``events_final``.

    An event is promoted from the clean table once its order, customer and employee exist, and
    is removed if a later correction invalidates it.
    """
    return _make_refresh_job(upkeep.FINAL_EVENTS)


def sla_status() -> Job:
    """Create a job that maintains ``vw_sla_status``."""
    return _make_refresh_job(upkeep.SLA_STATUS)


def hourly_throughput_job() -> Job:
    """Keep ``kpi_throughput_rate`` current."""
    return _make_refresh_job(upkeep.THROUGHPUT)


def change_feed_job(entity: Entity) -> Job:
    """Create a job that writes each load's clean table changes to the entity's change feed.

    Changes are derived from the full raw history of the batch's keys, regardless of which process
    merged them. If a load spans multiple batches, the entries for that load date are restated.
    """

    def write_changes(batch: Batch) -> None:
        if entity in batch.arrivals:
            raw_batch = batch.arrivals[entity]
            feed = batch.warehouse[entity.feed_table]
            raw = batch.warehouse.read(entity.raw_table)
            # Keys that occur only in their incoming row have no history to replay.
            all_keys = raw.select(*entity.key).union(
                feed.read_with_replaced().select(*entity.key)
            )
            keys = raw_batch.keys().found_in(all_keys, times=2)
            inserts = single_version_changes(keys.leave_out(raw_batch.rows), entity)
            feed.restate(
                keys, changes_by_load(keys.pick(raw), entity), batch.label, inserts
            )

    return Job(entity.feed_table, (entity,), write_changes)


def anomaly_detection_job(
    today: date | None = None, clock: Callable[[], datetime] = utc_now
) -> Job:
    """Create a job that logs all anomalies in the data received so far, every ten minutes.

    Orders become overdue as ``clock`` advances, so timer ticks trigger a run even without new data.
    Promised ship dates are compared with ``today``, which defaults to the run date.
    """

    def log_anomalies(batch: Batch) -> None:
        warehouse = batch.warehouse
        if batch.arrivals or batch.is_tick:
            upkeep.BROKEN_FLOWS.catch_up(warehouse)
            tables = map(
                warehouse.read, ("orders_clean", "inventory_clean", "broken_flows")
            )
            warehouse["anomaly_log"].append(
                find_anomalies(*tables, clock(), today), batch.label
            )

    return Job(
        "anomaly_log",
        (ORDERS, INVENTORY, EVENTS),
        log_anomalies,
        ANOMALY_INTERVAL_MINUTES,
        on_timer=True,
    )


def dimension_history_job(
    dimension: Dimension, policy: MergePolicy = FULL_HISTORY
) -> Job:
    """Create a job that merges each load's changes into an SCD2 dimension, every five minutes.

    If a load spans multiple batches, the versions for that load date are restated.
    """
    entity = dimension.entity

    def merge_history(batch: Batch) -> None:
        if entity in batch.arrivals:
            keys = batch.arrivals[entity].keys()
            states = get_states_by_load(
                batch.warehouse[entity.raw_table].read(keys), dimension
            )
            merge_states(batch.warehouse, dimension, states, policy, batch.label, keys)

    return Job(dimension.table, (entity,), merge_history, DIMENSION_INTERVAL_MINUTES)


def customer_segments() -> Job:
    """Create a job that adds a customer version whenever a load changes the customer's segment."""
    return replace(
        dimension_history_job(DIM_CUSTOMERS, SEGMENT_MOVES), name="customer_segments"
    )
