"""Incremental maintenance of derived tables from changes to the clean tables.

A derived table's latest label records the source versions it has processed. A refresh reads all
later writes, regardless of the writer, finds the keys they may have affected, runs the batch logic
on only those keys' rows and upserts the result. Scans of the stored tables are limited to the range
of those keys. If a source was overwritten, the table is fully recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.functions.times import truncate_to_hour
from packlane.model import CUSTOMERS, EMPLOYEES, EVENTS, ORDERS, Entity
from packlane.operators.changes import net_counts, upsert_changes
from packlane.operators.joins import fits_broadcast, lookup_join
from packlane.operators.key_sets import KeyRange, KeySet, filter_by_key_sets
from packlane.operators.ranking import first_per_group
from packlane.plans.labels import state_label, parse_source_versions
from packlane.plans.silver import VALIDATION_ENTITIES
from packlane.quality import cleaning
from packlane.quality.flow_checks import broken_flows
from packlane.reports import shipping, workforce
from packlane.session import cached
from packlane.sources.tables import DELETED, NEW_KEY, WRITE_NO, Table, to_reader_view
from packlane.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PendingChanges:
    """The rows written to each source since the version that ``table`` last processed."""

    warehouse: Warehouse
    table: Table
    label: str
    written: Mapping[Entity, DataFrame]
    seen: Mapping[Entity, int]

    def changes(self, entity: Entity) -> DataFrame:
        """Return the combined change feed of the entity's pending writes."""
        return upsert_changes(self.written[entity], entity)

    def ids(
        self, entity: Entity, column: str, condition: Column | str = "TRUE"
    ) -> DataFrame:
        """Return the old and new values of an ID column in the changed rows."""
        return self.changes(entity).filter(condition).select(column)


@dataclass(frozen=True)
class DerivedTable:
    """A table built from clean tables, in full by ``compute`` or incrementally by ``update``."""

    name: str
    reads: tuple[Entity, ...]
    compute: Callable[[Warehouse], DataFrame]
    update: Callable[[PendingChanges], None]

    def catch_up(self, warehouse: Warehouse) -> None:
        table = warehouse[self.name]
        sources = [warehouse[entity.clean_table] for entity in self.reads]
        label = state_label(sources)
        last_label = table.last_label()
        if label == last_label:
            return
        new_writes = [
            source.written_after(version)
            for source, version in zip(sources, parse_source_versions(last_label))
        ]
        if len(new_writes) != len(sources) or any(df is None for df in new_writes):
            table.replace(self.compute(warehouse), label)
        else:
            versions = dict(zip(self.reads, parse_source_versions(last_label)))
            self.update(
                PendingChanges(
                    warehouse, table, label, dict(zip(self.reads, new_writes)), versions
                )
            )


def _compute_sla_status(warehouse: Warehouse, ids: KeySet | None = None) -> DataFrame:
    orders = warehouse["orders_clean"].read(ids)
    events = warehouse["events_clean"].read(ids)
    return shipping.sla_status(
        shipping.ship_times(shipping.with_ship_time(orders, events))
    )


def _update_sla_status(backlog: PendingChanges) -> None:
    """Recompute the SLA status of orders that changed or had a ship event added or removed."""
    shipment_order_ids = backlog.ids(EVENTS, "order_id", shipping.is_shipment())
    affected_keys = KeySet.measured(
        backlog.ids(ORDERS, "order_id").union(shipment_order_ids)
    )
    backlog.table.restate(
        affected_keys,
        _compute_sla_status(backlog.warehouse, affected_keys),
        backlog.label,
    )


def _compute_broken_flows(
    warehouse: Warehouse, ids: KeySet | KeyRange | None = None
) -> DataFrame:
    events = warehouse["events_clean"]
    versions = events.read_with_replaced()
    return broken_flows(
        events.read(ids), (ids.pick(versions) if ids else versions).count()
    )


def _update_broken_flows(backlog: PendingChanges) -> None:
    """Recheck the flow of each order that had an event added or removed.

    Any other order in the widened key range gets the same result as before, so it is not rewritten.
    """
    affected_keys = KeySet.measured(backlog.ids(EVENTS, "order_id")).widened()
    backlog.table.restate(
        affected_keys,
        _compute_broken_flows(backlog.warehouse, affected_keys),
        backlog.label,
    )


def _read_reference_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the valid orders and the employees."""
    read = warehouse.read
    orders = cleaning.valid_stored_orders(read("orders_clean"), read("customers_clean"))
    return orders, read("employees_clean")


def _compute_final_events(warehouse: Warehouse) -> DataFrame:
    valid_events = cleaning.valid_stored_events(
        warehouse.read("events_clean"), *_read_reference_tables(warehouse)
    )
    return cleaning.filter_valid_event_times(valid_events)


def _update_final_events(backlog: PendingChanges) -> None:
    """Validate changed events and events whose order, customer or employee changed."""
    with cached(_get_events_to_validate(backlog)) as events:
        validated = (
            _validate_small_batch
            if fits_broadcast(events.count())
            else _validate_large_batch
        )(backlog, events)
        updates = validated.withColumn(
            DELETED, F.expr(f"{DELETED} OR NOT is_final")
        ).drop("is_final")
        backlog.table.upsert(
            updates.filter(f"NOT ({DELETED} AND {NEW_KEY})"), backlog.label
        )


def _validate_small_batch(backlog: PendingChanges, events: DataFrame) -> DataFrame:
    validated = _with_rejection_reasons(backlog.warehouse, events)
    return validated.selectExpr(*events.columns, "reason IS NULL AS is_final")


def _validate_large_batch(backlog: PendingChanges, events: DataFrame) -> DataFrame:
    """Validate events, marking keys absent from the target as new to avoid forcing a compaction."""
    existing_keys = KeySet.measured(events.filter(f"NOT {NEW_KEY}").select(*EVENTS.key))
    keys_in_target = existing_keys.found_in(backlog.table.read_with_replaced())
    validated = keys_in_target.mark(
        cleaning.with_is_final(events, *_read_reference_tables(backlog.warehouse)),
        "is_held",
    )
    return validated.withColumn(NEW_KEY, F.isnull("is_held")).drop("is_held")


def _get_events_to_validate(backlog: PendingChanges) -> DataFrame:
    """Return the latest version of each written event, plus events whose references changed."""

    def union_events_to_revalidate(
        written_events: DataFrame, other_events: DataFrame
    ) -> DataFrame:
        default_metadata = {
            DELETED: F.lit(False),
            NEW_KEY: F.lit(False),
            WRITE_NO: F.lit(0),
        }
        to_revalidate = _get_events_to_revalidate(
            backlog, to_reader_view(other_events)
        ).withColumns(default_metadata)
        return written_events.select(*to_revalidate.columns).union(to_revalidate)

    table = backlog.warehouse["events_clean"]
    stored_events = table.read_with_bookkeeping()
    is_written = table.is_written_after(backlog.seen[EVENTS])
    if is_written is not None:
        return union_events_to_revalidate(
            stored_events.filter(is_written), stored_events.filter(~is_written)
        )
    versions = union_events_to_revalidate(backlog.written[EVENTS], stored_events)
    return first_per_group(versions, EVENTS.key, [f"{WRITE_NO} DESC"])


def _get_events_to_revalidate(backlog: PendingChanges, events: DataFrame) -> DataFrame:
    """Return events whose order changed customer or date, or whose customer or employee is new."""
    new_customer_keys = KeySet.measured(
        backlog.ids(CUSTOMERS, "customer_id", "NOT is_update")
    )
    new_customer_orders = (
        backlog.warehouse["orders_clean"].read(new_customer_keys).select("order_id")
    )
    changed_orders = net_counts(
        backlog.changes(ORDERS), "order_id", "customer_id", "order_date"
    )
    order_keys = KeySet.measured(
        changed_orders.select("order_id").union(new_customer_orders)
    )
    new_employee_keys = KeySet.measured(
        backlog.ids(EMPLOYEES, "employee_id", "NOT is_update")
    )
    return filter_by_key_sets(
        events, order_keys.found_in(events), new_employee_keys.found_in(events)
    )


def _with_rejection_reasons(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Validate ``events`` against only the stored rows they reference."""

    def read_referenced_rows(entity: Entity, df: DataFrame) -> DataFrame:
        return warehouse[entity.clean_table].read(
            KeySet.measured(df.select(*entity.key))
        )

    referenced_orders = read_referenced_rows(ORDERS, events)
    orders = cleaning.valid_orders(
        referenced_orders, read_referenced_rows(CUSTOMERS, referenced_orders)
    )
    return cleaning.with_rejection_reason(
        events, orders, read_referenced_rows(EMPLOYEES, events)
    )


def _compute_throughput(warehouse: Warehouse) -> DataFrame:
    return workforce.hourly_throughput(
        *map(warehouse.read, ("employees_clean", "events_clean"))
    )


def _update_throughput(backlog: PendingChanges) -> None:
    """Apply deltas to the hourly counts and delete rows whose count reaches 0."""
    table = backlog.table
    counts = (
        _compute_throughput_deltas(backlog)
        .unionByName(table.read(), allowMissingColumns=True)
        .groupBy(*table.key)
        .agg(F.sum("gain").alias("gain"), F.sum("events_per_hour").alias("before"))
        .filter("gain != 0")
        .selectExpr(*table.key, "coalesce(before, 0) + gain AS events_per_hour")
    )
    table.upsert(
        counts.withColumn(DELETED, F.col("events_per_hour") == 0), backlog.label
    )


def _compute_throughput_deltas(backlog: PendingChanges) -> DataFrame:
    """Return event count deltas by hub and hour.

    Changed events count toward their employee's current hub. When an employee changes hubs, their
    earlier events are reassigned to the new hub.
    """
    event_hour = truncate_to_hour(F.col("event_time")).alias("event_hour")
    event_deltas = net_counts(backlog.changes(EVENTS), "employee_id", event_hour)
    employee_keys = KeySet.measured(backlog.ids(EVENTS, "employee_id"))
    deltas_with_hub = lookup_join(
        event_deltas,
        backlog.warehouse["employees_clean"].read(employee_keys),
        "employee_id",
    )
    hub_deltas = deltas_with_hub.selectExpr("hub_id", "event_hour", "weight AS gain")

    hub_changes = net_counts(backlog.changes(EMPLOYEES), "employee_id", "hub_id")
    transferred_keys = KeySet.measured(hub_changes.select("employee_id"))
    if not transferred_keys.at_most:
        return hub_deltas
    transferred_events = backlog.warehouse["events_clean"].read(transferred_keys)
    prior_events = transferred_events.select(
        "employee_id", event_hour, F.lit(1).alias("weight")
    ).unionByName(event_deltas.withColumn("weight", -F.col("weight")))
    reassigned_events = lookup_join(
        prior_events,
        hub_changes.withColumnRenamed("weight", "direction"),
        "employee_id",
    )
    return hub_deltas.union(
        reassigned_events.selectExpr("hub_id", "event_hour", "weight * direction")
    )


SLA_STATUS = DerivedTable(
    "vw_sla_status", (ORDERS, EVENTS), _compute_sla_status, _update_sla_status
)
BROKEN_FLOWS = DerivedTable(
    "broken_flows", (EVENTS,), _compute_broken_flows, _update_broken_flows
)
FINAL_EVENTS = DerivedTable(
    "events_final", VALIDATION_ENTITIES, _compute_final_events, _update_final_events
)
THROUGHPUT = DerivedTable(
    "kpi_throughput_rate", (EMPLOYEES, EVENTS), _compute_throughput, _update_throughput
)
