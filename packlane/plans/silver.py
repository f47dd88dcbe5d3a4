"""Build the clean and validated (silver) tables, by full rebuild or incrementally per load.

A stored clean table also retains, hidden from readers, the load date of each latest record and
tombstones for the latest records that failed a quality rule. This lets new raw rows be merged
without rescanning the raw table: a late-arriving older version is discarded even when the latest
record is a tombstone.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packlane.functions.times import day_literal, days_literal
from packlane.model import (
    CUSTOMERS,
    EMPLOYEES,
    ENTITIES,
    EVENTS,
    LOAD_DATE,
    ORDERS,
    Entity,
)
from packlane.operators.arrivals import RawBatch, build_batch, build_batches_by_load
from packlane.operators.key_sets import KeySet
from packlane.operators.versions import (
    IS_NEW,
    PREVIOUS,
    loaded_since,
    get_latest_records,
)
from packlane.plans.labels import get_pending_loads, state_label
from packlane.quality import cleaning
from packlane.quality.lineage import TableStages, reconcile_row_counts
from packlane.session import run_concurrently
from packlane.sources.tables import DELETED, NEW_KEY
from packlane.sources.warehouse import Warehouse

_HIDDEN_LOAD_DATE = f"_{LOAD_DATE}"

# The source table of each validated table.
VALIDATED_TABLE_SOURCES = {
    "orders_valid": "orders_clean",
    "events_valid": "events_clean",
    "events_final": "events_valid",
}
VALIDATION_ENTITIES = (EVENTS, ORDERS, CUSTOMERS, EMPLOYEES)

# The primary key columns of the eight silver tables.
TABLE_KEYS = {entity.clean_table: entity.key for entity in ENTITIES} | {
    "orders_valid": ORDERS.key,
    "events_valid": EVENTS.key,
    "events_final": EVENTS.key,
}


def _to_stored_schema(latest: DataFrame, entity: Entity) -> DataFrame:
    renamed = latest.withColumnsRenamed({LOAD_DATE: _HIDDEN_LOAD_DATE, IS_NEW: NEW_KEY})
    return renamed.withColumn(DELETED, ~entity.is_clean())


def _to_raw_schema(stored: DataFrame, entity: Entity) -> DataFrame:
    return stored.selectExpr(*entity.columns, f"{_HIDDEN_LOAD_DATE} AS {LOAD_DATE}")


def read_latest_records(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read the latest record per key from a clean table, including those that failed a rule."""
    return _to_raw_schema(warehouse[entity.clean_table].read_with_bookkeeping(), entity)


def rebuild_clean(
    warehouse: Warehouse, entity: Entity, raw: DataFrame, label: str = ""
) -> None:
    """Rebuild an entity's clean table from ``raw``, overwriting its contents."""
    warehouse[entity.clean_table].replace(
        _to_stored_schema(get_latest_records(raw, entity), entity), label
    )


def rebuild_all_clean(warehouse: Warehouse, raw: Mapping[Entity, DataFrame]) -> None:
    """Rebuild several clean tables concurrently."""
    run_concurrently(
        warehouse.spark,
        [partial(rebuild_clean, warehouse, *item) for item in raw.items()],
    )


def restate_clean(
    warehouse: Warehouse,
    entity: Entity,
    load_date: date,
    remaining_raw: DataFrame,
    label: str = "",
) -> KeySet:
    """Recompute from ``remaining_raw`` the keys whose latest record was loaded on ``load_date``.

    The table is overwritten, as a later merge must not find the retracted records among its
    superseded rows. Returns a set containing every key that falls back to another record.
    """
    stored = read_latest_records(warehouse, entity)
    is_retracted = F.col(LOAD_DATE).eqNullSafe(day_literal(load_date))
    keys = KeySet.measured(stored.filter(is_retracted).select(*entity.key)).found_in(
        remaining_raw
    )
    latest = stored.filter(~is_retracted).unionByName(
        get_latest_records(keys.pick(remaining_raw), entity)
    )
    warehouse[entity.clean_table].replace(_to_stored_schema(latest, entity), label)
    return keys


def validation_label(warehouse: Warehouse) -> str:
    """Return the commit label for validated tables built from the current clean tables."""
    return state_label(warehouse[entity.clean_table] for entity in VALIDATION_ENTITIES)


def rebuild_validated(warehouse: Warehouse, label: str = "") -> None:
    """Rebuild the three validated tables from the stored clean tables.

    Without a ``label``, the rebuild runs only once per state of the clean tables.
    """
    read = warehouse.read
    label = label or validation_label(warehouse)
    if not warehouse["orders_valid"].has(label):
        orders = cleaning.valid_stored_orders(
            read("orders_clean"), read("customers_clean")
        )
        warehouse["orders_valid"].replace(orders, label)
    if not warehouse["events_valid"].has(label):
        sources = map(read, ("events_clean", "orders_valid", "employees_clean"))
        warehouse["events_valid"].replace(cleaning.valid_stored_events(*sources), label)
    events_with_order_date = warehouse["events_valid"].read_with_bookkeeping()
    warehouse["events_final"].replace(
        cleaning.filter_valid_event_times(events_with_order_date), label
    )


def rebuild_quarantines(warehouse: Warehouse) -> None:
    """Rebuild the quarantine tables of rejected orders and events, with rejection reasons."""
    read = warehouse.read
    orders = read_latest_records(warehouse, ORDERS)
    events = read_latest_records(warehouse, EVENTS)
    rejected_orders = cleaning.rejected_orders(orders, read("customers_clean"))
    rejected_events = cleaning.rejected_events(
        events, read("orders_valid"), read("employees_clean")
    )
    warehouse["orders_quarantine"].replace(rejected_orders)
    warehouse["events_quarantine"].replace(rejected_events)


def build_silver(warehouse: Warehouse, raw: Mapping[Entity, DataFrame]) -> DataFrame:
    """Rebuild all eight silver tables and return a row count reconciliation.

    For each table, ``rows_in = rows_superseded + rows_rejected + rows_out``.
    """
    rebuild_all_clean(warehouse, raw)
    rebuild_validated(warehouse)

    read, stages_by_table = warehouse.read, {}
    for entity, raw_df in raw.items():
        table = entity.clean_table
        stages_by_table[table] = TableStages(
            raw_df, read_latest_records(warehouse, entity), read(table)
        )
    for table, source in VALIDATED_TABLE_SOURCES.items():
        stages_by_table[table] = TableStages(read(source), read(source), read(table))
    return reconcile_row_counts(stages_by_table)


def merge_raw(
    warehouse: Warehouse, batch: RawBatch, label: str, *, more_to_come: bool = False
) -> None:
    """Upsert a raw batch into its clean table, writing only keys whose latest record changes."""
    entity = batch.entity
    table = warehouse[entity.clean_table]
    if batch.count and not table.has(label):
        # Superseded versions always rank below their successors, so they need not be filtered out.
        existing = _to_raw_schema(table.read_with_replaced(), entity)
        upserts = _to_stored_schema(batch.winning_against(existing), entity)
        table.upsert(upserts, label, more_to_come=more_to_come)


def is_refreshed(warehouse: Warehouse, entity: Entity) -> bool:
    """Return whether a clean table was last written by a refresh and has no pending loads."""
    table = warehouse[entity.clean_table]
    last_write_was_refresh = table.last_label().startswith("load-")
    return last_write_was_refresh and not get_pending_loads(
        warehouse.read(entity.raw_table), table
    )


def take_in(
    warehouse: Warehouse, entity: Entity, raw: DataFrame, *, compact: bool = True
) -> None:
    """Merge all pending loads of ``raw`` as one batch, then compact so reads are a plain scan.

    With ``compact=False``, the table is rewritten only once enough changes have accumulated.
    """
    table = warehouse[entity.clean_table]
    if pending := get_pending_loads(raw, table):
        batch = build_batch(loaded_since(raw, min(pending)), entity)
        merge_raw(warehouse, batch, pending[max(pending)], more_to_come=compact)
    if compact:
        table.compact()


def refresh_clean_tables(
    warehouse: Warehouse, raw: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Apply each raw table's pending loads, oldest first, and return change counts per load.

    The tables are compacted once at the end, so that reading them is a plain scan.
    """
    refreshes = [
        partial(_apply_pending_loads, warehouse, entity, df)
        for entity, df in raw.items()
    ]
    changes = reduce(
        DataFrame.unionByName, run_concurrently(warehouse.spark, refreshes)
    )
    counts = changes.groupBy("table_name", LOAD_DATE, "rows_before").agg(
        *(
            F.count_if(F.col("effect") == op).alias(op)
            for op in ("inserted", "updated", "deleted")
        )
    )
    load_window = Window.partitionBy("table_name").orderBy(LOAD_DATE)
    cumulative_delta = F.sum(F.col("inserted") - F.col("deleted")).over(load_window)
    return counts.withColumn("row_count", F.col("rows_before") + cumulative_delta).drop(
        "rows_before"
    )


def _apply_pending_loads(
    warehouse: Warehouse, entity: Entity, raw: DataFrame
) -> DataFrame:
    """Apply pending loads. Return each changed row's ``effect`` and a placeholder row per load."""
    table = warehouse[entity.clean_table]
    rows_before = table.read().count() if table.exists() else 0
    if pending := get_pending_loads(raw, table):
        for load_date, batch in build_batches_by_load(
            loaded_since(raw, min(pending)), entity
        ).items():
            merge_raw(warehouse, batch, pending[load_date], more_to_come=True)
    table.compact()

    old, new = F.col(PREVIOUS), entity.row_if_clean()
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changes = table.written_by(*pending.values()).filter(~old.eqNullSafe(new))
    placeholders = warehouse.spark.range(1, numPartitions=1).select(
        F.explode(days_literal(list(pending))).alias(LOAD_DATE),
        F.lit(None).alias("effect"),
    )
    return placeholders.union(
        changes.select(_HIDDEN_LOAD_DATE, change_type)
    ).withColumns(
        {
            "table_name": F.lit(entity.clean_table),
            "rows_before": F.lit(rows_before).cast("long"),
        }
    )
