"""Load staged CSV files into the raw tables, atomically and exactly once per file.

A load parses the stage once. It writes each file's load status to ``load_history``, and then the
rows of the accepted files to the raw tables, all under one label. If it is interrupted in between,
the history identifies the pending writes. Files are tracked by name, so a new delivery needs a new
name; a rejected file can be fixed in place and is retried.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.model import ENTITIES, Entity
from packlane.operators.joins import broadcast_if_small, lookup_join
from packlane.session import materialize, run_concurrently
from packlane.sources.csv_records import (
    HEADER_RECORD_NO,
    LOAD_FAILED,
    LOADED,
    file_load_statuses,
    is_file_of,
    parse_records,
    raw_rows,
)
from packlane.sources.stage import Stage
from packlane.sources.tables import Table
from packlane.sources.warehouse import Warehouse

SKIPPED = "SKIPPED"


def create_raw_tables(
    warehouse: Warehouse, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Create any missing raw tables as empty tables with their declared schemas."""
    run_concurrently(
        warehouse.spark, [warehouse[entity.raw_table].create for entity in entities]
    )


def load_stage(
    warehouse: Warehouse, stage: Stage, only: Entity | None = None
) -> DataFrame:
    """Load the staged files that have not been loaded before, and return each file's load status.

    If ``only`` is set, the load is restricted to that entity's files.
    """
    create_raw_tables(warehouse, [only] if only else ENTITIES)
    history = warehouse["load_history"]
    if (last_label := history.last_label()) and _get_pending_entities(
        warehouse, last_label
    ):
        load_files(warehouse, stage, last_label)
    return load_files(warehouse, stage, f"files-{history.version() + 1}", only=only)


def load_files(
    warehouse: Warehouse,
    stage: Stage,
    label: str,
    batch_df: DataFrame | None = None,
    only: Entity | None = None,
) -> DataFrame:
    """Load new files from a stage or a streaming micro-batch, or resume the load with ``label``."""
    history = warehouse["load_history"]

    def filter_pending_files(rows: DataFrame) -> DataFrame:
        rows = rows.filter(is_file_of(only)) if only else rows
        if history.has(label) or not history.exists():
            return _exclude_late_files(label, history, rows)
        loaded_files = (
            history.read().filter(F.col("status") == LOADED).select("file_name")
        )
        return lookup_join(rows, loaded_files, "file_name", "left_anti")

    parsed_df = _parse_and_materialize(
        stage, filter_pending_files, batch_df, [only] if only else ENTITIES
    )
    history.append(file_load_statuses(parsed_df), label)
    _store_accepted_rows(
        warehouse,
        parsed_df,
        label,
        _get_pending_entities(warehouse, label),
        Table.append,
    )
    return history.written_by(label)


def reload_stage(warehouse: Warehouse, stage: Stage, label: str) -> None:
    """Overwrite the raw tables and the load history with the current contents of the stage."""
    history = warehouse["load_history"]
    parsed_df = _parse_and_materialize(
        stage, partial(_exclude_late_files, label, history)
    )
    history.replace(file_load_statuses(parsed_df), label)
    _store_accepted_rows(warehouse, parsed_df, label, ENTITIES, Table.replace)


def _parse_and_materialize(
    stage: Stage,
    file_filter: Callable[[DataFrame], DataFrame],
    batch_df: DataFrame | None = None,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Parse the files that pass ``file_filter`` into shared scratch space for all later steps."""
    records = stage.to_records(file_filter(stage.content(batch_df)))
    if batch_df is None:
        # Treat an empty file like a header-only file.
        headers = stage.empty_files().selectExpr(
            "file_name", f"{HEADER_RECORD_NO} AS record_no"
        )
        records = records.unionByName(file_filter(headers), allowMissingColumns=True)
    return materialize(parse_records(records, entities), partition_by=["target_table"])


def _exclude_late_files(label: str, history: Table, rows: DataFrame) -> DataFrame:
    """Exclude files that arrived after an interrupted load recorded its file statuses."""
    if not history.has(label):
        return rows
    return lookup_join(
        rows, history.written_by(label).select("file_name"), "file_name", "left_semi"
    )


def _get_pending_entities(warehouse: Warehouse, label: str) -> list[Entity]:
    """Return the entities whose raw table is missing rows accepted by the load with ``label``."""
    accepted_files = (
        warehouse["load_history"].written_by(label).filter("rows_loaded > 0")
    )
    (target_tables,) = accepted_files.agg(F.collect_set("target_table")).first()
    pending_tables = {name for name in target_tables if not warehouse[name].has(label)}
    return [entity for entity in ENTITIES if entity.raw_table in pending_tables]


def _store_accepted_rows(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    label: str,
    entities: Sequence[Entity],
    write_fn: Callable[[Table, DataFrame, str], None],
) -> None:
    """Write the parsed records of the load with ``label``, excluding those from rejected files.

    There are usually few rejected files, so the records are written without a shuffle.
    """
    file_statuses = warehouse["load_history"].written_by(label)
    rejected_files = file_statuses.filter(F.col("status") == LOAD_FAILED).select(
        "file_name"
    )
    rejected_count, name_bytes = rejected_files.agg(
        F.count("*"), F.sum(F.octet_length("file_name"))
    ).first()
    if rejected_count:
        rejected_files = broadcast_if_small(rejected_files, rejected_count, name_bytes)
        parsed_df = lookup_join(parsed_df, rejected_files, "file_name", "left_anti")

    def write_raw_table(entity: Entity) -> None:
        write_fn(warehouse[entity.raw_table], raw_rows(parsed_df, entity), label)

    run_concurrently(
        warehouse.spark, [partial(write_raw_table, entity) for entity in entities]
    )


def compare_loads(
    listing: DataFrame, first_load: DataFrame, second_load: DataFrame
) -> DataFrame:
    """Return each listed file's status in two loads and the total rows loaded across both."""
    retry_df = second_load.selectExpr(
        "file_name", "status AS second_status", "rows_loaded AS more_rows"
    )
    joined_df = listing.join(first_load, "file_name", "left").join(
        retry_df, "file_name", "left"
    )
    return joined_df.fillna(
        {"second_status": SKIPPED, "rows_loaded": 0, "more_rows": 0}
    ).selectExpr(
        "file_name",
        "target_table",
        "status AS first_status",
        "second_status",
        "size_bytes",
        "rows_loaded + more_rows AS rows_loaded",
    )


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Count the loaded files, still-rejected files, rows and distinct ids for each raw table."""
    files = (
        warehouse.read("load_history")
        .filter(F.col("status").isin(LOADED, LOAD_FAILED))
        .groupBy("target_table", "file_name")
        .agg(F.bool_or(F.col("status") == LOADED).alias("is_loaded"))
    )
    metrics_df = files.drop("file_name")
    for entity in ENTITIES:
        table_counts = warehouse.read(entity.raw_table).agg(
            F.lit(entity.raw_table).alias("target_table"),
            F.count("*").alias("row_count"),
            F.count_distinct(entity.columns[0]).alias("distinct_ids"),
        )
        metrics_df = metrics_df.unionByName(table_counts, allowMissingColumns=True)
    return metrics_df.groupBy("target_table").agg(
        F.count_if("is_loaded").alias("files_loaded"),
        F.count_if(~F.col("is_loaded")).alias("files_failed"),
        F.max("row_count").alias("row_count"),
        F.max("distinct_ids").alias("distinct_ids"),
    )
