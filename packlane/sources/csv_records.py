"""Routing, parsing and validation of staged CSV records. Each record is processed independently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.functions.csv_fields import field_text, split_fields, try_cast_strict
from packlane.model import ENTITIES, LOAD_DATE, Entity

HEADER_RECORD_NO = 1

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
IGNORED = "IGNORED"
BAD_SHAPE, BAD_VALUE = "BAD_SHAPE", "BAD_VALUE"


def list_files(records: DataFrame) -> DataFrame:
    """List each staged file with its size in bytes, record count and upload time."""
    return records.groupBy("file_name").agg(
        F.sum(F.octet_length("record_text") + 1).alias("size_bytes"),
        F.count("*").alias("record_count"),
        F.max("staged_at").alias("last_modified"),
    )


def is_file_of(entity: Entity) -> Column:
    return F.col("file_name").endswith(entity.file_suffix)


def parse_records(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Split, validate and cast every record in a single pass.

    Returns each record's ``file_name``, ``target_table``, ``is_row`` (true for data rows),
    ``error_type``, load date, and typed values in a struct named after its entity.
    """

    def build_typed_struct(entity: Entity) -> Column:
        values = (
            try_cast_strict(text, dtype).alias(name)
            for name, dtype, text in _fields(entity)
        )
        return F.when(is_file_of(entity) & F.col("is_row"), F.struct(*values)).alias(
            entity.name
        )

    load_date = F.col("staged_at").cast("date").alias(LOAD_DATE)
    return _validate_records(records, entities).select(
        "file_name",
        "target_table",
        "is_row",
        "error_type",
        load_date,
        *map(build_typed_struct, entities),
    )


def raw_rows(parsed: DataFrame, entity: Entity) -> DataFrame:
    """Extract an entity's typed rows from ``parsed``, which must not contain invalid records."""
    entity_rows = parsed.filter(
        (F.col("target_table") == entity.raw_table) & F.col("is_row")
    )
    return entity_rows.select(f"{entity.name}.*", LOAD_DATE)


def bad_records(records: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Return every record that fails validation, with the reason.

    ``error_type`` is BAD_SHAPE for malformed quoting or an incorrect field count. Otherwise it is
    BAD_VALUE, and ``column_name`` is the first column that can't be cast to its type.
    """
    invalid_records = _validate_records(records, entities).filter(
        "error_type IS NOT NULL"
    )
    return invalid_records.select(
        "file_name",
        "record_no",
        "target_table",
        "error_type",
        "column_name",
        "record_text",
    )


def file_load_statuses(parsed: DataFrame) -> DataFrame:
    """Return each file's status: LOADED, LOAD_FAILED (any bad record) or IGNORED (no target table)."""
    counts_by_file = parsed.groupBy("file_name", "target_table").agg(
        F.count_if("is_row").alias("rows_parsed"),
        F.count("error_type").alias("errors_seen"),
    )
    is_valid = F.col("errors_seen") == 0
    status = (
        F.when(F.isnull("target_table"), IGNORED)
        .when(is_valid, LOADED)
        .otherwise(LOAD_FAILED)
    )
    return counts_by_file.select(
        "file_name",
        "target_table",
        status.alias("status"),
        "rows_parsed",
        "errors_seen",
        F.when(is_valid, F.col("rows_parsed")).otherwise(0).alias("rows_loaded"),
    )


def _is_data_record() -> Column:
    return F.col("record_no") != HEADER_RECORD_NO


def _with_split_fields(records: DataFrame, record_text: Column) -> DataFrame:
    """Add ``texts``, an array of each record's field values; null if the quoting is malformed."""
    field_values = F.transform(split_fields(record_text), field_text)
    # Explode a single-element array so downstream filters don't re-split the record per column.
    return records.withColumn("texts", F.explode(F.array(field_values)))


def _fields(entity: Entity) -> list[tuple[str, str, Column]]:
    """Return a (name, data type, raw text) tuple for each of an entity's columns."""
    indexed_fields = enumerate(entity.types.items())
    return [
        (name, dtype, F.expr(f"get(texts, {index})"))
        for index, (name, dtype) in indexed_fields
    ]


def _first_invalid_column(entity: Entity) -> Column:
    checks = (
        F.when(text.isNotNull() & try_cast_strict(text, dtype).isNull(), name)
        for name, dtype, text in _fields(entity)
        if dtype != "string"
    )
    return F.coalesce(*checks)


def _validate_records(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Validate records for all entities in one scan. Headers and unmatched files are not parsed."""
    file_filters = {entity: is_file_of(entity) for entity in entities}

    def resolve_by_entity(get_value: Callable[[Entity], object]) -> Column:
        return F.coalesce(
            *(
                F.when(is_match, get_value(entity))
                for entity, is_match in file_filters.items()
            )
        )

    table = resolve_by_entity(lambda entity: entity.raw_table)
    routed = records.withColumns(
        {"target_table": table, "is_row": table.isNotNull() & _is_data_record()}
    )
    is_row = F.col("is_row")
    is_well_formed = F.size("texts").eqNullSafe(
        resolve_by_entity(lambda entity: len(entity.columns))
    )
    error_type = F.when(is_row & ~is_well_formed, BAD_SHAPE).when(
        F.isnotnull("column_name"), BAD_VALUE
    )
    return (
        _with_split_fields(routed, F.when(is_row, F.col("record_text")))
        .withColumn(
            "column_name",
            F.when(is_well_formed, resolve_by_entity(_first_invalid_column)),
        )
        .withColumn("error_type", error_type)
    )
