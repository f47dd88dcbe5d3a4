"""Builders for small test tables. All people, emails and phone numbers in the tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from packlane.model import (
    CUSTOMERS,
    EMPLOYEES,
    EVENTS,
    INVENTORY,
    LOAD_DATE,
    ORDERS,
    Entity,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(38,0)": pa.decimal128(38, 0),
}


def day(day_of_year: int) -> date:
    """Return the date of the given day of 2024, counting from 1."""
    return date(2023, 12, 31) + timedelta(days=day_of_year)


def at(day_of_year: int, hours: float = 0) -> datetime:
    return datetime(2023, 12, 31) + timedelta(days=day_of_year, hours=hours)


_DEFAULT_START_DATE = "01-01-2020"

# One valid row per entity. Tests override only the columns they exercise.
DEFAULT_ROWS = {
    CUSTOMERS: (
        1,
        "Ona",
        "ona@test.example",
        Decimal(5550),
        "Alder",
        "North",
        "Retail",
        _DEFAULT_START_DATE,
    ),
    EMPLOYEES: (
        1,
        "Ivo",
        "picker",
        "01-01-2024 08:00",
        "01-01-2024 16:00",
        1,
        _DEFAULT_START_DATE,
        "active",
    ),
    ORDERS: (1, 1, day(1), day(3), Decimal("10.00"), 1, "web", 0, "placed"),
    INVENTORY: (1, 1, "Lamp", "Home", 10, 2, 5, day(1), 1),
    EVENTS: (1, 1, 1, "pick", at(1, 9), None),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def raw(
    spark: SparkSession, entity: Entity, *overrides: Mapping[str, object]
) -> DataFrame:
    """Build one raw row per override of the entity's default row. Load date defaults to day 1."""
    defaults = dict(zip(entity.columns, DEFAULT_ROWS[entity], strict=True)) | {
        LOAD_DATE: day(1)
    }
    rows = (tuple((defaults | dict(override)).values()) for override in overrides)
    return make_df(spark, entity.raw_schema, rows)


def make_clean_df(
    spark: SparkSession, entity: Entity, *overrides: Mapping[str, object]
) -> DataFrame:
    return raw(spark, entity, *overrides).drop(LOAD_DATE)


def make_flow_events(spark: SparkSession, flows: Mapping[int | None, str]) -> DataFrame:
    """Build clean events, one hour apart, from each order's space-separated event types."""
    events = [
        {"order_id": order_id, "event_type": event_type, "event_time": at(1, position)}
        for order_id, flow in flows.items()
        for position, event_type in enumerate(flow.split())
    ]
    return make_clean_df(
        spark, EVENTS, *(event | {"event_id": -i} for i, event in enumerate(events))
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
