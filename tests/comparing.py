"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(statement))


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, sorted with nulls last."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: pa.Table | DataFrame,
    expected: pa.Table | DataFrame,
    ignoring: Sequence[str] = (),
) -> None:
    """Assert that columns, types and rows match, comparing floats with a relative tolerance."""
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    actual, expected = (
        t.select([c for c in t.column_names if c not in ignoring]) for t in tables
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    actual_counts = Counter(sorted_rows(actual))
    expected_counts = Counter(sorted_rows(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert len(extra) == len(missing), f"surplus: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == tuple(approx_values)
