"""Simulate external events on stored tables: mid-write job failures and retention cleanup."""

from __future__ import annotations

import shutil
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrame

from packlane.sources.tables import SUCCESS_MARKER_OPTION, Table


class Stopped(Exception):
    pass


def fail_before_commit(table: Table) -> AbstractContextManager:
    """Patch the table to fail after writing its data files, leaving no success marker."""

    def save_and_fail(df: DataFrame, path: str) -> None:
        df.write.option(SUCCESS_MARKER_OPTION, False).parquet(path)
        raise Stopped

    return mock.patch.object(table, "_save", save_and_fail)


def vacuum_tables(*tables: Table) -> None:
    """Delete unused directories from test-created tables, as a retention job would."""
    for table in tables:
        for path in table.unused_folders():
            shutil.rmtree(path)
