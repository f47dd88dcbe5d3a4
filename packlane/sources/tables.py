"""Parquet tables with atomic, idempotent writes.

Plain Parquet supports neither MERGE nor atomic overwrite, so each write is a regular Spark write
to a new folder; see :mod:`packlane.sources.write_folders`. A label identifies the unit of work,
and a write is skipped if its label is already committed, which makes retries safe. Files are never
overwritten, so a DataFrame keeps reading the snapshot it was created from.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from packlane.operators.changes import diff_snapshots
from packlane.operators.joins import fits_broadcast, lookup_join_null_safe
from packlane.operators.key_sets import KeyRange, KeySet
from packlane.sources import files
from packlane.sources.write_folders import (
    APPEND,
    COMPACT,
    REPLACE,
    UPSERT,
    Write,
    WriteFolders,
)

logger = logging.getLogger(__name__)

DELETED = "_deleted"
NEW_KEY = "_new_key"
WRITE_NO = "_write_no"
UPSERTS_BEFORE_COMPACTION = 64
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Spark's default auto-broadcast threshold. Files up to this size need no row count check.
_PLAINLY_SMALL_BYTES = 10 * 2**20

_listeners: dict[str, Callable[[str], None]] = {}


def register_write_listener(name: str, listener: Callable[[str], None]) -> None:
    """Call ``listener`` with the table path after each write in this process (one per ``name``)."""
    _listeners[name] = listener


class Table:
    """A Parquet-backed table. With a ``key``, it holds one row per key and supports upserts.

    Columns prefixed with an underscore are internal metadata, hidden by :meth:`read`. A table
    with a declared ``schema`` reads as empty before its first write. Rows are cast to that schema
    by column name, and missing columns read as null.

    If ``is_streamed`` is set, each write goes to a hidden folder that is renamed on completion.
    Like Spark's streaming checkpoints, this requires storage that supports atomic renames.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: str | None = None,
        is_streamed: bool = False,
        sorted_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.is_streamed = is_streamed
        self._sort_order = [sorted_by] if sorted_by else self.key[:1]
        self._folders = WriteFolders(spark, path)
        self._written_schemas: dict[Write, StructType] = {}
        self._corrections_up_to: dict[Write, int] = {}

    def exists(self) -> bool:
        return any(self._folders.newest_first())

    def version(self) -> int:
        """Return the version: 0 before any write, increasing whenever the data may have changed."""
        last_write = self._folders.last_change()
        return last_write.number if last_write else 0

    def last_label(self) -> str:
        last_write = self._folders.last_change()
        return last_write.label if last_write else ""

    def labels(self) -> list[str]:
        """Return the labels of the writes that produced the current snapshot, oldest first."""
        return [write.label for write in self._folders.newest_first() if write.label][
            ::-1
        ]

    def has(self, label: str) -> bool:
        return bool(label) and any(
            self._folders.newest_first(lambda write: write.label == label)
        )

    def read(self, keys: KeySet | KeyRange | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``keys``."""
        rows = to_reader_view(self.read_with_bookkeeping())
        return keys.pick(rows) if keys else rows

    def read_with_bookkeeping(self) -> DataFrame:
        """Like :meth:`read`, but include metadata columns and tombstones for deleted keys."""
        writes = self._folders.current()
        rows = self._scan(writes)
        if not self.key or len(writes) < 2:
            return rows
        updated_keys = self._corrections(writes)
        if self._has_few_corrections(writes):
            updated_keys = F.broadcast(updated_keys)
        is_superseded = F.expr(f"_corrected_in > {WRITE_NO}")
        return lookup_join_null_safe(
            rows, updated_keys, self.key, "left_anti", is_superseded
        )

    def read_with_replaced(self) -> DataFrame:
        """Like :meth:`read_with_bookkeeping`, but skip the anti join that drops superseded rows."""
        return self._scan(self._folders.current())

    def read_stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the current rows, then each newly committed write. Requires ``is_streamed``."""
        if not self.is_streamed:
            raise ValueError(
                f"{self.path} is not written in a way that streams can follow."
            )
        first_write_no = min(
            (write.number for write in self._folders.current()), default=0
        )
        is_current = (
            F.substring_index("_metadata.file_path", "/", -2) >= f"{first_write_no:08d}"
        )
        return (
            reader.schema(self._declared)
            .parquet(f"{self.path}/[0-9]*")
            .filter(is_current)
        )

    def written_by(self, *labels: str) -> DataFrame:
        """Return exactly the rows stored by the writes with the given labels."""
        return self._scan(
            sorted(self._folders.newest_first(lambda write: write.label in labels))
        )

    def written_after(self, version: int) -> DataFrame | None:
        """Return rows written after a :meth:`version`, or None if the changes are unavailable."""
        writes = self._folders.changes_after(version)
        if writes is None:
            return None
        return self._scan(writes) if writes else self.read_with_replaced().limit(0)

    def is_written_after(self, version: int) -> Column | None:
        """Return a predicate for rows written after a :meth:`version`.

        Return None if those rows can no longer be identified, for example after a rewrite.
        """
        writes = self._folders.changes_after(version)
        if writes is None or writes and writes[0] not in self._folders.current():
            return None
        return F.col(WRITE_NO) >= writes[0].number if writes else F.lit(False)

    def greatest(self, column: str) -> object:
        """Return the maximum value of a column, including rows superseded by upserts."""
        return (
            self.read_with_replaced().agg(F.max(column)).first()[0]
            if self.exists()
            else None
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._declared
        )
        return self.spark.range(1).selectExpr(*nulls).limit(0)

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.empty())

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._write_once(rows, REPLACE, label)

    def keep_only(self, condition: Column) -> None:
        """Keep only rows matching ``condition``. The last write's label remains committed."""
        self._write(self.read().filter(condition), REPLACE, self.last_label())

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows`` to the table."""
        if self.key:
            raise ValueError(f"{self.path} has a key: upsert instead of appending.")
        self._write_once(rows, APPEND, label)

    def upsert(
        self, rows: DataFrame, label: str = "", *, more_to_come: bool = False
    ) -> None:
        """Upsert ``rows``, which must be unique by key.

        Upserts are merge-on-read: only ``rows`` are written, and readers drop superseded rows.
        A row with ``DELETED`` set deletes its key, and one with ``NEW_KEY`` set is a known insert.
        The table is compacted once there are too many other rows to broadcast or too many folders
        to list, so reads never shuffle it. Set ``more_to_come`` to leave compaction to the caller.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by.")
        self._write_once(rows, UPSERT, label)
        if not more_to_come:
            writes = self._folders.current()
            if len(writes) > UPSERTS_BEFORE_COMPACTION or not self._has_few_corrections(
                writes
            ):
                self.compact()

    def restate(
        self,
        keys: KeySet | KeyRange,
        rows: DataFrame,
        label: str = "",
        inserts: DataFrame | None = None,
    ) -> None:
        """Replace all rows for ``keys`` with ``rows``, writing only the differences.

        ``inserts`` are stored in the same write. Their keys must never have existed in the table.
        """
        changes = diff_snapshots(self.read(keys), rows, self.key).select(
            F.inline(F.array(F.coalesce("new", "old"))),
            F.isnull("new").alias(DELETED),
            F.isnull("old").alias(NEW_KEY),
        )
        if inserts is not None:
            insert_flags = {DELETED: F.lit(False), NEW_KEY: F.lit(True)}
            changes = changes.unionByName(inserts.withColumns(insert_flags))
        self.upsert(changes, label)

    def compact(self) -> None:
        """Rewrite the current snapshot to a single folder so that later reads are plain scans."""
        if len(self._folders.current()) > 1:
            self._write(self.read_with_bookkeeping(), COMPACT, "")

    def is_compacted(self) -> bool:
        """Return whether the table was compacted, so older writes and their labels may be gone."""
        return any(self._folders.newest_first(lambda write: write.kind == COMPACT))

    def unused_folders(self) -> list[str]:
        """List folders that new readers and later jobs no longer need, for a retention job."""
        return [write.folder for write in self._folders.unused()]

    @cached_property
    def _declared(self) -> StructType:
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        metadata_ddl = f", {DELETED} boolean, {NEW_KEY} boolean, {WRITE_NO} int"
        return StructType.fromDDL(self.schema + (metadata_ddl if self.key else ""))

    def _write_once(self, rows: DataFrame, kind: str, label: str) -> None:
        if not self.has(label):
            self._write(rows, kind, label)

    def _write(self, rows: DataFrame, kind: str, label: str) -> None:
        write = self._folders.next(kind, label)
        if self.key:
            defaults = {
                col: F.lit(False)
                for col in (DELETED, NEW_KEY)
                if col not in rows.columns
            }
            rows = rows.withColumns({**defaults, WRITE_NO: F.lit(write.number)})
        if self.schema:
            rows = self._as_declared(rows)
        else:
            self._written_schemas = {write: rows.schema}
        if sort_cols := [name for name in self._sort_order if name in rows.columns]:
            rows = rows.sortWithinPartitions(*sort_cols)
        if self.is_streamed:
            self._save(rows, write.hidden_folder)
            files.rename(self.spark, write.hidden_folder, write.folder)
        else:
            self._save(rows, write.folder)
        logger.info("Wrote %s", write.folder)
        for listener in list(_listeners.values()):
            listener(self.path)

    def _as_declared(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        if unknown_cols := input_cols - set(self._declared.names):
            raise ValueError(f"{self.path} has no columns {sorted(unknown_cols)}.")
        return rows.to(
            StructType([field for field in self._declared if field.name in input_cols])
        )

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.option(SUCCESS_MARKER_OPTION, True).parquet(
            folder, compression="zstd"
        )

    def _scan(self, writes: list[Write]) -> DataFrame:
        if not writes:
            return self.empty()
        schema = (
            self._declared if self.schema else self._written_schemas.get(writes[-1])
        )
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(write.folder for write in writes))

    def _corrections(self, writes: list[Write]) -> DataFrame:
        """Return the keys updated or deleted by any of ``writes`` after the first."""
        updates = self._scan(writes[1:]).filter(f"NOT {NEW_KEY}")
        return updates.selectExpr(*self.key, f"{WRITE_NO} AS _corrected_in")

    def _has_few_corrections(self, writes: list[Write]) -> bool:
        if self._folders.size(writes[1:]) <= _PLAINLY_SMALL_BYTES:
            return True
        count = self._corrections_up_to.get(writes[-1])
        if count is None:
            count = self._corrections(writes).count()
            self._corrections_up_to = {writes[-1]: count}
        return fits_broadcast(count)


def to_reader_view(df: DataFrame) -> DataFrame:
    """Drop tombstones and metadata columns from stored rows."""
    metadata_cols = [name for name in df.columns if name.startswith("_")]
    return (df.filter(f"NOT {DELETED}") if DELETED in metadata_cols else df).drop(
        *metadata_cols
    )
