"""Staging area for CSV files awaiting ingestion, read as one row per record.

Each record has a ``file_name`` relative to the stage, a ``record_no`` (1 for the header), a
``record_text`` without the line terminator, and a ``staged_at`` upload timestamp.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from packlane.functions.csv_fields import ends_inside_quotes
from packlane.operators.joins import lookup_join_null_safe
from packlane.sources import files
from packlane.sources.csv_records import list_files

RECORD_SCHEMA = (
    "file_name string, record_no bigint, record_text string, staged_at timestamp_ntz"
)

# Size limits for reassembling a multiline record. The lower one applies if a quote is never closed.
MAX_RECORD_BYTES = 64 * 2**20
MAX_UNCLOSED_BYTES = 2**20


@dataclass(frozen=True)
class Stage(ABC):
    spark: SparkSession
    location: str

    @abstractmethod
    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the staged rows as stored, using a batch or streaming reader."""

    @abstractmethod
    def to_records(self, content_df: DataFrame) -> DataFrame:
        """Convert :meth:`content` rows to records. The input must contain complete files."""

    def content(self, batch_df: DataFrame | None = None) -> DataFrame:
        """Return all staged rows, or the given micro-batch, ready for filtering by file name."""
        return self.scan(self.spark.read) if batch_df is None else batch_df

    def records(self) -> DataFrame:
        return self.to_records(self.content())

    def listing(self) -> DataFrame:
        """List the ``file_name``, ``size_bytes`` and ``last_modified`` of each staged file."""
        return list_files(self.records()).drop("record_count")

    def empty_files(self) -> DataFrame:
        """Return the :meth:`listing` rows for files with no records."""
        return self.listing().limit(0)


class RecordStage(Stage):
    """A stage backed by a Parquet table of uploaded files, with one row per record."""

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(RECORD_SCHEMA).parquet(
            self.location, recursiveFileLookup=True
        )

    def to_records(self, content_df: DataFrame) -> DataFrame:
        return content_df


class FileStage(Stage):
    """A stage backed by a folder of UTF-8 CSV files. Large files are read in parallel by block."""

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(
            self.location, lineSep="\n", recursiveFileLookup=True
        ).select(
            self._file_name("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("staged_at"),
        )

    def content(self, batch_df: DataFrame | None = None) -> DataFrame:
        # The ID only orders lines within a block, where the read order is deterministic.
        return (
            super()
            .content(batch_df)
            .withColumn("line_order", F.monotonically_increasing_id())
        )

    def to_records(self, content_df: DataFrame) -> DataFrame:
        """Assemble lines into CSV records, subject to the record size limits.

        An unclosed quote would otherwise merge the rest of the file into one unbounded record.
        Lines of an oversized record remain separate rows with the same record number. No text is
        lost, and the unclosed quote on the first line causes the file to be rejected.
        """
        lines = _with_record_numbers(content_df)
        keys = ["file_name", "record_no"]
        # Most records are a single line, so only multiline records are shuffled for reassembly.
        single_line = lines.filter("is_whole")
        multiline = lines.filter("NOT is_whole")
        max_bytes = F.when(F.bool_and("is_open"), MAX_UNCLOSED_BYTES).otherwise(
            MAX_RECORD_BYTES
        )
        in_limit = (F.sum(F.octet_length("line") + 1) <= max_bytes).alias("fits")
        multiline = lookup_join_null_safe(
            multiline, multiline.groupBy(*keys).agg(in_limit), keys
        )
        split_key = F.when(~F.col("fits"), F.struct("block", "line_order")).alias(
            "apart"
        )
        sorted_lines = F.sort_array(
            F.collect_list(F.struct("block", "line_order", "line"))
        )
        assembled = multiline.groupBy(*keys, split_key).agg(
            F.array_join(sorted_lines["line"], "\n"), F.max("staged_at")
        )
        records = single_line.select(*keys, "line", "staged_at").union(
            assembled.drop("apart")
        )
        record_text = F.regexp_replace("line", r"\r\z", "").alias("record_text")
        return records.select(*keys, record_text, "staged_at")

    def listing(self) -> DataFrame:
        """List the staged files from their metadata, without reading their contents."""
        return self._described(self._files().drop("content")).union(self.empty_files())

    def empty_files(self) -> DataFrame:
        # Spark includes empty files in the folder listing but returns no rows for them.
        files_df = self._files()
        paths = pa.table({"path": pa.array(files_df.inputFiles(), pa.string())})
        scanned_df = files_df.select(self._file_name("path"))
        listed_df = self.spark.createDataFrame(paths).select(
            "path", self._file_name("path")
        )
        empty = [
            row.path
            for row in listed_df.join(scanned_df, "file_name", "left_anti").collect()
        ]
        times = [files.modified_millis(self.spark, unquote(path)) for path in empty]
        rows = pa.table(
            [pa.array(empty, pa.string()), pa.array(times, pa.int64())], ["path", "ms"]
        )
        return self._described(
            self.spark.createDataFrame(rows).selectExpr(
                "path", "0L AS length", "timestamp_millis(ms) AS modificationTime"
            )
        )

    def _files(self) -> DataFrame:
        files_df = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        return files_df.withColumn("path", F.col("_metadata.file_path"))

    def _described(self, df: DataFrame) -> DataFrame:
        modified_at = (
            F.col("modificationTime").cast("timestamp_ntz").alias("last_modified")
        )
        return df.select(
            self._file_name("path"), F.col("length").alias("size_bytes"), modified_at
        )

    def _file_name(self, uri_col: str) -> Column:
        root = files.absolute_path(self.spark, self.location).rstrip("/")
        uri_path = F.regexp_replace(uri_col, "^[^/]*:(//[^/]*)?", "")
        path = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
        return F.substr(path, F.lit(len(root) + 2)).alias("file_name")


def open_stage(spark: SparkSession, location: str) -> Stage:
    """Return a :class:`RecordStage` for a ``.parquet`` location, otherwise a :class:`FileStage`."""
    stage_cls = RecordStage if location.rstrip("/").endswith(".parquet") else FileStage
    return stage_cls(spark, location)


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no``, ``is_whole`` (single-line record) and ``is_open`` (ends inside quotes).

    A line terminates a record unless it ends inside a quoted field, which depends on all preceding
    lines. Each block is therefore evaluated for both initial states: outside and inside quotes.
    A second pass over one summary row per block then resolves the actual initial state.
    """
    line = F.col("line")
    block_keys = ["file_name", "staged_at", "block"]
    # All downstream steps need every column of this shuffle, so they reuse it and scan only once.
    lines = lines.repartition(*block_keys).withColumns(
        {
            "open_if_outside": ends_inside_quotes(line),
            "open_if_inside": ~line.contains('"')
            | ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    line_window = Window.partitionBy(*block_keys).orderBy("line_order")
    running_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    lines = _carry_quote_state(lines, running_window).withColumns(
        {
            "ends_if_outside": F.count_if(~F.col("open_if_outside")).over(
                running_window
            ),
            "ends_if_inside": F.count_if(~F.col("open_if_inside")).over(running_window),
            "was_open_if_outside": F.lag("open_if_outside", default=False).over(
                line_window
            ),
            "was_open_if_inside": F.lag("open_if_inside", default=True).over(
                line_window
            ),
            "is_last": F.lead("line_order").over(line_window).isNull(),
        }
    )

    def resolve(prefix: str) -> Column:
        return F.expr(f"IF(starts_inside, {prefix}_if_inside, {prefix}_if_outside)")

    file_window = Window.partitionBy("file_name").orderBy("block")
    blocks = (
        _carry_quote_state(lines.filter("is_last"), file_window)
        .withColumn(
            "starts_inside", F.lag("open_if_outside", default=False).over(file_window)
        )
        .withColumn(
            "ends_before_block",
            F.sum(resolve("ends")).over(file_window) - resolve("ends"),
        )
        .select(*block_keys, "starts_inside", "ends_before_block")
    )
    return lines.join(blocks, block_keys).withColumns(
        {
            "record_no": F.col("ends_before_block")
            + resolve("ends")
            + resolve("open").cast("long"),
            "is_whole": ~resolve("was_open") & ~resolve("open"),
            "is_open": resolve("open"),
        }
    )


def _carry_quote_state(parts: DataFrame, window: WindowSpec) -> DataFrame:
    """Accumulate the quote state transitions of ``parts`` (lines or blocks) over ``window``.

    Each part preserves the state, toggles it, or resets it to a fixed value. The cumulative state
    is the last reset value (or the initial state if there is none) with later toggles applied.
    """
    outside = F.col("open_if_outside")
    inside = F.col("open_if_inside")
    flipped = F.count_if(outside & ~inside).over(window).bitwiseAND(1) == 1
    last_reset = F.last(
        F.when(outside == inside, outside != F.col("flipped")), True
    ).over(window)
    return parts.withColumn("flipped", flipped).withColumns(
        {
            "open_if_outside": F.coalesce(last_reset, F.lit(False)) != F.col("flipped"),
            "open_if_inside": F.coalesce(last_reset, F.lit(True)) != F.col("flipped"),
        }
    )
