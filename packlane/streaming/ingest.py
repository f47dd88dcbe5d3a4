"""Streaming ingestion of staged CSV files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from packlane.plans.bronze import create_raw_tables, load_files
from packlane.sources.stage import Stage
from packlane.sources.warehouse import Warehouse
from packlane.streaming.runner import start_stream, stream_reader


def start_ingest(
    warehouse: Warehouse,
    stage: Stage,
    minutes: int | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest each staged file exactly once, rejecting invalid files without stopping the stream.

    ``minutes`` sets the trigger interval. By default, the stream processes all available files
    and stops. Files must appear atomically. In a record stage, all of a file's records must
    therefore appear between two micro-batches, or in a single Parquet file.
    """

    def load_batch(batch_df: DataFrame, label: str) -> None:
        load_files(warehouse, stage, label, batch_df)

    create_raw_tables(warehouse)
    stream_df = stage.scan(stream_reader(warehouse, max_files))
    return start_stream(warehouse, "stage", stream_df, load_batch, minutes)
