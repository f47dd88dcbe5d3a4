"""Structured Streaming runner for jobs that consume the raw tables.

Corrections can arrive arbitrarily late, so no watermark is safe and the state is as large as the
table. The stored tables therefore act as the state store. Each micro-batch is merged into the
clean tables, and then each job updates its own tables.

Jobs are idempotent and do not depend on which process merged a row. Streams can therefore
alternate with other streams or batch runs, and can be stopped at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from packlane.model import ENTITIES, LOAD_DATE, Entity
from packlane.operators.arrivals import RawBatch, build_batch
from packlane.plans.silver import is_refreshed, merge_raw
from packlane.session import cached, run_concurrently
from packlane.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """The context passed to a job after a micro-batch is merged into the clean tables.

    ``arrivals`` holds the raw rows of each entity with new data. ``label`` stays the same when
    Spark replays the batch after a restart. ``is_tick`` marks the batch as a timer tick.
    """

    warehouse: Warehouse
    label: str
    arrivals: Mapping[Entity, RawBatch]
    is_tick: bool = False


@dataclass(frozen=True)
class Job:
    """A job that processes changes to the entities in ``reads`` at an interval of ``minutes``.

    If ``apply`` is None, only those entities' clean tables are updated. If ``on_timer`` is set,
    every trigger produces a micro-batch, even without new rows.
    """

    name: str
    reads: tuple[Entity, ...]
    apply: Callable[[Batch], None] | None = None
    minutes: int = 1
    on_timer: bool = False


def start_jobs(
    warehouse: Warehouse,
    *jobs: Job,
    keep_running: bool = False,
    as_tick: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a single streaming query that reads the raw tables and runs all ``jobs``.

    By default, it processes the available data and stops; ``as_tick`` treats that as a timer tick.
    With ``keep_running``, it triggers at the shortest job interval. The checkpoint is keyed by the
    job names, so restarting with the same jobs resumes from that checkpoint.

    Tables do not support concurrent writers, so jobs that share an entity and run at the same time
    must use the same stream.
    """
    entities = [
        entity for entity in ENTITIES if any(entity in job.reads for job in jobs)
    ]
    streams = [
        warehouse[entity.raw_table]
        .read_stream(stream_reader(warehouse, max_files))
        .select(F.struct(*entity.columns, LOAD_DATE).alias(entity.name))
        for entity in entities
    ]
    if any(job.on_timer for job in jobs):
        ticks = warehouse.spark.readStream.format("rate-micro-batch")
        streams.append(
            ticks.load(rowsPerBatch=1, numPartitions=1).selectExpr("value AS tick")
        )
    return start_stream(
        warehouse,
        name="+".join(sorted(job.name for job in jobs)),
        rows=reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams),
        apply=partial(_apply_batch, warehouse, entities, jobs, keep_running or as_tick),
        minutes=min(job.minutes for job in jobs) if keep_running else None,
    )


def stream_reader(warehouse: Warehouse, max_files: int | None) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file.
    reader = warehouse.spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def start_stream(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    apply: Callable[[DataFrame, str], object],
    minutes: int | None,
) -> StreamingQuery:
    """Call ``apply`` with each micro-batch and its label, checkpointing under ``name``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so labels are never reused across checkpoints.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply(batch_df, f"stream-{query_id}.batch-{batch_id}")

    run_once = minutes is None
    trigger = (
        {"availableNow": True} if run_once else {"processingTime": f"{minutes} minutes"}
    )
    return (
        rows.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def _apply_batch(
    warehouse: Warehouse,
    entities: Sequence[Entity],
    jobs: Sequence[Job],
    is_tick: bool,
    rows: DataFrame,
    label: str,
) -> None:
    entity_dfs = {
        e: rows.filter(F.isnotnull(e.name)).select(f"{e.name}.*") for e in entities
    }

    def merge(entity: Entity) -> RawBatch:
        raw_batch = build_batch(entity_dfs[entity], entity)
        if raw_batch.count and not is_refreshed(warehouse, entity):
            merge_raw(warehouse, raw_batch, label)
        return raw_batch

    # Spark can't push filters down into a micro-batch, so each pass would scan all entities' files.
    # Cache each entity as flat columns, which unlike structs allow compression and column pruning.
    with ExitStack() as stack:
        if len(entities) > 1:
            for entity_df in entity_dfs.values():
                stack.enter_context(cached(entity_df))
        merged = run_concurrently(
            warehouse.spark, [partial(merge, entity) for entity in entities]
        )
        batch = Batch(
            warehouse, label, {raw.entity: raw for raw in merged if raw.count}, is_tick
        )
        run_concurrently(
            warehouse.spark, [partial(job.apply, batch) for job in jobs if job.apply]
        )
