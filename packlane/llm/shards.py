"""Shuffle large numbers of small numeric records as packed arrays.

As individual Spark rows, hashed keys would be several times larger than their source text. Instead,
each task sends each shard a single row of packed arrays, at a few bytes per record. This is only
efficient when a row holds many records, so a task writes to at most ``FAN_OUT`` destinations. With
more shards than that, an intermediate relay stage repacks the records for their final shards.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from packlane.llm import ragged
from packlane.llm.tasks import Columns, map_groups, make_table_builder

FAN_OUT = 4096

_SHARDS_PER_PARTITION = 2


def packed_schema(*columns: str) -> str:
    """Return the DDL schema that :meth:`Shards.pack` produces for these columns."""
    return ", ".join(
        ["shard int", *(f"{name} binary" for name in ("onward", *columns))]
    )


@dataclass(frozen=True)
class Shards:
    """A layout of ``count`` shards, with ``per_relay`` shards per relay (1 disables relays)."""

    count: int
    per_relay: int

    @classmethod
    def of(cls, spark: SparkSession, at_least: int = 1) -> Shards:
        """Scale the shard count with shuffle partitions, since a task loads one shard at a time."""
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(_SHARDS_PER_PARTITION * n_partitions, at_least)
        return cls(n_shards, -(-n_shards // FAN_OUT))

    def by_hash(self, hashes: np.ndarray) -> np.ndarray:
        """Map each 64-bit hash to a shard using its high 32 bits."""
        return ((hashes >> np.uint64(32)) * np.uint64(self.count)) >> np.uint64(32)

    def pack(self, shard: np.ndarray, **columns: np.ndarray) -> Columns:
        """Pack the records in ``columns`` into one row per destination ``shard`` or relay."""
        if self.per_relay == 1:
            return _pack(shard, columns)
        relay, local_shard = np.divmod(shard.astype(np.uint32), self.per_relay)
        return _pack(relay, {**columns, "onward": local_shard})

    def gather(self, packed: DataFrame) -> GroupedData:
        """Group the ``packed`` rows by destination shard, routing through relays if needed."""
        if self.per_relay > 1:
            # Salt the relay key so that each relay receives about one shard's worth of data.
            salt = F.spark_partition_id() % self.per_relay
            salted = packed.withColumn("relay", F.col("shard") * self.per_relay + salt)
            packed = map_groups(salted, "relay", self._pass_on, packed.schema.toDDL())
        return packed.groupBy("shard")

    def apply(
        self, packed: DataFrame, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the packed rows of each shard."""
        build_table = make_table_builder(packed.sparkSession, schema)
        return self.gather(packed).applyInArrow(
            lambda rows: build_table(func(rows)), schema
        )

    def _pass_on(self, rows: pa.RecordBatch) -> Columns:
        local_shard, offsets = ragged.from_binary(rows["onward"], np.uint32)
        shard = (
            np.repeat(rows["shard"].to_numpy(), np.diff(offsets)) * self.per_relay
            + local_shard
        )
        names = rows.drop_columns(["shard", "onward", "relay"]).column_names
        buffers = (ragged.from_binary(rows[name])[0] for name in names)
        columns = (buffer.view(f"u{len(buffer) // len(shard)}") for buffer in buffers)
        return _pack(shard, dict(zip(names, columns)))


def unpack(rows: pa.Table, **dtypes: type) -> list[np.ndarray]:
    """Unpack the named columns of a shard into numpy arrays of the given dtypes."""
    return [ragged.from_binary(rows[name], dtype)[0] for name, dtype in dtypes.items()]


def _pack(shard: np.ndarray, columns: dict[str, np.ndarray]) -> Columns:
    # Downcast so that numpy can use radix sort, which only applies to narrow integer types.
    shard = shard.astype(np.min_scalar_type(shard.max(initial=0)))
    order = np.argsort(shard, kind="stable")
    offsets = ragged.run_offsets(shard[order])
    packed = {
        name: ragged.to_binary(values[order], offsets)
        for name, values in columns.items()
    }
    return {
        "shard": shard[order[offsets[:-1]]],
        "onward": pa.nulls(len(offsets) - 1),
        **packed,
    }
