"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: 16 KB per sketch and a standard error of 0.8%.
_LOG2_REGISTERS = 14

# A single task merges all partial sketches for a group. For low-cardinality groupings, the input is
# coalesced to this many partitions to bound how much that task reads.
MAX_PARTIAL_SKETCHES = 8192


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _LOG2_REGISTERS
    )
