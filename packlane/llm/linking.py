"""Build connected components from candidate buckets, verifying links by exact Jaccard similarity.

A cluster of n near-duplicates has O(n^2) links, but n - 1 are enough to connect it, so candidate
pairs are never materialized. Candidates are compared in tiles of bounded size, and a pair is
skipped once its members are known to be connected.

1. Buckets with the same minimum id are merged into a candidate group (``circle``), since
   near-duplicates share dozens of buckets.
2. Each member is assigned to the group with which it shares the most buckets. A large group is
   split into overlapping partitions (``lane``), which takes linear work and connects most of a
   cluster of any size.
3. In groups that still contain several components, each member is compared with all members it
   could still be merged with, so no candidate link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Set
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.llm import ragged
from packlane.llm.corpus import stored
from packlane.llm.tasks import Columns, map_groups
from packlane.llm.union_find import find_roots
from packlane.operators.joins import lookup_join

# Bit flags for a member's roles in a bucket. An indexed (LISTED) member is a candidate for members
# that probe the same bucket and have a larger set, with ties broken by the larger id.
LISTED, PROBES = 1, 2

MEMBER_SCHEMA = "id long, text string, size long, sketch binary, buckets array<long>, roles array<byte>"

# Target number of set elements per partition. Each member counts as at least _MIN_ELEMENTS.
LANE_ELEMENTS = 2**21
_MIN_ELEMENTS = 2**11

# Minimum sketch length. All sketches are XOR-folded to this length for prefiltering.
_SKETCH_BITS = 1024


@dataclass(frozen=True)
class Jaccard:
    """Links two texts if the Jaccard similarity of their ``elements`` sets meets the threshold."""

    threshold: Fraction
    elements: Callable[[str], Set]

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def reached_by(self, first: Set, second: Set) -> float:
        """Return the Jaccard similarity of two sets, or 0 if it is below the threshold."""
        overlap = len(first & second)
        total_size = len(first) + len(second)
        is_linked = total_size - 2 * overlap <= self.most_differing(
            len(first), len(second)
        )
        return overlap / (total_size - overlap) if is_linked else 0.0

    def most_differing(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the maximum symmetric difference size for linked sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a parity bitmap for each set of hashes, in which every element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. A bitmap's length is a power of two greater than its set's size, and XOR-folding it
    gives the bitmap for any smaller power of two.
    """
    sizes = np.diff(offsets)
    lengths = np.maximum(np.int64(1) << np.frexp(sizes)[1], _SKETCH_BITS)
    starts = ragged.lengths_to_offsets(lengths)
    bits = (hashes.view(np.int64) & np.repeat(lengths - 1, sizes)) + np.repeat(
        starts[:-1], sizes
    )
    flip_counts = np.zeros(starts[-1], np.uint8)
    np.add.at(flip_counts, bits, np.uint8(1))
    return ragged.to_binary(np.packbits(flip_counts & 1), starts // 8)


def find_linked_components(members: DataFrame, measure: Jaccard) -> DataFrame:
    """Map each linked member's ``id`` to its ``component``, the smallest id it is connected to.

    ``members`` must be a materialized DataFrame with ``MEMBER_SCHEMA``. The root (smallest id) of
    each component is omitted from the result.
    """

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        return stored(
            _verify_links(tiles, members, measure, uniting=True).drop("similarity")
        )

    groups = stored(_build_candidate_groups(members))
    roots = find_roots(verify_tiles(_build_initial_tiles(groups)))
    labelled = lookup_join(groups, roots.toDF("id", "component"), "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    new_links = verify_tiles(_build_unresolved_tiles(labelled))
    if not new_links.isEmpty():
        roots = find_roots(roots.unionByName(new_links))
    return roots.toDF("id", "component")


def find_all_links(members: DataFrame, measure: Jaccard) -> DataFrame:
    """Return every link between ``members`` as ids ``first`` and ``second`` plus ``similarity``."""
    tiles = _build_unresolved_tiles(
        stored(_build_candidate_groups(members)).withColumn("component", F.col("id"))
    )
    links = _verify_links(tiles, members, measure, uniting=False)
    endpoints = ("least(node, root) AS first", "greatest(node, root) AS second")
    return links.selectExpr(*endpoints, "similarity").distinct()


def _build_candidate_groups(members: DataFrame) -> DataFrame:
    """Return each member's ``role`` and ``shared`` bucket count per group (``circle``)."""
    postings = members.select(
        "id",
        F.greatest("size", F.lit(_MIN_ELEMENTS)).alias("weight"),
        F.inline(F.arrays_zip("buckets", "roles")).alias("bucket", "role"),
    )
    buckets = postings.groupBy("bucket").agg(
        F.min("id").alias("circle"),
        F.max("id").alias("last"),
        F.bit_or("role").alias("roles"),
    )
    candidate_buckets = buckets.filter(f"circle != last AND roles = {LISTED | PROBES}")
    return (
        lookup_join(postings, candidate_buckets.select("bucket", "circle"), "bucket")
        .groupBy("circle", "id", "weight")
        .agg(F.bit_or("role").alias("role"), F.count("*").alias("shared"))
    )


def _count_partitions(weight: Column) -> Column:
    return F.ceil(weight / LANE_ELEMENTS)


def _build_initial_tiles(groups: DataFrame) -> DataFrame:
    """Hash each member into up to two partitions of its best group; small groups have only one."""
    best_group = F.min_by("circle", F.struct(-F.col("shared"), "circle")).alias(
        "circle"
    )
    assigned = groups.groupBy("id", "weight").agg(best_group)
    n_partitions = assigned.groupBy("circle").agg(
        _count_partitions(F.sum("weight")).alias("lanes")
    )
    partition_ids = (
        F.pmod(F.xxhash64("id", F.lit(salt)), "lanes") for salt in range(2)
    )
    return (
        lookup_join(assigned, n_partitions, "circle")
        .withColumn("lane", F.explode(F.array_distinct(F.array(*partition_ids))))
        .selectExpr(
            "xxhash64(circle, lane) AS tile",
            "id",
            "id AS component",
            f"tinyint({LISTED | PROBES}) AS role",
            "0 AS side",
        )
    )


def _build_unresolved_tiles(labelled: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a group that could still merge two components.

    A small group is a single partition. A large one has three kinds of partition, in this order:
    ``passive`` for members that are only indexed, ``active`` for those that probe, and ``settled``
    for its largest component, if that exceeds one partition. Passive-passive and settled-settled
    pairs are skipped. ``side`` is -1 or 1 in a tile of two partitions, and 0 in a self-join.
    """
    is_probe = f"role & {PROBES} > 0"
    component_weights = labelled.groupBy("circle", "component").agg(
        F.sum("weight").alias("weight"),
        F.expr(f"sum(IF({is_probe}, weight, 0)) AS probing"),
    )
    is_large = F.col("weight") > LANE_ELEMENTS
    largest = F.max(F.when(is_large, F.struct("weight", "probing", "component")))
    total_weight = F.sum("weight")
    settled_weight = F.zeroifnull(largest["weight"])
    probe_weight = F.sum("probing") - F.zeroifnull(largest["probing"])
    active_weight = F.when(total_weight > LANE_ELEMENTS, probe_weight).otherwise(
        total_weight
    )
    group_stats = component_weights.groupBy("circle").agg(
        F.count("*").alias("components"),
        largest["component"].alias("largest"),
        _count_partitions(total_weight - active_weight - settled_weight).alias(
            "passive"
        ),
        _count_partitions(active_weight).alias("active"),
        _count_partitions(settled_weight).alias("settled"),
    )
    partition_expr = f"""CASE WHEN component = largest THEN passive + active + pmod(xxhash64(id), settled)
        WHEN {is_probe} OR passive = 0 THEN passive + pmod(xxhash64(id), active)
        ELSE pmod(xxhash64(id), passive) END"""
    first_paired = "IF(lane < passive, passive, 0)"
    last_paired = "passive + active - 1 + IF(lane < passive + active, settled, 0)"
    return (
        lookup_join(labelled, group_stats.filter("components > 1"), "circle")
        .withColumn("lane", F.expr(partition_expr))
        .withColumn("met", F.expr(f"explode(sequence({first_paired}, {last_paired}))"))
        .selectExpr(
            "xxhash64(circle, least(lane, met), greatest(lane, met)) AS tile",
            "id",
            "component",
            "role",
            "int(sign(lane - met)) AS side",
        )
    )


def _verify_links(
    tiles: DataFrame, members: DataFrame, measure: Jaccard, uniting: bool
) -> DataFrame:
    """Return the links between components in each tile, or just a spanning forest if ``uniting``."""

    def link_tiles(block: pa.RecordBatch) -> Columns:
        tile_batch = _TileBatch(block, measure, uniting)
        offsets = ragged.run_offsets(block["tile"].to_numpy()).tolist()
        links = [
            link for bounds in pairwise(offsets) for link in tile_batch.links(*bounds)
        ]
        return dict(
            zip(("node", "root", "similarity"), zip(*links) if links else [[]] * 3)
        )

    tile_members = lookup_join(
        tiles, members.select("id", "text", "size", "sketch"), "id"
    )
    return map_groups(
        tile_members, "tile", link_tiles, "node long, root long, similarity double"
    )


class _TileBatch:
    """A batch of complete tiles, each with its members sorted by ascending size and id."""

    def __init__(self, block: pa.RecordBatch, measure: Jaccard, uniting: bool):
        block = block.sort_by([(name, "ascending") for name in ("tile", "size", "id")])
        texts = block["text"]
        self._measure, self._uniting = measure, uniting
        self._elements = lru_cache(maxsize=8)(
            lambda row: measure.elements(texts[row].as_py())
        )
        self._size, self._role, self._side = (
            block[n].to_numpy() for n in ("size", "role", "side")
        )
        self._listed = self._role & LISTED > 0
        self._component = block["component"].to_numpy().copy()
        self._words, self._bounds = ragged.from_binary(block["sketch"], np.uint64)
        width = _SKETCH_BITS // 64
        chunks = self._words.reshape(-1, width)
        self._short_sketch = np.bitwise_xor.reduceat(chunks, self._bounds[:-1] // width)

    def links(self, start: int, end: int) -> Iterator[tuple[int, int, float]]:
        """Yield both component ids and the similarity for each link in one tile."""
        component = self._component
        for row in range(start + 1, end):
            if not self._role[row] & PROBES:
                continue
            candidates = self._candidates(start, row)
            while len(candidates):
                candidate = int(candidates[0])
                candidates = candidates[1:]
                if not (similarity := self._similarity(row, candidate)):
                    continue
                yield component[row], component[candidate], similarity
                if self._uniting:
                    tile_components = component[start:end]
                    tile_components[tile_components == component[row]] = component[
                        candidate
                    ]
                    candidates = candidates[component[candidates] != component[row]]

    def _similarity(self, row: int, smaller: int) -> float:
        """Return the similarity if linked, else 0. Checks full sketches before the exact sets."""
        sketch, other = (
            self._words[self._bounds[n] : self._bounds[n + 1]] for n in (row, smaller)
        )
        distance = np.bitwise_count(
            np.bitwise_xor.reduce(sketch.reshape(-1, len(other))) ^ other
        ).sum()
        if distance > self._measure.most_differing(
            self._size[row], self._size[smaller]
        ):
            return 0.0
        return self._measure.reached_by(self._elements(row), self._elements(smaller))

    def _candidates(self, start: int, row: int) -> np.ndarray:
        """Return earlier rows that pass the size and sketch filters, likeliest matches first."""
        earlier, size = slice(start, row), self._size[row]
        max_distance = self._measure.most_differing(size, self._size[earlier])
        eligible = np.flatnonzero(
            (self._component[earlier] != self._component[row])
            & self._listed[earlier]
            & (self._side[earlier] == -self._side[row])
            & (size - self._size[earlier] <= max_distance)
        )
        bit_diffs = np.bitwise_count(
            self._short_sketch[earlier][eligible] ^ self._short_sketch[row]
        )
        excess = bit_diffs.sum(axis=1, dtype=np.int64) - max_distance[eligible]
        within_bound = excess <= 0
        return start + eligible[within_bound][np.argsort(excess[within_bound])]
