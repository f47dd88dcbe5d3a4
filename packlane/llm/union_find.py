"""Distributed union-find.

Each task runs union-find on its own links and replaces them with a parent pointer from each node to
the smallest node in its local component. While pointers from different tasks still form chains or
conflict, they go through one round of pointer jumping, are repartitioned by node and are merged
again. Pointers are never grouped by root, so a huge component is not shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.llm.corpus import stored
from packlane.llm.tasks import Columns, map_tasks
from packlane.operators.joins import lookup_join

LINKS_PER_TASK = 1_000_000


def find_roots(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is a materialized edge list of ``node`` and ``root`` ids, in either order. Roots get
    no row of their own. Each task holds about ``links_per_task`` links at a time.
    """
    n_partitions = links.count() // links_per_task + 1

    def union_within_partitions(pointers: DataFrame) -> DataFrame:
        union_func = partial(_union_links, most_links=2 * links_per_task)
        return stored(map_tasks(pointers, union_func, "node long, root long"))

    pointers = union_within_partitions(links.coalesce(n_partitions))
    while not _is_flat(pointers):
        parents = pointers.groupBy("node").agg(F.min("root")).toDF("root", "above")
        compressed = lookup_join(pointers, parents, "root", "left")
        compressed = compressed.selectExpr("node", "coalesce(above, root) AS root")
        pointers = union_within_partitions(
            compressed.repartition(n_partitions, "node").sortWithinPartitions("node")
        )
    return pointers


def _is_flat(pointers: DataFrame) -> bool:
    """Check that no node has multiple parent pointers or is both a child and a parent."""
    endpoints = pointers.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, leaves, arrives)"
    )
    degrees = endpoints.groupBy("id").agg(
        (F.sum("leaves") + F.max("arrives")).alias("degree")
    )
    return degrees.filter("degree > 1").isEmpty()


def _union_links(
    blocks: Iterator[pa.RecordBatch], most_links: int
) -> Iterator[Columns]:
    buffer: list[pa.RecordBatch] = []
    for block in blocks:
        buffer.append(block)
        if sum(map(len, buffer)) >= most_links:
            yield _find_local_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_roots(pa.concat_batches(buffer))


def _find_local_roots(links: pa.RecordBatch) -> Columns:
    """Attach each link's larger root to the smaller one and compress paths until convergence."""
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return {"node": nodes[is_child], "root": nodes[parent[is_child]]}
