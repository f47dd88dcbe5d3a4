"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain. Each step is a per-node minimum and a join, so
the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.operators.joins import lookup_join
from packlane.session import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``links_df`` has two columns of node ids. Roots and isolated nodes get no row in the result.
    """
    endpoint_cols = links_df.columns
    edges_df = links_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges_df = materialize(edges_df.filter("node != root").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbour_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .toDF("root", "lowest")
    )
    joined_df = lookup_join(edges_df, min_neighbour_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup_join(edges_df, min_neighbour_df, "node")
    return joined_df.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (id, points)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("degree"), F.max("points").alias("points")
    )
    return degrees_df.filter("points AND degree > 1").isEmpty()
