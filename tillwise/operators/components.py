"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path, and the edge count never grows. A node's neighbours
are aggregated to their minimum and never collected, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize, replace_scratch_table


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum neighbour, if it has a smaller one."""
    grandparents = _min_neighbours(edges).withColumnRenamed("node", "parent")
    return (
        lookup_join(edges, grandparents, "parent", ["node"], "left")
        .select("node", F.coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = F.col("parent") == F.col("lowest")
    return (
        lookup_join(edges, _min_neighbours(edges), "node", ["parent"])
        .select(
            F.when(is_min_neighbour, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.col("lowest").alias("parent"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select("node", F.lit(True).alias("is_child")).union(
        edges.select("parent", F.lit(False))
    )
    is_non_leaf_child = (F.bool_or("is_child") & (F.count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(is_non_leaf_child).where("tangled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as a two-column edge list.

    Returns ``node`` and ``root``, the minimum node in its component. Roots and isolated nodes
    are omitted. Nodes may be of any orderable Spark type.
    """
    src, dst = (F.col(column) for column in input_edges.columns)
    edges = materialize(
        input_edges.where(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = replace_scratch_table(edges, _small_star(edges), "edges")
        edges = replace_scratch_table(edges, _large_star(edges), "edges")
    return edges.withColumnRenamed("parent", "root")


def label_components(
    df: DataFrame, edges: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add the ``root`` of each row's ``node`` and the row count per root as ``component_size``."""
    labelled = lookup_join(df, connected_components(edges), "node", row_key, "left")
    labelled = materialize(
        labelled.withColumn("root", F.coalesce("root", "node")), "components"
    )
    sizes = labelled.groupBy("root").agg(F.count("*").alias("component_size"))
    return lookup_join(labelled, sizes, "root", row_key)
