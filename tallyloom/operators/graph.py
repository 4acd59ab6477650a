"""Connected components of an undirected graph, as alternating large-star and small-star rounds.

The method (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, ACM SoCC 2014) rewires edges
toward the smallest node of each neighbourhood until every component is a star around its
smallest node, which takes O(log^2 n) rounds of grouping and joining. Each round's edges are
written to the shared checkpoint folder, so lineage stays short and a lost executor costs one
round.

A node with a huge degree, such as a call centre, is reduced by partial aggregation before its
neighbourhood minimum is shuffled. The minima are written out before they are joined back to the
edges: adaptive execution splits a skewed join only when both of its sides come straight from a
shuffle, which an aggregate does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import stored


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``u < v``, self-loops dropped (duplicates kept)."""
    return (edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
            .where(F.col("u") != F.col("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = stored(both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m")), "neighbourhoods")
    bigger = both.where(F.col("v") > F.col("u"))
    # Duplicate edges do not change any neighbourhood minimum, and small-star deduplicates its
    # own output, so the large-star output skips a shuffle for distinct.
    return _orient(bigger.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Group every edge under its larger end; the smaller ends are that node's lower neighbours.
    lower = stored(edges.select(F.col("v").alias("x"), F.col("u").alias("y")), "edges")
    mins = stored(lower.groupBy("x").agg(F.min("y").alias("m")), "neighbourhoods")
    rewired = lower.join(mins, "x").select(F.col("y").alias("u"), F.col("m").alias("v"))
    centres = mins.select(F.col("x").alias("u"), F.col("m").alias("v"))
    return _orient(rewired.unionByName(centres)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every component is a star around its smallest node, in one job.

    That holds exactly when no node is both a centre (``u``) and a leaf (``v``) and no leaf has
    two centres, which is also exactly when another round would change nothing. The per-node
    counts are partial aggregates, so a centre with a huge star costs one row per task.
    """
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("centre"),
                         F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("centre"), F.lit(1).alias("leaf")))
    per_node = roles.groupBy("node").agg(F.max("centre").alias("centre"),
                                         F.sum("leaf").alias("leaf"))
    broken = (F.col("leaf") > 1) | ((F.col("centre") == 1) & (F.col("leaf") > 0))
    return per_node.where(broken).isEmpty()


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, component`` for every node named by ``edges``, self-links included.

    ``component`` is the smallest node of the node's connected group in the column's ordering
    (bytes for strings). Edges with a null end are left out.
    """
    pairs = stored(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                   .where(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct(), "pairs")
    current = stored(_orient(pairs).distinct(), "edges")
    while not _is_star_forest(current):
        current = stored(_small_star(_large_star(current)), "edges")
    # At the fixed point every edge joins a component's smallest node u to one member v.
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    leaves = current.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return nodes.join(leaves, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """:func:`component_labels` with ``component_size``, the group's number of distinct nodes."""
    labels = stored(component_labels(edges, src, dst), "labels")
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")),
                   "sizes")
    return labels.join(sizes, "component").select("node", "component", "component_size")
