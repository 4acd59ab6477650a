"""Triangles of an undirected graph.

Each link is directed from the node with fewer contacts to the one with more. A triangle is then
found once, from the corner with the fewest contacts, as two outgoing links whose far ends are
linked. A node of a graph with ``m`` links has at most ``sqrt(2 m)`` outgoing ones, so a number that
everybody calls does not produce all pairs of its callers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import stored


def triangle_counts(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``node, n_contacts, n_triangles, clustering`` for every node linked with another one.

    Direction, repeats, self-links and edges with a null end don't count. ``clustering`` is the
    share of the pairs of a node's contacts that are linked, 0 with fewer than two contacts.
    """
    links = stored(edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
                   .where("a < b").distinct(), "links")
    nodes = stored(links.select(F.explode(F.array("a", "b")).alias("node"))
                   .groupBy("node").agg(F.count(F.lit(1)).alias("n_contacts")), "contacts")
    ends = [nodes.select(F.col("node").alias(end), F.struct("n_contacts", "node").alias(f"at_{end}"))
            for end in ("a", "b")]
    outgoing = stored(links.join(ends[0], "a").join(ends[1], "b").select(
        F.least("at_a", "at_b")["node"].alias("low"),
        F.greatest("at_a", "at_b")["node"].alias("high")), "outgoing")
    corners = outgoing.withColumnRenamed("high", "a").join(
        outgoing.withColumnRenamed("high", "b"), "low").where("a < b")
    counts = (corners.join(links, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("node"))
              .groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles")))
    n, pairs = F.coalesce("n_triangles", F.lit(0)), F.col("n_contacts") * (F.col("n_contacts") - 1)
    return nodes.join(stored(counts, "triangles"), "node", "left").select(
        "node", "n_contacts", n.alias("n_triangles"),
        F.when(pairs > 0, 2 * n / pairs).otherwise(0.0).alias("clustering"))
