"""Importance of the nodes of a directed graph (PageRank).

With rank ``r``, damping ``d`` and ``N`` nodes, a node gets ``(1 - d) / N``, an equal part of what
nodes without links pass on, and its part of the rank of every node that links to it. The first two
terms are the same for all nodes, so the ranks are in proportion to the solution of

    s(v) = 1 + d * (sum of s(u) / links(u) over all u that link to v)

which needs no round over the nodes without links. ``s`` is the sum of the steps ``1, B1, BB1, ...``
with ``B`` the operator on the right. Steps are added until the rest of the sum is provably small:
all terms are positive, so if no node's step is more than ``q`` times its last one, the steps to come
add at most ``q / (1 - q)`` times the present one. They also add at most the largest step times
``s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.session import stored

DAMPING = 0.85
# Largest relative error of a rank.
TOLERANCE = 0.005
# Steps between two writes, for graphs with few enough links that no node's links need splitting.
STEPS_IF_SMALL, SMALL = 6, 1_000_000


def _next_state(links: DataFrame, state: DataFrame) -> DataFrame:
    """``src, step, last, total`` after one more step."""
    own, zero = F.col("part").isNull(), F.lit(0.0)
    return links.join(state, "src").select(
        F.col("dst").alias("src"),
        F.when(own, zero).otherwise(F.col("part") * F.col("step")).alias("step"),
        F.when(own, F.col("step")).otherwise(zero).alias("last"),
        F.when(own, F.col("total")).otherwise(zero).alias("total"),
    ).groupBy("src").agg(F.sum("step").alias("step"), F.sum("last").alias("last"),
                         (F.sum("total") + F.sum("step")).alias("total"))


def page_ranks(edges: DataFrame, src: str, dst: str, damping: float = DAMPING,
               tolerance: float = TOLERANCE) -> DataFrame:
    """``node, rank`` for every node named by ``edges``; the ranks sum to 1.

    Equal edges count once and self-links count like others. Edges with a null end are left out.
    Every rank is within ``tolerance`` (relative) of the exact one. A node's incoming parts are
    summed before the shuffle, and each step is written to the shared folder, so that adaptive
    execution can split the links of a node that has very many.
    """
    pairs = stored(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
                   .where("src IS NOT NULL AND dst IS NOT NULL").distinct(), "pairs")
    linking = stored(pairs.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("part")),
                     "linking")
    links = stored(pairs.join(linking, "src"), "links")
    # Only nodes that link to others pass anything on, so only they take part in the steps. A node
    # also hands its total to itself, along a link whose part is null.
    inner = stored(
        links.join(linking.select(F.col("src").alias("dst")), "dst").select("src", "dst", "part")
        .unionByName(linking.select("src", F.col("src").alias("dst"), F.lit(None).cast("double")
                                    .alias("part"))), "inner-links")
    one = F.lit(1.0)
    state = linking.select("src", one.alias("step"), one.alias("last"), one.alias("total"))
    steps = STEPS_IF_SMALL if inner.count() <= SMALL else 1
    # An error of half the tolerance in s and in its sum leaves the ranks within the tolerance.
    error = 1.0
    while error > tolerance / 2:
        for _ in range(steps):
            state = _next_state(inner, state)
        state = stored(state, "ranks")
        largest, growth, share = state.agg(
            F.max("step"), F.max(F.when(F.col("step") > 0, F.col("step") / F.col("last"))),
            F.max(F.col("step") / F.col("total"))).first()
        error = largest or 0.0
        if growth is not None and growth < 1:
            error = min(error, share * growth / (1 - growth))
    nodes = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    scores = stored(
        links.join(state.select("src", "total"), "src")
        .select(F.col("dst").alias("node"), (F.col("part") * F.col("total")).alias("given"))
        .unionByName(nodes.withColumn("given", one))
        .groupBy("node").agg(F.sum("given").alias("score")), "scores")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(total or 1.0)).alias("rank"))
