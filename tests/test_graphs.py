"""Graph measures on small graphs, against direct solutions."""

from __future__ import annotations

import numpy as np

from tallyloom.operators.page_rank import page_ranks
from tallyloom.plans.calls import call_graph_rank, call_triangles
from tests.conftest import numbered

# Dead ends (d, g), a self-link, a loop that nothing leaves, a repeated link and a separate pair.
LINKS = ["ab", "ac", "bc", "ca", "cd", "ae", "ef", "fe", "bb", "ab", "hg", "xa", "ya", "za"]


def exact_ranks(links, damping=0.85):
    links = sorted(set(links))
    nodes = sorted({n for pair in links for n in pair})
    place, n = {v: i for i, v in enumerate(nodes)}, len(nodes)
    passes = np.zeros((n, n))
    for u, v in links:
        passes[place[v], place[u]] = 1 / sum(a == u for a, _ in links)
    passes[:, passes.sum(axis=0) == 0] = 1 / n
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - damping * passes, np.full(n, (1 - damping) / n))))


def test_ranks_match_a_direct_solution(spark):
    for links in (LINKS, ["aa"]):
        edges = spark.createDataFrame([tuple(pair) for pair in links] + [(None, "a")], "u string, v string")
        found = {r.node: r["rank"] for r in page_ranks(edges, "u", "v").collect()}
        exact = exact_ranks(links)
        assert found.keys() == exact.keys()
        assert all(abs(found[v] / exact[v] - 1) < 0.005 for v in exact)


def test_graph_jobs_without_links(spark):
    lines = numbered(spark, ["", "only", ",b,2016-01-01"])
    assert call_graph_rank(lines).count() == 0 and call_triangles(lines).count() == 0


def test_triangles_ignore_direction_and_repeats(spark):
    lines = numbered(spark, ["a,b", "b,a,x", "b,c", "a,c", "c,d", "d,d", "hub,a", "hub,b", "hub,c"])
    rows = {r.number: tuple(r)[1:] for r in call_triangles(lines).collect()}
    assert rows == {"a": (3, 3, 1.0), "b": (3, 3, 1.0), "c": (4, 3, 0.5), "d": (1, 0, 0.0),
                    "hub": (3, 3, 1.0)}
