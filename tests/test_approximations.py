"""Sketch-based jobs checked against exact answers computed with DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import pytest

from tallyloom import catalog
from tallyloom.plans.sql import reference_sql
from tests.compare import duckdb_result

SQL = reference_sql()


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _exact(sql, root):
    return duckdb_result(sql, root, catalog.LINE_TABLES)


def test_distinct_words_within_five_percent(spark, root):
    exact = len(_exact(SQL["word_count"], root))
    estimate = catalog.approx_distinct_words(spark, root).first()["distinct_words"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_top_words_bounds(spark, root):
    counts = _exact(SQL["word_count"], root)
    exact = dict(zip(counts["word"], counts["n"]))
    total = sum(exact.values())
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    rows = catalog.approx_top_words(spark, root).collect()
    assert len(rows) == min(20, len(exact))
    assert len({r["word"] for r in rows}) == len(rows)
    for r in rows:
        assert abs(r["n_estimate"] - exact[r["word"]]) <= 0.001 * total
        assert exact[r["word"]] >= c20 - 0.002 * total


def _rank_ok(sorted_values, value, target, n):
    tolerance = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and ranks[0] - tolerance <= target <= ranks[-1] + tolerance


def test_speed_p95_rank_error(spark, root):
    readings = _exact(SQL["ingest_speed_readings"], root)
    readings = readings[readings["speed"].map(lambda v: v is not None and not math.isnan(v))]
    by_vehicle = readings.groupby("vehicle_id")["speed"].apply(lambda s: sorted(map(float, s)))
    got = catalog.approx_speed_p95(spark, root).collect()
    assert len(got) == len(by_vehicle)
    for r in got:
        values = by_vehicle[r["vehicle_id"]]
        assert r["n_readings"] == len(values)
        assert _rank_ok(values, r["p95_speed"], math.ceil(0.95 * len(values)), len(values))


def test_call_graph_components_on_the_call_table(spark, root):
    from tests.test_operators import _components_by_union_find

    links = duckdb_result(
        "SELECT f[1] AS a, f[2] AS b FROM (SELECT CASE WHEN regexp_full_match(line, ',+') "
        "THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f "
        "FROM call_lines) WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''",
        root, ["call_lines"])
    expected = _components_by_union_find(list(zip(links["a"], links["b"])))
    got = {r["number"]: (r["component"], r["component_size"])
           for r in catalog.call_graph_components(spark, root).collect()}
    assert got == expected
