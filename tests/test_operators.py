"""Keyed aggregates, lookups, validation and connected components on small built inputs.

Every record here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.aggregates import (
    int_mean_by_key,
    latest_by_key,
    max_by_key,
    min_by_key,
    percent_over_by_key,
    sorted_values_by_key,
)
from tallyloom.operators.graph import connected_components
from tallyloom.operators.lookups import (
    LookupSpec,
    LookupTableError,
    check_lookup,
    current_lookup,
    lookup_left,
    lookup_strict,
)
from tallyloom.operators.validate import first_failure, rejected_rows, valid_rows
from tests.conftest import lines_df


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([("a", -3), ("a", -4), ("b", 7), ("b", 8), ("c", 2**62),
                                ("c", 2**62)], "k string, v long")
    assert _rows(int_mean_by_key(df, "k", "v", "m"), "k", "m") == [
        ("a", -3), ("b", 7), ("c", 2**62)]


def test_floor_and_ceiling_give_legacy_starting_values(spark):
    df = spark.createDataFrame([("neg", -3), ("neg", -4), ("big", 3_000_000_000)],
                               "k string, v long")
    assert _rows(max_by_key(df, "k", "v", "m", floor=0), "k", "m") == [
        ("big", 3_000_000_000), ("neg", 0)]
    assert _rows(min_by_key(df, "k", "v", "m", ceiling=999_999_999), "k", "m") == [
        ("big", 999_999_999), ("neg", -4)]


def test_percent_over_counts_nan_as_reading_not_offence(spark):
    df = spark.createDataFrame([("v", 60.0), ("v", 65.0), ("v", 65.5), ("w", float("nan")),
                                ("w", 80.0)], "k string, s float")
    got = dict(_rows(percent_over_by_key(df, "k", "s", 65), "k", "pct_over"))
    assert got["v"] == pytest.approx(100 / 3) and got["w"] == 50.0


def test_latest_by_key_orders_by_file_bytes_then_line(spark):
    df = spark.createDataFrame([("k", "old", "b/2016-01-02", 9), ("k", "new", "b/2016-01-10", 1),
                                ("k", "newest", "b/2016-01-10", 2), ("j", "x", "a", 1)],
                               "key string, v string, file string, line_no long")
    assert _rows(latest_by_key(df, "key", ["v"]), "key", "v") == [("j", "x"), ("k", "newest")]


def test_sorted_values_keep_duplicates(spark):
    df = spark.createDataFrame([("i", 3), ("i", -1), ("i", 3), ("j", 5), ("i", None)],
                               "k string, v long")
    got = dict(_rows(sorted_values_by_key(df, "k", "v", "vs"), "k", "vs"))
    assert got == {"i": [-1, 3, 3], "j": [5]}


def test_validation_reports_first_failure_and_partitions_rows(spark):
    df = spark.createDataFrame([("f", 1, "ok", 1), ("f", 2, "x", None), ("f", 3, "", 2)],
                               "file string, line_no long, line string, n int")
    parsed = df.withColumn("reason", first_failure([
        ("short", F.length("line") > 0), ("bad_n", F.col("n").isNotNull())]))
    assert _rows(rejected_rows(parsed), "line_no", "reason") == [(2, "bad_n"), (3, "short")]
    assert valid_rows(parsed).count() + rejected_rows(parsed).count() == df.count()


SPEC = LookupSpec("test_lookup", "value", value_pos=1, min_fields=2)


def test_lookup_rows_never_multiply_and_misses_are_null(spark):
    main = lines_df(spark, [("m", 1, "1,a"), ("m", 2, "1,a"), ("m", 3, "2,b"),
                            ("m", 4, "01,c")]).select(
        "line_no", F.split("line", ",")[0].alias("k"))
    side = lines_df(spark, [("s1", 1, "1,x"), ("s2", 1, "1,y"), ("s1", 2, "2,z"),
                            ("s1", 2, "2,z")])
    out = lookup_left(main, current_lookup(side, SPEC), "k", ["value"], approx_keys=2)
    assert _rows(out, "line_no", "value") == [(1, "y"), (2, "y"), (3, "z"), (4, None)]


def test_strict_lookup_fails_naming_the_key(spark):
    main = spark.createDataFrame([("1",), ("13",)], "k string")
    side = lines_df(spark, [("s", 1, "1,x")])
    with pytest.raises(Exception, match='13'):
        lookup_strict(main, current_lookup(side, SPEC), "k", ["value"]).collect()


@pytest.mark.parametrize("rows,match", [([], "empty"), ([("s", 1, "1,x"), ("s", 2, "")],
                                                        "fewer than 2 fields")])
def test_check_lookup_rejects_unusable_tables(spark, rows, match):
    with pytest.raises(LookupTableError, match=match):
        check_lookup(lines_df(spark, rows), SPEC)


def _components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = [f"{n:04d}" for n in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    # A long chain and a hub with many spokes, the shapes that need many rounds or skew.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"s{i:03d}") for i in range(80)] + [("s000", "s000"), ("lone", "lone")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: (r["component"], r["component_size"])
           for r in connected_components(df, "a", "b").collect()}
    assert got == _components_by_union_find(edges)


def test_filters_and_threshold(spark):
    from tallyloom.operators.filters import filter_equals, having_at_least, sort_by_key

    df = spark.createDataFrame([("1", 60), ("01", 70), (" 1", 59), ("1", 59)], "f string, m long")
    assert _rows(filter_equals(df, "f", "1"), "f", "m") == [("1", 59), ("1", 60)]
    assert _rows(having_at_least(df, "m", 60), "m") == [(60,), (70,)]
    keys = spark.createDataFrame([("a",), ("B",), ("10",), ("9",)], "k string")
    assert [r[0] for r in sort_by_key(keys, "k").collect()] == ["10", "9", "B", "a"]


def test_lookup_multi_probes_each_lookup(spark):
    from tallyloom.operators.lookups import lookup_multi

    main = spark.createDataFrame([("1",), ("2",), ("3",)], "k string")
    a = spark.createDataFrame([("1", "x"), ("2", "y")], "key string, a string")
    b = spark.createDataFrame([("2", "p"), ("3", "q")], "key string, b string")
    out = lookup_multi(main, [(a, ["a"], 2), (b, ["b"], 2)], "k")
    assert _rows(out, "k", "a", "b") == [("1", "x", None), ("2", "y", "p"), ("3", None, "q")]


def test_lookup_beyond_the_broadcast_limit_uses_a_shuffle_join_with_the_same_rows(spark):
    # A hot key holds a third of the main rows, as a flagship store might.
    main = spark.createDataFrame([("11" if i % 3 == 0 else str(12 + i % 7), i) for i in range(300)],
                                 "k string, i long")
    side = lines_df(spark, [("m", n, f"{11 + n},Store{n},S{n % 4}") for n in range(8)])
    spec = LookupSpec("stores", "state", value_pos=2, min_fields=3)
    broadcast = lookup_left(main, current_lookup(side, spec), "k", ["state"], approx_keys=8)
    shuffled = lookup_left(main, current_lookup(side, spec), "k", ["state"], approx_keys=8,
                           max_broadcast_rows=0)
    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().optimizedPlan().toString()

    # Past the limit no broadcast is forced; Spark may still broadcast a side it has measured.
    assert hinted(broadcast) and not hinted(shuffled)
    assert _rows(shuffled, "i", "state") == _rows(broadcast, "i", "state")
    assert shuffled.count() == main.count()


def test_64_bit_sum_overflow_fails_instead_of_wrapping(spark):
    from tallyloom.operators.aggregates import sum_by_key

    df = spark.createDataFrame([("k", 2**62), ("k", 2**62), ("k", 2**62)], "k string, v long")
    with pytest.raises(Exception, match="(?i)overflow"):
        sum_by_key(df, "k", "v", "total").collect()
