"""Reading text folders as line tables, and text report round trips.

Every record here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import os

import pytest

from tallyloom.plans.reports import text_report_roundtrip
from tallyloom.sources.text import read_text_lines


def test_line_numbers_survive_splitting_files_into_blocks(spark, scratch):
    os.makedirs(f"{scratch}/in")
    expected = []
    for f in range(3):
        lines = [f"file{f} line {i:05d} " + "x" * (i % 37) for i in range(1, 4001)]
        lines[10] = "ends in a carriage return\r"
        with open(f"{scratch}/in/part-{f}.txt", "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        expected += [(f"part-{f}.txt", i + 1, line) for i, line in enumerate(lines)]
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_lines(spark, f"{scratch}/in", numbered=True)
        assert df.rdd.getNumPartitions() > 3
        got = sorted((os.path.basename(r["file"]), r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == sorted(expected)


def test_report_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [("11", "MH", "m/2016-01-01/p.csv", 1), ("12", "", "m/2016-01-01/p.csv", 2),
         ("13 ", "ka ", "m/2016-02-01/p.csv", 7)],
        "key string, state string, file string, line_no long")
    back = text_report_roundtrip(spark, rows, f"{scratch}/report")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(Exception, match="already exists"):
        text_report_roundtrip(spark, rows, f"{scratch}/report")


def test_numbered_lines_survive_a_change_of_the_core_count(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/part-0.txt", "w") as fh:
        fh.writelines(f"{i} {'x' * 90}\n" for i in range(1, 1_000_001))
    key = "spark.sql.leafNodeDefaultParallelism"
    spark.conf.set(key, "2")
    try:
        df = read_text_lines(spark, f"{scratch}/in", numbered=True)
        spark.conf.set(key, "31")  # files are now cut into other blocks
        wrong = df.where("line_no != CAST(split(line, ' ')[0] AS long)").count()
        assert (df.count(), wrong) == (1_000_000, 0)
    finally:
        spark.conf.unset(key)
