"""Quality reports on built tables with empty and repeated inputs, and the legacy heavy-caller
cut checked by brute force.

Every record here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import os
from collections import defaultdict
from tallyloom.plans.calls import heavy_callers_legacy
from tallyloom.plans.employees import DESIGNATION, SALARY, repeated_employees
from tallyloom.plans.quality import lookup_line_check, repeated_lines_report
from tallyloom.plans.retail import STORE_MASTER
from tallyloom.plans.stocks import symbol_spelling_variants
from tests.conftest import lines_df, numbered


def test_repeated_lines_report_counts_positions_and_keeps_empty_tables(spark):
    loaded_twice = lines_df(spark, [("f", 1, "a"), ("f", 1, "a"), ("f", 2, "b"), ("g", 1, "a")])
    empty = lines_df(spark, [])
    got = {r["source"]: tuple(r)[1:] for r in
           repeated_lines_report({"calls": loaded_twice, "nothing": empty}).collect()}
    assert got == {"calls": (4, 3, 1), "nothing": (0, 0, 0)}


def test_lookup_line_check_reports_short_lines_and_empty_tables(spark):
    salaries = lines_df(spark, [("s", 1, "1,40000"), ("s", 2, ""), ("s", 3, "2")])
    stores = lines_df(spark, [("m", 1, "11,Central")])
    got = sorted(tuple(r) for r in lookup_line_check({
        "salary_lines": (salaries, SALARY),
        "designation_lines": (lines_df(spark, []), DESIGNATION),
        "store_master_lines": (stores, STORE_MASTER)}).collect())
    assert got == [("designation_lines", None, None, None, 0),
                   ("salary_lines", "s", 2, "", 1), ("salary_lines", "s", 3, "2", 1),
                   ("store_master_lines", "m", 1, "11,Central", 2)]


def test_legacy_heavy_callers_drop_small_partial_sums_per_file(spark):
    rows = [
        # A: 40 + 30 minutes in two files; each partial sum is under 60, so A is lost.
        ("calls/d1/p", 1, "A,x,2016-01-01 10:00:00,2016-01-01 10:40:00,1"),
        ("calls/d2/p", 1, "A,x,2016-01-02 10:00:00,2016-01-02 10:30:00,1"),
        # B: 70 minutes in one file survives; C: 61 + 5 keeps only the 61.
        ("calls/d1/p", 2, "B,x,2016-01-01 10:00:00,2016-01-01 11:10:00,1"),
        ("calls/d1/p", 3, "C,x,2016-01-01 10:00:00,2016-01-01 11:01:00,1"),
        ("calls/d2/p", 2, "C,x,2016-01-02 10:00:00,2016-01-02 10:05:00,1"),
    ]
    got = sorted(tuple(r) for r in heavy_callers_legacy(lines_df(spark, rows)).collect())
    assert got == [("B", 70), ("C", 61)]


def test_sharp_s_and_double_s_are_different_symbols(spark):
    quotes = numbered(spark, [f"N,{s},2016-01-04,1,1,1,1,5,1" for s in ("aß", "AßB", "aSS", "aßb")])
    assert sorted(map(tuple, symbol_spelling_variants(quotes).collect())) == [
        ("AßB", "AßB", 1), ("AßB", "aßb", 1)]


def test_employees_on_several_lines_are_reported_once_each(spark):
    # Made-up roster lines: 7 is listed twice alike, 8 with a change, and 9 once but loaded twice.
    rows = [("a", 1, "7,Ann"), ("a", 2, "7,Ann"), ("a", 3, "8,Bo"), ("b", 1, "8,Bo,ops"),
            ("b", 2, "9,Cy"), ("b", 2, "9,Cy"), ("b", 3, " 7,Ann")]
    found = sorted(tuple(row) for row in repeated_employees(lines_df(spark, rows)).collect())
    assert found == [("7", 2, 1), ("8", 2, 2)]
