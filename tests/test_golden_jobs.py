"""Text in, text out: the command-line jobs on small hand-made inputs with known reports.

Every record here is made up for the test, including the malformed ones.
"""

from __future__ import annotations

import glob
import os

import pytest

from tallyloom.jobs import main, run_job
from tallyloom.operators.lookups import LookupTableError
from tallyloom.plans.retail import UnknownStoreError


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def _read(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def _run(spark, scratch, job, lines, **lookups):
    _write(f"{scratch}/in", "part-0.txt", lines)
    paths = {k: _write(f"{scratch}/{k}", "lookup.txt", v) for k, v in lookups.items()}
    run_job(spark, job, f"{scratch}/in", f"{scratch}/out", paths, f"{scratch}/rejects")
    return _read(f"{scratch}/out")


def test_word_count_worked_example(spark, scratch):
    lines = ["WE ARE LEARNING HADOOP"] * 5
    assert _run(spark, scratch, "word_count", lines) == [
        "ARE\t5", "HADOOP\t5", "LEARNING\t5", "WE\t5"]


def test_word_count_case_punctuation_padding_and_byte_order(spark, scratch):
    lines = ["  to be   To be.", "", "9 10 to"]
    assert _run(spark, scratch, "word_count", lines) == [
        "10\t1", "9\t1", "To\t1", "be\t1", "be.\t1", "to\t2"]


def test_word_count_refuses_existing_output(spark, scratch):
    _run(spark, scratch, "word_count", ["a b"])
    with pytest.raises(Exception, match="already exists"):
        run_job(spark, "word_count", f"{scratch}/in", f"{scratch}/out")


def test_stock_totals_exceed_32_bits_and_reject_bad_rows(spark, scratch):
    lines = ["x,x,x,2000000000,x,AAA", "x,x,x,2000000000,x,AAA", "x,x,x,7,x,BBB,extra",
             "x,x,x,1.5,x,BBB", "x,x,x,9,x,"]
    assert _run(spark, scratch, "stock_total_volume", lines) == [
        "AAA\t4000000000", "BBB\t7"]
    rejects = sorted(_read(f"{scratch}/rejects"))
    assert [r.split(",")[2] for r in rejects] == ["bad_volume", "short"]


QUOTES = ["x,symbol,x,x,x,x,x,volume", "x,AAA,x,x,x,x,x,100", "x,AAA,x,x,x,x,x,201,extra",
          "x,BIG,x,x,x,x,x,3000000000", "x,NEG,x,x,x,x,x,-3", "x,NEG,x,x,x,x,x,-4",
          "x,BAD,x,x,x,x,x, 12", "x,BAD,x"]


@pytest.mark.parametrize("job,expected", [
    ("stock_max_volume", ["AAA\t201", "BIG\t3000000000", "NEG\t-3"]),
    ("stock_min_volume", ["AAA\t100", "BIG\t3000000000", "NEG\t-4"]),
    ("stock_avg_volume", ["AAA\t150", "BIG\t3000000000", "NEG\t-3"]),
])
def test_quote_extremes_and_truncated_mean(spark, scratch, job, expected):
    assert _run(spark, scratch, job, QUOTES) == expected


def test_speeding_strict_limit_float_rounding_and_nan(spark, scratch):
    lines = ["V1,60", "V1,65", "V1,65.5", "V2,65.000001", "V3,NaN", "V3, 80", "V4,fast"]
    assert _run(spark, scratch, "speeding_percent", lines) == [
        "V1\t33.333332", "V2\t0.0", "V3\t50.0"]


def test_heavy_callers_truncate_each_call_and_threshold_once(spark, scratch):
    lines = [
        "A,x,2016-12-01 10:00:00,2016-12-01 10:30:59,1",
        "A,x,2016-12-01 11:00:00,2016-12-01 11:30:59,1",
        "B,x,2016-12-01 10:00:00,2016-12-01 10:29:59,1",
        "B,x,2016-12-01 11:00:00,2016-12-01 11:30:59,1",
        "C,x,2016-12-01 23:40:00,2016-12-02 00:20:00,1",
        "C,x,2016-12-02 09:00:00,2016-12-02 09:30:00,1",
        "D,x,2016-12-01 10:00:00,2016-12-01 12:00:00,0",
        "D,x,2016-12-01 10:00:00,2016-12-01 12:00:00,01",
        "E,x,2016-12-01 10:00:00,2016-12-01 11:30:00,1",
        "E,x,2016-12-01 12:01:30,2016-12-01 12:00:00,1",
        "E,x,unknown,2016-12-01 12:00:00,1",
    ]
    assert _run(spark, scratch, "heavy_callers", lines) == ["A,60", "C,70", "E,89"]
    assert [r.split(",")[2] for r in _read(f"{scratch}/rejects")] == ["bad_start"]


def test_heavy_callers_do_not_depend_on_splitting(spark, scratch):
    # C's two calls sit in different files, so different tasks hold its partial sums.
    _write(f"{scratch}/in", "a.txt", ["C,x,2016-12-01 23:40:00,2016-12-02 00:20:00,1"])
    _write(f"{scratch}/in", "b.txt", ["C,x,2016-12-02 09:00:00,2016-12-02 09:30:00,1"])
    run_job(spark, "heavy_callers", f"{scratch}/in", f"{scratch}/out")
    assert _read(f"{scratch}/out") == ["C,70"]


def test_enrich_employees_independent_misses_and_last_line_wins(spark, scratch):
    out = _run(spark, scratch, "enrich_employees",
               ["1,Asha", "2,Ben", "2,Ben", "3,Chen,extra", "01,Dara"],
               salaries=["1,40000", "2,50000", "1,45000", "9,99000"],
               designations=["1,Analyst", "3,Manager"])
    assert sorted(out) == sorted(["1,Asha,45000,Analyst", "2,Ben,50000,null",
                                  "2,Ben,50000,null", "3,Chen,extra,null,Manager",
                                  "01,Dara,null,null"])


def test_enrich_employees_fails_on_short_lookup_line(spark, scratch):
    with pytest.raises(LookupTableError, match="fewer than 2 fields"):
        _run(spark, scratch, "enrich_employees", ["1,Asha"],
             salaries=["1,40000", "2"], designations=["1,Analyst"])
    assert not os.path.exists(f"{scratch}/out")


def test_enrich_employees_fails_on_empty_lookup(spark, scratch):
    with pytest.raises(LookupTableError, match="empty"):
        _run(spark, scratch, "enrich_employees", ["1,Asha"],
             salaries=[], designations=["1,Analyst"])


@pytest.mark.parametrize("pos,qty,sales", [
    # The worked retail example as printed, slips included.
    (["11,101,20,10", "11,102,10,5", "12,10,30,10", "12,102,20,5",
      "11,101,20,10", "11,102,10,5", "12,101,30,10", "12,102,20,5"],
     ["10\t30", "101\t70", "102\t60"], ["11\t500.00", "12\t800.00"]),
    # Corrected to match the worked traces.
    (["11,101,20,10", "11,102,10,5", "12,101,30,10", "12,102,20,5",
      "11,101,50,10", "11,102,30,5", "12,101,40,10", "12,102,10,5"],
     ["101\t140", "102\t70"], ["11\t900.00", "12\t850.00"]),
])
def test_retail_totals(spark, scratch, pos, qty, sales):
    assert _run(spark, f"{scratch}/q", "item_quantity_sold", pos) == qty
    assert _run(spark, f"{scratch}/s", "store_total_sales", pos) == sales


def test_enrich_store_state(spark, scratch):
    out = _run(spark, scratch, "enrich_store_state", ["11,101,20,10", "12,102,20,5"],
               stores=["11,Central,MH", "12,Harbour,KA"])
    assert sorted(out) == ["11,101,20,10,MH", "12,102,20,5,KA"]


@pytest.mark.parametrize("records,stores,error,match", [
    (["11,101,20,10", "13,102,20,5"], ["11,Central,MH", "12,Harbour,KA"], UnknownStoreError,
     "'13'"),
    (["11,101,20,10"], [], LookupTableError, "empty"),
    (["11,101,20,10"], ["11,Central"], LookupTableError, "fewer than 3 fields"),
])
def test_enrich_store_state_failures_write_nothing(spark, scratch, records, stores, error,
                                                    match):
    with pytest.raises(error, match=match):
        _run(spark, scratch, "enrich_store_state", records, stores=stores)
    assert not os.path.exists(f"{scratch}/out")


def test_command_line(spark, scratch):
    _write(f"{scratch}/in", "part-0.txt", ["b a", "a"])
    main(["word_count", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    assert _read(f"{scratch}/out") == ["a\t2", "b\t1"]


def test_ingest_job_writes_typed_rows_and_rejects(spark, scratch):
    _write(f"{scratch}/in", "part-0.txt", ["x,AAA,2016-03-04,x,x,x,x,100", "x,BAD,x", ""])
    run_job(spark, "ingest_quotes", f"{scratch}/in", f"{scratch}/typed", rejects=f"{scratch}/rej")
    typed = spark.read.parquet(f"{scratch}/typed").collect()
    assert [(r["symbol"], str(r["trade_day"]), r["volume"], r["line_no"]) for r in typed] == [
        ("AAA", "2016-03-04", 100, 1)]
    rejects = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(f"{scratch}/rej").collect())
    assert rejects == [(2, "short"), (3, "short")]


def test_lookup_loader_job_keeps_the_last_line(spark, scratch):
    _write(f"{scratch}/in", "a.txt", ["7,40000", "8,1"])
    _write(f"{scratch}/in", "b.txt", ["7,50000"])
    run_job(spark, "load_salaries", f"{scratch}/in", f"{scratch}/out")
    got = sorted((r["key"], r["salary"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [("7", "50000"), ("8", "1")]


def test_employee_text_report_job(spark, scratch):
    out = _run(spark, scratch, "employee_text_report", ["3,Chen,extra", "01,Dara"],
               salaries=["1,40000"], designations=["3,Manager"])
    assert sorted(out) == ["01,Dara,null,null", "3,Chen,extra,null,Manager"]
