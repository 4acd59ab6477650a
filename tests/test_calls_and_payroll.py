"""Busy hours, trips, payroll and speeds on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyloom.jobs import run_job
from tallyloom.operators.aggregates import count_by_key, sum_product_by_key
from tallyloom.plans.calls import peak_concurrent_calls
from tallyloom.plans.payroll import department_payroll, payroll_rejects, salary_history
from tallyloom.plans.speed import camera_trips, speed_rejects, speeding_percent
from tests.conftest import lines_df, numbered


def test_open_calls_are_carried_into_later_hours(spark):
    rows = numbered(spark, ["a,b,2016-01-01 09:50:00,2016-01-03 10:00:00,1",
                            "a,b,2016-01-02 23:10:00,2016-01-02 23:20:00,0",
                            "a,b,2016-01-02 23:20:00,2016-01-02 23:30:00,0",
                            "a,b,2016-01-03 10:05:00,2016-01-03 10:06:00,",
                            "a,b,2016-01-03 12:00:00,2016-01-03 12:00:00,1"])
    found = {str(r.hour_start)[:16]: (r.peak_calls, str(r.peak_at)[11:])
             for r in peak_concurrent_calls(rows.union(rows)).collect()}
    assert found == {"2016-01-01 09:00": (1, "09:50:00"), "2016-01-02 23:00": (2, "23:10:00")}


def test_a_pause_of_half_an_hour_starts_a_trip(spark):
    rows = numbered(spark, ["v,x,2016-01-01 23:50:00,c1", "v,1,2016-01-02 00:19:59,c2",
                            "v,1,2016-01-02 00:49:59,c3", "v,1,2016-01-02 00:49:59,b",
                            "v,1,2016-01-02 00:50:00,", ",1,2016-01-02 00:50:00,c"])
    found = sorted((str(r.started_at), r.n_readings, r.cameras)
                   for r in camera_trips(rows.union(rows)).collect())
    assert found == [("2016-01-01 23:50:00", 2, ["c1", "c2"]), ("2016-01-02 00:49:59", 2, ["b", "c3"])]


def test_payroll_takes_the_salary_in_force(spark, scratch):
    staff = lines_df(spark, [("e1", 1, "1,A,sales,X,2016-01-31"), ("e1", 2, "2,B,sales,X,2016-11-30"),
                             ("e0", 9, "1,A,old,X,2016-01-01"), ("e1", 3, "3,C, Jr,sales,X,2016-01-01")])
    pay = lines_df(spark, [("s1", 1, "1,100,2016-02-29"), ("s1", 2, "1,120.5,2016-02-29"),
                           ("s0", 1, "1,999,2016-03-01"), ("s1", 3, "2,-5,2016-01-01"),
                           ("s1", 4, "1,7,2017-01-01")])
    found = {r.month: tuple(r)[2:] for r in department_payroll(staff.union(staff), pay.union(pay)).collect()}
    assert found[dt.date(2016, 1, 31)] == (1, 1, Decimal("0.00"))
    assert found[dt.date(2016, 2, 29)] == (1, 0, Decimal("120.50"))
    assert found[dt.date(2016, 12, 31)] == (2, 1, Decimal("999.00"))
    assert {(r.line, r.reason) for r in payroll_rejects(staff, pay).collect()} == {
        ("3,C, Jr,sales,X,2016-01-01", "fields"), ("2,-5,2016-01-01", "bad_amount")}
    pay.write.parquet(f"{scratch}/pay")
    staff.write.parquet(f"{scratch}/staff")
    run_job(spark, "department_payroll", f"{scratch}/staff", f"{scratch}/out",
            {"salaries": f"{scratch}/pay"}, f"{scratch}/rejects", fmt="parquet")
    assert spark.read.text(f"{scratch}/out").first()[0] == "sales,2016-01-31,1,1,0.00"
    assert spark.read.text(f"{scratch}/rejects").count() == 2


def test_a_salary_that_returns_keeps_its_place(spark):
    rows = numbered(spark, ["1,10,2016-01-01", "1,20,soon", "1,10,2016-03-01", "2", "3,5"])
    found = sorted((r.key, r.seq, r.salary, str(r.effective_day), r.is_current, r.line_no)
                   for r in salary_history(rows.union(rows)).collect())
    assert found == [("1", 1, "10", "2016-01-01", True, 1), ("1", 2, "20", "None", False, 2),
                     ("3", 1, "5", "None", True, 5)]


def test_speeding_rates_accept_control_characters_around_speeds(spark):
    rows = numbered(spark, ["v,70\t", "v,60", "w,\r80", "w, 1e2 ", "x,7\x000", "y, 70"])
    assert {tuple(r) for r in speeding_percent(rows).collect()} == {("v", 50.0), ("w", 100.0)}
    assert speed_rejects(rows).count() == 4


def test_counts_and_sums_of_products_by_key(spark):
    df = spark.sql("SELECT * FROM VALUES ('a', 2, 1.50), ('a', -1, 0.25), (NULL, NULL, 1.00) AS t(k, q, p)")
    assert {tuple(r) for r in count_by_key(df, "k").collect()} == {("a", 2), (None, 1)}
    assert {tuple(r) for r in sum_product_by_key(df, "k", "q", "p", "value").collect()} == {
        ("a", Decimal("2.75")), (None, None)}
