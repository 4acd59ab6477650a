"""Salaries over time: monthly payroll per department, and the history of each employee's salary."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.fields import field, n_fields, with_fields
from tallyloom.functions.values import strict_date
from tallyloom.operators.aggregates import latest_by_key
from tallyloom.operators.validate import rejected_rows, valid_rows
from tallyloom.plans.records import parse_employees, parse_pay


def payroll_rejects(employees: DataFrame, pay: DataFrame) -> DataFrame:
    """``file, line_no, line, reason`` of the employee and salary lines a payroll leaves out."""
    return rejected_rows(parse_employees(employees)).unionByName(rejected_rows(parse_pay(pay)))


def department_payroll(employees: DataFrame, pay: DataFrame, year: int = 2016) -> DataFrame:
    """``dept, month, n_employees, n_unpaid, payroll`` at the end of each month of ``year``.

    An employee counts from the month in which they join, with the amount of their pay line that
    took effect last by then (of several on one day, the last line). ``n_unpaid`` counts those
    without such a line. Repeated rows change nothing. A salary line is compared with all month
    ends at once, so a single aggregation finds all twelve salaries of an employee.
    """
    ends = [dt.date(year, m, calendar.monthrange(year, m)[1]) for m in range(1, 13)]
    staff = latest_by_key(valid_rows(parse_employees(employees)), "emp_id", ["dept", "joined"])
    line = F.struct("effective_day", "file", "line_no", "amount")
    salaries = valid_rows(parse_pay(pay)).groupBy("emp_id").agg(
        *[F.max(F.when(F.col("effective_day") <= F.lit(end), line))["amount"].alias(f"by_{end.month}")
          for end in ends])
    months = F.array(*[F.struct(F.lit(end).alias("month"), F.col(f"by_{end.month}").alias("amount"))
                       for end in ends])
    monthly = staff.join(salaries, "emp_id", "left").select("dept", "joined", F.inline(months))
    return monthly.where(F.col("joined") <= F.col("month")).groupBy("dept", "month").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.count_if(F.col("amount").isNull()).alias("n_unpaid"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("payroll"))


def salary_history(lines: DataFrame) -> DataFrame:
    """``key, seq, salary, effective_day, is_current, file, line_no``: every salary an employee had.

    Salaries compare as exact text. Each is described by the first line that holds it, in the order
    of file path bytes then line number, and ``seq`` numbers them in that order. ``is_current``
    marks the salary of the employee's last line, which is also the one in the current lookup. Lines
    with fewer than two fields are left out, and repeated rows change nothing.
    """
    rows = with_fields(lines.select("file", "line_no", "line")).where(n_fields("_f") >= 2).select(
        field("_f", 0).alias("key"), field("_f", 1).alias("salary"),
        F.struct("file", "line_no", strict_date(field("_f", 2)).alias("effective_day")).alias("at"))
    held = rows.groupBy("key", "salary").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    employee = Window.partitionBy("key")
    place = F.row_number().over(employee.orderBy("first.file", "first.line_no"))
    return held.select("key", place.alias("seq"), "salary", "first.effective_day",
                       (F.col("last") == F.max("last").over(employee)).alias("is_current"),
                       "first.file", "first.line_no")
