"""Employee roster enrichment from salary and designation lookup files.

Keys match as exact text, so ``01`` is not ``1``. For a key on several lookup lines the last one
wins, ordering by file path bytes then line number. The strict loaders fail the job when a
lookup table is empty or holds a line with too few fields, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.render import render_delimited
from tallyloom.operators.lookups import (
    LookupSpec,
    check_lookup,
    current_lookup,
    estimate_keys,
    load_lookup,
    lookup_fields,
    lookup_left,
    lookup_multi,
)
from tallyloom.plans.records import parse_roster

SALARY = LookupSpec("salary_lines", "salary", value_pos=1, min_fields=2)
DESIGNATION = LookupSpec("designation_lines", "designation", value_pos=1, min_fields=2)


def load_salaries(lines: DataFrame) -> DataFrame:
    """``key, salary, file, line_no``: the current salary lookup (strict)."""
    check_lookup(lines, SALARY)
    return current_lookup(lines, SALARY)


def load_designations(lines: DataFrame) -> DataFrame:
    """``key, designation, file, line_no``: the current designation lookup (strict)."""
    check_lookup(lines, DESIGNATION)
    return current_lookup(lines, DESIGNATION)


def enrich_employees(employees: DataFrame, salaries: DataFrame,
                     designations: DataFrame) -> DataFrame:
    """``file, line_no, line, emp_id, salary, designation``: one row per roster row.

    Both lookups are checked first (one small job each); each may then miss independently,
    giving null. Repeated and empty roster lines are kept.
    """
    salary, salary_keys = load_lookup(salaries, SALARY)
    designation, designation_keys = load_lookup(designations, DESIGNATION)
    enriched = lookup_multi(parse_roster(employees),
                            [(salary, ["salary"], salary_keys),
                             (designation, ["designation"], designation_keys)], "emp_id")
    return enriched.select("file", "line_no", "line", "emp_id", "salary", "designation")


def employee_text_report(employees: DataFrame, salaries: DataFrame,
                         designations: DataFrame) -> DataFrame:
    """``value``: each roster line, a comma, the salary or ``null``, a comma, the designation or
    ``null``; nothing is quoted or trimmed."""
    enriched = enrich_employees(employees, salaries, designations)
    return enriched.select(
        render_delimited(["line", "salary", "designation"], ",", "null").alias("value"))


def _key_presence(lines: DataFrame, spec: LookupSpec, flag: str) -> DataFrame:
    usable = lookup_fields(lines, spec).where(F.col("n_fields") >= spec.min_fields)
    return usable.select("key").distinct().withColumn(flag, F.lit(True))


def employees_missing_lookups(employees: DataFrame, salaries: DataFrame,
                              designations: DataFrame) -> DataFrame:
    """``file, line_no, emp_id, missing_salary, missing_designation`` for roster rows lacking a
    salary, a designation or both. Lookup lines with too few fields are ignored here."""
    roster = parse_roster(employees)
    with_salary = lookup_left(roster, _key_presence(salaries, SALARY, "has_salary"), "emp_id",
                              ["has_salary"], approx_keys=estimate_keys(salaries, SALARY))
    both = lookup_left(with_salary, _key_presence(designations, DESIGNATION, "has_designation"),
                       "emp_id", ["has_designation"],
                       approx_keys=estimate_keys(designations, DESIGNATION))
    flagged = both.select("file", "line_no", "emp_id",
                          F.col("has_salary").isNull().alias("missing_salary"),
                          F.col("has_designation").isNull().alias("missing_designation"))
    return flagged.where(F.col("missing_salary") | F.col("missing_designation"))


def designation_headcount(employees: DataFrame, designations: DataFrame) -> DataFrame:
    """``designation, n_employees`` per current designation, null for roster rows without one.

    Designation lines with too few fields are skipped rather than failing the report.
    """
    roster = parse_roster(employees)
    enriched = lookup_left(roster, current_lookup(designations, DESIGNATION), "emp_id",
                           ["designation"], approx_keys=estimate_keys(designations, DESIGNATION))
    return enriched.groupBy("designation").agg(F.count(F.lit(1)).alias("n_employees"))


def repeated_employees(employees: DataFrame) -> DataFrame:
    """``emp_id, n_positions, n_lines`` for ids on two or more distinct ``(file, line_no)``.

    ``n_lines`` counts distinct line texts. Exact repeated rows count once.
    """
    positions = parse_roster(employees).groupBy("emp_id", "file", "line_no").agg(
        F.first("line").alias("line"))
    per_id = positions.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_positions"), F.count_distinct("line").alias("n_lines"))
    return per_id.where(F.col("n_positions") >= 2)
