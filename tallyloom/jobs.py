"""Command-line jobs: text (or line-table) input locations in, a delimited text report out.

    python -m tallyloom.jobs word_count --input corpus/ --output report/
    python -m tallyloom.jobs heavy_callers --input calls/ --output heavy/ --rejects bad/
    python -m tallyloom.jobs enrich_employees --input roster/ \\
        --salaries salary.txt --designations desig.txt --output enriched/

On a cluster, ship the package and submit this file:
``spark-submit --py-files tallyloom.zip tallyloom/jobs.py word_count --input ... --output ...``.

Inputs are folders, files or globs of headerless comma-separated text (``--format text``, the
default) or Parquet line tables (``--format parquet``). Reports are unquoted lines; aggregate
reports are sorted by their key's bytes and enrichment reports keep no particular order. An
existing output or rejects folder is an error. Report jobs with a ``--rejects`` location write
the lines they set aside there as ``file,line_no,reason,line``. The ingest and lookup-loading
jobs write Parquet tables instead: the typed rows, and for ingest jobs the rejects with their
reason.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.values import CONTROLS
from tallyloom.operators.validate import rejected_rows
from tallyloom.plans import calls, employees, payroll, retail, speed, stocks, words
from tallyloom.plans.records import (
    parse_calls,
    parse_quantities,
    parse_quotes,
    parse_sales,
    parse_speed_readings,
    parse_stock_details,
)
from tallyloom.session import build_session
from tallyloom.sources.sinks import write_report
from tallyloom.sources.text import read_text_lines


@dataclass(frozen=True)
class ReportJob:
    """A job: how to build its report, how to print it, and which lines it sets aside."""

    build: Callable[..., DataFrame]
    columns: list[str]
    sep: str = "\t"
    order_by: list[str] | None = None
    # The lines set aside, from the input and the lookups.
    rejects: Callable[..., DataFrame] | None = None
    lookups: list[str] = field(default_factory=list)
    # Columns printed as 32-bit floats, as the legacy reports printed them.
    as_float: tuple[str, ...] = ()
    # A check run on the inputs before anything is written; it raises to stop the job.
    precheck: Callable[..., None] | None = None
    # Whether the job orders its input by line.
    numbered: bool = False

    def printed(self) -> list:
        return [F.col(c).cast("float") if c in self.as_float else c for c in self.columns]


def _flagged_call_rejects(lines: DataFrame) -> DataFrame:
    parsed = parse_calls(lines)
    flagged = parsed.where(F.col("reason").isNotNull() & (F.col("flag") == calls.LONG_DISTANCE))
    return rejected_rows(flagged)


JOBS: dict[str, ReportJob] = {
    "word_count": ReportJob(words.word_count, ["word", "n"], order_by=["word"]),
    "stock_total_volume": ReportJob(
        stocks.stock_total_volume, ["stock_key", "total_volume"], order_by=["stock_key"],
        rejects=lambda lines: rejected_rows(parse_stock_details(lines))),
    "stock_max_volume": ReportJob(
        stocks.stock_max_volume, ["symbol", "max_volume"], order_by=["symbol"],
        rejects=lambda lines: rejected_rows(parse_quotes(lines))),
    "stock_min_volume": ReportJob(
        stocks.stock_min_volume, ["symbol", "min_volume"], order_by=["symbol"],
        rejects=lambda lines: rejected_rows(parse_quotes(lines))),
    "stock_avg_volume": ReportJob(
        stocks.stock_avg_volume, ["symbol", "avg_volume"], order_by=["symbol"],
        rejects=lambda lines: rejected_rows(parse_quotes(lines))),
    # The percentage prints as a 32-bit float, as the legacy report did: 33.333332.
    "speeding_percent": ReportJob(
        speed.speeding_percent, ["vehicle_id", "pct_over"], order_by=["vehicle_id"],
        rejects=lambda lines: rejected_rows(parse_speed_readings(lines, CONTROLS)), as_float=("pct_over",)),
    "heavy_callers": ReportJob(
        calls.heavy_callers, ["caller", "total_minutes"], sep=",", order_by=["caller"],
        rejects=_flagged_call_rejects),
    "item_quantity_sold": ReportJob(
        retail.item_quantity_sold, ["item_id", "total_qty"], order_by=["item_id"],
        rejects=lambda lines: rejected_rows(parse_quantities(lines))),
    "store_total_sales": ReportJob(
        retail.store_total_sales, ["store_id", "total_sales"], order_by=["store_id"],
        rejects=lambda lines: rejected_rows(parse_sales(lines))),
    "enrich_employees": ReportJob(
        employees.enrich_employees, ["line", "salary", "designation"], sep=",",
        lookups=["salaries", "designations"]),
    "enrich_store_state": ReportJob(
        retail.enrich_store_state, ["line", "state"], sep=",", lookups=["stores"],
        precheck=retail.check_known_stores),
    "department_payroll": ReportJob(
        payroll.department_payroll, ["dept", "month", "n_employees", "n_unpaid", "payroll"], sep=",",
        order_by=["dept", "month"], rejects=payroll.payroll_rejects, lookups=["salaries"],
        numbered=True),
    "employee_text_report": ReportJob(
        employees.employee_text_report, ["value"], sep=",",
        lookups=["salaries", "designations"]),
}


@dataclass(frozen=True)
class TableJob:
    """A job writing a typed Parquet table, and optionally the lines it set aside."""

    build: Callable[[DataFrame], DataFrame]
    rejects: Callable[[DataFrame], DataFrame] | None = None
    numbered: bool = True


TABLE_JOBS: dict[str, TableJob] = {
    "ingest_quotes": TableJob(stocks.ingest_quotes, stocks.quote_rejects),
    "ingest_stock_details": TableJob(stocks.ingest_stock_details, stocks.stock_detail_rejects),
    "ingest_speed_readings": TableJob(speed.ingest_speed_readings, speed.speed_rejects),
    "ingest_calls": TableJob(calls.ingest_calls, calls.call_rejects),
    "ingest_pos": TableJob(retail.ingest_pos, retail.pos_rejects),
    "load_salaries": TableJob(employees.load_salaries),
    "load_designations": TableJob(employees.load_designations),
    "load_store_master": TableJob(retail.load_store_master),
}


def read_lines(spark: SparkSession, path: str, fmt: str, numbered: bool = False) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path).select("file", "line_no", "line", "loaded_at")
    return read_text_lines(spark, path, numbered=numbered)


def run_table_job(spark: SparkSession, name: str, input_path: str, output: str,
                  rejects: str | None = None, fmt: str = "text") -> None:
    """Write the typed table of ``name`` to the new Parquet folder ``output`` and, for ingest
    jobs, the lines set aside to ``rejects``. Lookup loaders fail before writing anything when
    their input is empty or holds a short line."""
    job = TABLE_JOBS[name]
    lines = read_lines(spark, input_path, fmt, numbered=job.numbered)
    job.build(lines).write.mode("errorifexists").parquet(output)
    if rejects is not None and job.rejects is not None:
        job.rejects(lines).write.mode("errorifexists").parquet(rejects)


def run_job(spark: SparkSession, name: str, input_path: str, output: str,
            lookups: dict[str, str] | None = None, rejects: str | None = None,
            fmt: str = "text") -> None:
    """Run the job ``name`` from ``input_path`` into the new folder ``output``."""
    if name in TABLE_JOBS:
        run_table_job(spark, name, input_path, output, rejects, fmt)
        return
    job = JOBS[name]
    main = read_lines(spark, input_path, fmt, numbered=job.numbered)
    # Lookups need line numbers: the last line of a key wins.
    sides = [read_lines(spark, (lookups or {})[k], fmt, numbered=True) for k in job.lookups]
    if job.precheck is not None:
        job.precheck(main, *sides)
    report = job.build(main, *sides)
    write_report(report, output, cols=job.printed(), sep=job.sep, order_by=job.order_by)
    if rejects is not None and job.rejects is not None:
        write_report(job.rejects(main, *sides), rejects, cols=["file", "line_no", "reason", "line"],
                     sep=",")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyloom.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted({**JOBS, **TABLE_JOBS}))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--salaries")
    parser.add_argument("--designations")
    parser.add_argument("--stores")
    parser.add_argument("--format", choices=["text", "parquet"], default="text")
    args = parser.parse_args(argv)
    lookups = {k: getattr(args, k) for k in ("salaries", "designations", "stores")
               if getattr(args, k)}
    needed = JOBS[args.job].lookups if args.job in JOBS else []
    missing = [k for k in needed if k not in lookups]
    if missing:
        parser.error(f"{args.job} needs --{' --'.join(missing)}")
    spark = build_session()
    run_job(spark, args.job, args.input, args.output, lookups, args.rejects, args.format)


if __name__ == "__main__":
    main()
