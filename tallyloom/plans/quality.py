"""Data-quality reports over the raw line tables and the lookup files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.lookups import LookupSpec, lookup_fields


def repeated_lines_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``source, n_rows, n_positions, n_repeated`` for each named line table.

    A position is a distinct ``(file, line_no)``. Global aggregates always return one row, so
    an empty table reports zeros.
    """
    parts = []
    for name, lines in tables.items():
        positions = lines.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("n"))
        stats = positions.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                              F.count(F.lit(1)).alias("n_positions"))
        parts.append(stats.select(F.lit(name).alias("source"), "n_rows", "n_positions",
                                  (F.col("n_rows") - F.col("n_positions")).alias("n_repeated")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_line_check(lookups: Mapping[str, tuple[DataFrame, LookupSpec]]) -> DataFrame:
    """``source, file, line_no, line, n_fields`` for lookup lines with too few fields, plus one
    row (``n_fields`` 0) for each lookup table with no rows. Empty output means every strict
    lookup load may proceed."""
    parts = []
    for name, (lines, spec) in lookups.items():
        parsed = lookup_fields(lines, spec)
        short = parsed.where(F.col("n_fields") < spec.min_fields).select(
            F.lit(name).alias("source"), "file", "line_no", "line", "n_fields")
        empty = lines.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
            F.lit(name).alias("source"), F.lit(None).cast("string").alias("file"),
            F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("line"),
            F.lit(0).alias("n_fields"))
        parts += [short, empty]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_lookup_keys(lookups: Mapping[str, tuple[DataFrame, LookupSpec]]) -> DataFrame:
    """``source, key, n_lines, n_values, winning_value`` for keys on two or more distinct lines.

    Distinct lines are distinct ``(file, line_no)``; the winner is the last line by file bytes
    then line number.
    """
    parts = []
    for name, (lines, spec) in lookups.items():
        usable = lookup_fields(lines, spec).where(F.col("n_fields") >= spec.min_fields)
        positions = usable.groupBy("key", "file", "line_no").agg(
            F.first(spec.value_name).alias("value"))
        per_key = positions.groupBy("key").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("value").alias("n_values"),
            F.max_by("value", F.struct("file", "line_no")).alias("winning_value"))
        parts.append(per_key.where(F.col("n_lines") >= 2).select(
            F.lit(name).alias("source"), "key", "n_lines", "n_values", "winning_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
