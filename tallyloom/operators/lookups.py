"""Many-to-one lookups of raw records against small side tables.

A lookup is deduplicated to one row per key (last line wins), then joined to the main records
on exact key text. The lookup side is broadcast only after its size has been measured against a
row limit; beyond the limit it is written to the shared folder and joined by a shuffle, so a
lookup that outgrows memory slows the job down instead of failing it. Adaptive execution splits a
hot key of that join only because the stored lookup is no longer an aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import field, n_fields, with_fields
from tallyloom.operators.aggregates import latest_by_key
from tallyloom.session import stored

# Default most rows a side table may have to be broadcast to every task.
MAX_BROADCAST_ROWS = 2_000_000


class LookupTableError(ValueError):
    """A lookup table that a strict job cannot use: empty, or holding a short line."""


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (one counting job)."""
    return F.broadcast(df) if df.count() <= max_rows else df


@dataclass(frozen=True)
class LookupSpec:
    """Where a lookup's key and value sit in its lines, and how many fields a line needs."""

    name: str
    value_name: str
    value_pos: int
    min_fields: int
    key_pos: int = 0


def lookup_fields(lines: DataFrame, spec: LookupSpec) -> DataFrame:
    """``file, line_no, line, n_fields, key, <value>`` for every line of a lookup table."""
    return (with_fields(lines.select("file", "line_no", "line"))
            .select("file", "line_no", "line",
                    n_fields("_f").alias("n_fields"),
                    field("_f", spec.key_pos).alias("key"),
                    field("_f", spec.value_pos).alias(spec.value_name)))


def check_lookup(lines: DataFrame, spec: LookupSpec) -> int:
    """Fail unless the table has lines and every line has ``min_fields`` fields.

    Returns the estimated number of distinct keys, used to decide on a broadcast. One job.
    """
    parsed = lookup_fields(lines, spec)
    short = F.col("n_fields") < spec.min_fields
    stats = parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(short).alias("n_short"),
        F.min_by(F.struct("file", "line_no", "line"), F.when(short, F.struct("file", "line_no")))
        .alias("first_short"),
        F.approx_count_distinct("key", 0.05).alias("approx_keys"),
    ).first()
    if stats["n_lines"] == 0:
        raise LookupTableError(f"lookup table {spec.name} is empty")
    if stats["n_short"]:
        bad = stats["first_short"]
        raise LookupTableError(
            f"lookup table {spec.name} has {stats['n_short']} line(s) with fewer than "
            f"{spec.min_fields} fields, first {bad['file']}:{bad['line_no']} {bad['line']!r}")
    return int(stats["approx_keys"])


def estimate_keys(lines: DataFrame, spec: LookupSpec) -> int:
    """Estimated distinct keys among a lookup's usable lines (one job)."""
    parsed = lookup_fields(lines, spec).where(F.col("n_fields") >= spec.min_fields)
    return int(parsed.agg(F.approx_count_distinct("key", 0.05)).first()[0])


def current_lookup(lines: DataFrame, spec: LookupSpec) -> DataFrame:
    """``key, <value>, file, line_no``: one row per key from its last usable line.

    Lines are ordered by file path bytes then line number; exact repeated rows change nothing.
    """
    usable = lookup_fields(lines, spec).where(F.col("n_fields") >= spec.min_fields)
    return latest_by_key(usable, "key", [spec.value_name])


def broadcast_if_few_keys(lookup: DataFrame, approx_keys: int | None,
                          max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when its estimated key count is within ``max_rows``."""
    return _maybe_broadcast(lookup, approx_keys, max_rows)


def _maybe_broadcast(lookup: DataFrame, approx_keys: int | None, max_rows: int) -> DataFrame:
    # The key estimate has a few per cent of error; leave a margin before trusting it.
    if approx_keys is not None and approx_keys * 1.1 <= max_rows:
        return F.broadcast(lookup)
    return stored(lookup, "lookup") if approx_keys is not None else lookup


def lookup_left(df: DataFrame, lookup: DataFrame, df_key: str, values: list[str],
                approx_keys: int | None = None,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Append ``values`` from ``lookup`` (one row per ``key``) to every row of ``df``.

    Rows of ``df`` are kept with their duplicates; a miss gives nulls.
    """
    side = lookup.select(F.col("key").alias("_lookup_key"), *values)
    side = _maybe_broadcast(side, approx_keys, max_broadcast_rows)
    joined = df.join(side, df[df_key] == side["_lookup_key"], "left")
    return joined.drop("_lookup_key")


def lookup_multi(df: DataFrame, lookups: list[tuple[DataFrame, list[str], int | None]],
                 df_key: str, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Probe several lookups on the same key in one pass, appending their values in order.

    ``lookups`` holds ``(lookup, values, approx_keys)`` triples. Each broadcast lookup is one
    more hash probe in the same stage, so the main input is still read and never shuffled.
    """
    for lookup, values, approx_keys in lookups:
        df = lookup_left(df, lookup, df_key, values, approx_keys, max_broadcast_rows)
    return df


def load_lookup(lines: DataFrame, spec: LookupSpec, strict: bool = True
                ) -> tuple[DataFrame, int]:
    """The current lookup of ``spec`` from its raw lines, and its estimated key count.

    Strict loading fails on an empty table or a short line; lenient loading skips short lines.
    """
    approx_keys = check_lookup(lines, spec) if strict else estimate_keys(lines, spec)
    return current_lookup(lines, spec), approx_keys


def lookup_strict(df: DataFrame, lookup: DataFrame, df_key: str, values: list[str],
                  approx_keys: int | None = None,
                  max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                  what: str = "key") -> DataFrame:
    """Like :func:`lookup_left`, but evaluating the result fails on the first unmatched key.

    The check sits in a filter, so it survives column pruning and ``count()``.
    """
    side = lookup.select(F.col("key").alias("_lookup_key"), *values,
                         F.lit(True).alias("_matched"))
    side = _maybe_broadcast(side, approx_keys, max_broadcast_rows)
    joined = df.join(side, df[df_key] == side["_lookup_key"], "left")
    failure = F.raise_error(F.concat(F.lit(f"no lookup entry for {what} "),
                                     F.coalesce(F.to_json(F.array(F.col(df_key))),
                                                F.lit("null"))))
    checked = joined.where(F.when(F.col("_matched").isNull(), failure).isNull())
    return checked.drop("_lookup_key", "_matched")


def first_unmatched(df: DataFrame, lookup: DataFrame, df_key: str,
                    approx_keys: int | None = None,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> str | None:
    """One key of ``df`` absent from ``lookup``, or None when every key matches (one job)."""
    side = _maybe_broadcast(lookup.select(F.col("key").alias("_lookup_key")), approx_keys,
                            max_broadcast_rows)
    missing = df.join(side, df[df_key] == side["_lookup_key"], "left_anti")
    row = missing.select(df_key).limit(1).collect()
    return row[0][0] if row else None
