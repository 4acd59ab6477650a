"""Positional fields of an unquoted comma-separated line.

A line is split at every comma with no quoting and no trimming, and trailing empty fields are
dropped: ``a,b,,`` has two fields, an empty line has one field (the empty string) and a line made
only of commas has none. A value holding a comma therefore shifts every later field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions._cols import as_col


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """The fields of ``line`` as an array of strings."""
    c = as_col(line)
    quoted = _regex_quote(sep)
    trimmed = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    only_separators = c.rlike(f"\\A(?:{quoted})+\\z")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, quoted, -1))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated exactly once per row.

    The values come out of a one-row generator, so later filters and projections read them.
    Otherwise Catalyst pushes a filter below the projection that defines a column and inlines
    the column's expression into every predicate that uses it.
    """
    one = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(one))


def with_fields(df: DataFrame, line: str = "line", name: str = "_f",
                sep: str = ",") -> DataFrame:
    """``df`` plus the fields of its ``line`` column as the array column ``name``, split once
    per row (see :func:`computed_once`)."""
    return computed_once(df, {name: split_fields(line, sep)})


def field(fields: Column | str, position: int) -> Column:
    """Field ``position`` (from 0), or null when the line has fewer fields."""
    if isinstance(fields, str):
        # One expression instead of three column calls: jobs name many fields.
        return F.expr(f"get(`{fields}`, {int(position)})")
    return F.get(fields, position)


def project_positions(df: DataFrame, positions: dict[str, int], fields: str = "_f",
                      keep: list[str] | None = None) -> DataFrame:
    """Name fields by position: ``{"symbol": 1, "volume": 7}`` selects ``_f[1]`` and ``_f[7]``.

    A short line gives nulls rather than an error. ``keep`` lists other columns to carry along.
    """
    return df.select(*(keep or []),
                     *[field(fields, pos).alias(name) for name, pos in positions.items()])


def n_fields(fields: Column | str) -> Column:
    """Number of fields, as an int."""
    if isinstance(fields, str):
        return F.expr(f"size(`{fields}`)")
    return F.size(fields)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
