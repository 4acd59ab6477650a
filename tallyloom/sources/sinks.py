"""Delimited text output.

Reports are written unquoted, one line per row, into a new folder: an existing folder is an
error, never overwritten. Sorted reports use a range-partitioned sort, so the part files
concatenate in key order without funnelling the data through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyloom.functions.render import render_delimited


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text lines into the new folder ``path``."""
    df.select(column).write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_report(df: DataFrame, path: str, cols: list[Column | str] | None = None,
                 sep: str = "\t", order_by: list[Column | str] | None = None,
                 null_text: str = "null") -> None:
    """Render ``cols`` (all columns by default) joined by ``sep`` and write them to ``path``.

    With ``order_by`` the lines come out ascending by those columns; string keys order by their
    UTF-8 bytes, so ``10`` precedes ``9`` and ``B`` precedes ``a``.
    """
    cols = cols if cols is not None else df.columns
    if order_by:
        df = df.orderBy(*order_by)
    write_lines(df.select(render_delimited(cols, sep, null_text).alias("value")), path)
