"""Flattening rows back into delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions._cols import as_col


def render_delimited(cols: list[Column | str], sep: str = ",",
                     null_text: str = "null") -> Column:
    """Join ``cols`` as text with ``sep``, unquoted, printing missing values as ``null_text``.

    ``concat_ws`` alone skips nulls and would shift later fields, hence the ``coalesce``.
    """
    parts = [F.coalesce(as_col(c).cast("string"), F.lit(null_text)) for c in cols]
    return F.concat_ws(sep, *parts)
