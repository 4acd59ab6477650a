"""Whitespace tokens of a text line.

A token is a maximal run of characters other than space, tab, newline, carriage return and form
feed. Vertical tab, no-break space and every other character belong to tokens, tokens are never
empty, and they compare by exact code points: no case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions._cols import as_col

TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def tokens(line: Column | str) -> Column:
    """The tokens of ``line`` in order, as an array of strings."""
    return F.regexp_extract_all(as_col(line), F.lit(TOKEN_PATTERN), 0)
