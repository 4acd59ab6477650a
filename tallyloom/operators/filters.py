"""Row filters by exact value and group filters by an aggregate threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, literal: str) -> DataFrame:
    """Rows whose ``column`` is exactly the text ``literal``: ``01`` and `` 1`` are not ``1``."""
    return df.where(F.col(column) == F.lit(literal))


def having_at_least(df: DataFrame, measure: str, threshold: int | float) -> DataFrame:
    """Groups (rows of an aggregate) whose ``measure`` reaches ``threshold``, inclusive."""
    return df.where(F.col(measure) >= F.lit(threshold))


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Rows in ascending key order; string keys order by their UTF-8 bytes.

    The sort range-partitions the rows, so written part files concatenate in order.
    """
    return df.orderBy(*keys)
