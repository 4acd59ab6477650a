"""Bounded samples that do not depend on how rows are partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_hashes(df: DataFrame, column: str, most: int) -> DataFrame:
    """At most ``most`` distinct values of ``column``: those with the smallest hashes.

    Copies count once, so a value's chance does not depend on how often it occurs. A large table
    is first cut to about twice as many values by their hash alone, so that few rows reach the
    final sort.
    """
    hashed, values = F.xxhash64(column), df.select(column)
    n = values.select(hashed).distinct().count()
    if n > 4 * most:
        values = values.where(hashed < int(-2 ** 63 + 2 ** 64 * (2 * most / n)))
    return values.distinct().orderBy(hashed, column).limit(most)
