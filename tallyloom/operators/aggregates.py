"""Keyed aggregates.

Every aggregate here is algebraic, so Spark computes a partial aggregate inside each scan task
and shuffles one row per key and task: a hot key costs one row per task, not its row count.
The one list-valued aggregate, :func:`sorted_values_by_key`, run-length encodes values before the
shuffle for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions._cols import as_col

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, keys: Keys, name: str = "n") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def sum_by_key(df: DataFrame, keys: Keys, value: str, name: str) -> DataFrame:
    """64-bit sum per key; a sum outside 64 bits fails the query instead of wrapping."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias(name))


def max_by_key(df: DataFrame, keys: Keys, value: str, name: str,
               floor: int | None = None) -> DataFrame:
    """Largest value per key, raised to ``floor`` when one is given."""
    agg = F.max(value)
    if floor is not None:
        agg = F.greatest(agg, F.lit(floor).cast(df.schema[value].dataType))
    return df.groupBy(*_keys(keys)).agg(agg.alias(name))


def min_by_key(df: DataFrame, keys: Keys, value: str, name: str,
               ceiling: int | None = None) -> DataFrame:
    """Smallest value per key, lowered to ``ceiling`` when one is given."""
    agg = F.min(value)
    if ceiling is not None:
        agg = F.least(agg, F.lit(ceiling).cast(df.schema[value].dataType))
    return df.groupBy(*_keys(keys)).agg(agg.alias(name))


def int_mean(value: str) -> Column:
    """Mean of the column ``value`` truncated toward zero: ``-7 / 2`` gives ``-3``.

    The sum is kept as a 38-digit decimal, so it cannot overflow before the division, and the
    integral division is exact where ``avg`` would round through a double.
    """
    return F.expr(f"sum(cast(`{value}` as decimal(38,0))) div count(`{value}`)")


def int_mean_by_key(df: DataFrame, keys: Keys, value: str, name: str) -> DataFrame:
    """Integer mean per key, see :func:`int_mean`."""
    return df.groupBy(*_keys(keys)).agg(int_mean(value).alias(name))


def percent_over(value: Column | str, limit: float) -> Column:
    """Percentage of non-null values strictly above ``limit``; NaN counts but never offends.

    Spark orders NaN above every number, hence the explicit NaN test.
    """
    c = as_col(value)
    over = F.count_if((c > F.lit(limit)) & ~F.isnan(c))
    return (over * 100).cast("double") / F.count(c)


def percent_over_by_key(df: DataFrame, keys: Keys, value: str, limit: float,
                        name: str = "pct_over") -> DataFrame:
    return df.groupBy(*_keys(keys)).agg(percent_over(value, limit).alias(name))


def sum_product_by_key(df: DataFrame, keys: Keys, a: str, b: str, name: str) -> DataFrame:
    """Sum of ``a * b`` per key; decimals stay exact."""
    return df.groupBy(*_keys(keys)).agg(F.sum(F.col(a) * F.col(b)).alias(name))


def latest_by_key(df: DataFrame, keys: Keys, values: Sequence[str],
                  order: Sequence[str] = ("file", "line_no")) -> DataFrame:
    """One row per key holding ``values`` from its last row by ``order``.

    ``max_by`` keeps one candidate per key in each partial aggregate, so rows never multiply and
    a key with many rows is reduced before the shuffle. Ties in ``order`` must be exact copies.
    """
    payload = F.struct(*[F.col(c) for c in (*values, *order)])
    ordering = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*_keys(keys)).agg(F.max_by(payload, ordering).alias("_latest"))
    return latest.select(*_keys(keys), *[F.col(f"_latest.{c}").alias(c)
                                         for c in (*values, *order)])


def sorted_values_by_key(df: DataFrame, keys: Keys, value: str, name: str) -> DataFrame:
    """All values of a key as one ascending list, duplicates kept.

    Values are first counted per ``(key, value)``, so the shuffle carries distinct values with
    their multiplicity; the list is expanded only in the final row.
    """
    ks = _keys(keys)
    runs = df.where(F.col(value).isNotNull()).groupBy(*ks, value).agg(
        F.count(F.lit(1)).alias("_n"))
    grouped = runs.groupBy(*ks).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"),
                                             F.col("_n").alias("n")))).alias("_runs"))
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"],
                                                                        r["n"].cast("int"))))
    return grouped.select(*ks, expanded.alias(name))
