"""Volume statistics from daily quotes and stock detail lines.

Keys are exact text as written (case, quotes and spaces matter). Every table row counts, exact
repeats included; rows without a valid integer volume are left out, so a symbol with only bad
rows has no output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.fields import field, n_fields, with_fields
from tallyloom.functions.values import file_day, price_decimal, strict_long
from tallyloom.operators.aggregates import (
    int_mean,
    int_mean_by_key,
    max_by_key,
    min_by_key,
    sum_by_key,
)
from tallyloom.operators.validate import rejected_rows, valid_rows
from tallyloom.plans.records import parse_quotes, parse_stock_details

QUOTE_COLUMNS = ["file", "line_no", "venue", "symbol", "trade_day", "volume", "loaded_at"]
DETAIL_COLUMNS = ["file", "line_no", "stock_key", "volume", "loaded_at"]

# Rank accuracy of the median sketch: the rank error is at most n / MEDIAN_ACCURACY, a tenth of
# the 1 % the report allows, while each group's summary stays small.
MEDIAN_ACCURACY = 1_000


def ingest_quotes(lines: DataFrame) -> DataFrame:
    """Typed quotes with provenance: one row per valid line, repeats included."""
    return valid_rows(parse_quotes(lines), QUOTE_COLUMNS)


def quote_rejects(lines: DataFrame) -> DataFrame:
    """Quote lines set aside: ``file, line_no, line, reason`` (``short`` or ``bad_volume``)."""
    return rejected_rows(parse_quotes(lines))


def ingest_stock_details(lines: DataFrame) -> DataFrame:
    """Typed stock details with provenance: one row per valid line, repeats included."""
    return valid_rows(parse_stock_details(lines), DETAIL_COLUMNS)


def stock_detail_rejects(lines: DataFrame) -> DataFrame:
    """Stock detail lines set aside, with reason ``short`` or ``bad_volume``."""
    return rejected_rows(parse_stock_details(lines))


def stock_total_volume(details: DataFrame) -> DataFrame:
    """``stock_key, total_volume``: 64-bit sum per key; overflow fails the job."""
    return sum_by_key(ingest_stock_details(details), "stock_key", "volume", "total_volume")


def stock_max_volume(quotes: DataFrame, floor: int | None = None) -> DataFrame:
    """``symbol, max_volume``; ``floor=0`` gives the legacy report, whose maximum started at 0."""
    return max_by_key(ingest_quotes(quotes), "symbol", "volume", "max_volume", floor=floor)


def stock_min_volume(quotes: DataFrame, ceiling: int | None = None) -> DataFrame:
    """``symbol, min_volume``; ``ceiling=999999999`` gives the legacy report's start value."""
    return min_by_key(ingest_quotes(quotes), "symbol", "volume", "min_volume", ceiling=ceiling)


def stock_max_volume_legacy(quotes: DataFrame) -> DataFrame:
    """Largest volume per symbol, never below zero, as the legacy report computed it."""
    return stock_max_volume(quotes, floor=0)


def stock_min_volume_legacy(quotes: DataFrame) -> DataFrame:
    """Smallest volume per symbol, never above 999999999, as the legacy report computed it."""
    return stock_min_volume(quotes, ceiling=999_999_999)


def stock_avg_volume(quotes: DataFrame) -> DataFrame:
    """``symbol, avg_volume``: exact sum over count, truncated toward zero."""
    return int_mean_by_key(ingest_quotes(quotes), "symbol", "volume", "avg_volume")


def stock_volume_summary(quotes: DataFrame) -> DataFrame:
    """``symbol, max_volume, min_volume, avg_volume, n_quotes`` in one aggregation."""
    return ingest_quotes(quotes).groupBy("symbol").agg(
        F.max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
        int_mean("volume").alias("avg_volume"),
        F.count(F.lit(1)).alias("n_quotes"))


def stock_price_range(quotes: DataFrame) -> DataFrame:
    """``symbol, n_quotes, max_high, min_low, avg_close`` over valid quote rows.

    High, low and close are fields 4, 5 and 6, each read with the price rule (1 to 10 digits,
    at most two decimals); a row counts toward a measure only where that field is a price.
    ``avg_close`` is the exact decimal mean, rounded half up to six places.
    """
    valid = with_fields(quotes.select("line")).withColumn(
        "volume", strict_long(field("_f", 7))).where(
        (n_fields("_f") >= 8) & F.col("volume").isNotNull())
    priced = valid.select(field("_f", 1).alias("symbol"),
                          price_decimal(field("_f", 4)).alias("high"),
                          price_decimal(field("_f", 5)).alias("low"),
                          price_decimal(field("_f", 6)).alias("close"))
    return priced.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.max("high").alias("max_high"),
        F.min("low").alias("min_low"), F.avg("close").alias("avg_close"))


def symbol_daily_volume(quotes: DataFrame) -> DataFrame:
    """``symbol, trade_day, total_volume, n_quotes``; a null trade day is its own group.

    Late lines count toward their own trade day, whatever file they arrived in.
    """
    return ingest_quotes(quotes).groupBy("symbol", "trade_day").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_quotes"))


def venue_total_volume(quotes: DataFrame) -> DataFrame:
    """``venue, total_volume, n_symbols``: volume and distinct symbols per venue.

    Summing per ``(venue, symbol)`` first gives both figures from two small aggregations.
    """
    per_symbol = ingest_quotes(quotes).groupBy("venue", "symbol").agg(
        F.sum("volume").alias("volume"))
    return per_symbol.groupBy("venue").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_symbols"))


def approx_median_volume(quotes: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """``symbol, n_quotes, median_volume``: a volume whose rank is near ``ceil(n / 2)``.

    ``percentile_approx`` keeps a bounded quantile summary per symbol in each task and merges
    them, so a hot symbol is never sorted in one place.
    """
    return ingest_quotes(quotes).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.percentile_approx("volume", 0.5, accuracy).alias("median_volume"))


def late_quote_lines(quotes: DataFrame) -> DataFrame:
    """``symbol, n_late, max_lag_days``: valid lines whose file is dated after their trade day."""
    q = ingest_quotes(quotes).withColumn("file_day", file_day("file"))
    late = q.where(F.col("trade_day") < F.col("file_day"))
    return late.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max(F.datediff("file_day", "trade_day")).cast("int").alias("max_lag_days"))


def normal_symbol(symbol) -> F.Column:
    """A symbol without surrounding spaces and double quotes, upper-cased.

    A character whose upper case is longer than one, like ``ß``, stays as it is.
    """
    characters = F.split(F.regexp_replace(symbol, r'\A[ "]+|[ "]+\z', ""), "")
    return F.array_join(F.transform(characters, lambda c: F.when(
        F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c)), "")


def symbol_spelling_variants(quotes: DataFrame) -> DataFrame:
    """``normal, symbol, n_rows`` for normal forms written in two or more ways.

    After counting per spelling, a normal form has only a handful of rows, so the window that
    counts its spellings holds a small group.
    """
    spellings = (ingest_quotes(quotes).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows"))
                 .withColumn("normal", normal_symbol(F.col("symbol"))))
    n_spellings = F.count(F.lit(1)).over(Window.partitionBy("normal"))
    return (spellings.withColumn("_n", n_spellings).where(F.col("_n") >= 2)
            .select("normal", "symbol", "n_rows"))
