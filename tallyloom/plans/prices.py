"""Price series from daily quotes, and a comparison of the two volume feeds.

Symbols are exact text as written, and venues are taken together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once, field, n_fields, with_fields
from tallyloom.functions.values import price_decimal, strict_date, strict_long
from tallyloom.operators.aggregates import latest_by_key

AVERAGE_DAYS = 20
QUOTE_FIELDS = 9


def stock_monthly_bars(quotes: DataFrame) -> DataFrame:
    """``symbol, month, open, high, low, close, total_volume`` per symbol and month.

    A quote counts if its day, its four prices and its volume are all valid; repeats count. The
    month opens with its first quote and closes with its last by day, file path bytes and line
    number. One aggregation finds both, with one row per symbol and month from each task.
    """
    prices = {name: price_decimal(field("_f", 3 + i))
              for i, name in enumerate(["open", "high", "low", "close"])}
    rows = computed_once(with_fields(quotes.select("file", "line_no", "line")),
                         {"day": strict_date(field("_f", 2)), **prices,
                          "volume": strict_long(field("_f", 7))})
    order = F.struct("day", "file", "line_no")
    return (rows.dropna(subset=["day", *prices, "volume"])
            .groupBy(field("_f", 1).alias("symbol"), F.trunc("day", "month").alias("month"))
            .agg(F.min_by("open", order).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", order).alias("close"),
                 F.sum("volume").alias("total_volume")))


def adjusted_closes(quotes: DataFrame) -> DataFrame:
    """``symbol, day, price``: each day's last adjusted close above 0, by file then line number.

    Lines need exactly nine fields, once a carriage return at the end is taken off.
    """
    lines = quotes.select("file", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    rows = computed_once(with_fields(lines), {"day": strict_date(field("_f", 2)),
                                              "price": price_decimal(field("_f", 8), signed=False)})
    valid = rows.where((n_fields("_f") == QUOTE_FIELDS) & F.col("day").isNotNull()
                       & (F.col("price") > 0))
    return latest_by_key(valid.withColumn("symbol", field("_f", 1)), ["symbol", "day"],
                         ["price"]).select("symbol", "day", "price")


def stock_backtest(quotes: DataFrame, average_days: int = AVERAGE_DAYS) -> DataFrame:
    """``symbol, n_days, n_held, rule_growth, hold_growth`` of a moving-average trading rule.

    From its ``average_days``-th quoted day on, a symbol is held until the next quoted day if its
    price exceeds the mean of the latest ``average_days`` prices, compared exactly.
    ``hold_growth`` is the growth from that first day to the last. Symbols with no day after it
    are left out. The windows hold one row per quoted day, however many quotes a symbol has.
    """
    days = Window.partitionBy("symbol").orderBy("day")
    latest = days.rowsBetween(1 - average_days, Window.currentRow)
    price = F.col("price")
    series = adjusted_closes(quotes).select(
        "symbol", "price", F.row_number().over(days).alias("place"),
        F.lead("price").over(days).alias("next"), F.sum("price").over(latest).alias("recent"))
    held = ((F.col("place") >= average_days) & F.col("next").isNotNull()
            & (price * average_days > F.col("recent")))
    growth = F.col("next").cast("double") / price.cast("double")
    first = F.max(F.when(F.col("place") == average_days, price)).cast("double")
    last = F.max_by("price", "place").cast("double")
    return series.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if(held).alias("n_held"),
        F.coalesce(F.product(F.when(held, growth)), F.lit(1.0)).alias("rule_growth"),
        (last / first).alias("hold_growth")).where(F.col("n_days") > average_days)


def volume_reconciliation(quotes: DataFrame, details: DataFrame) -> DataFrame:
    """``symbol, trade_day, quote_volume, detail_volume, difference`` for every symbol and day.

    A feed without a valid line for the day has a null volume. Lines loaded twice count once.
    Both feeds go through one aggregation, so no join is needed.
    """
    def feed(lines: DataFrame, symbol: int, day: int, volume: int) -> DataFrame:
        rows = computed_once(with_fields(lines.select("file", "line_no", "line")),
                             {"trade_day": strict_date(field("_f", day)),
                              "volume": strict_long(field("_f", volume))})
        return (rows.select("file", "line_no", field("_f", symbol).alias("symbol"), "trade_day",
                            "volume")
                .where("symbol != '' AND trade_day IS NOT NULL AND volume IS NOT NULL")
                .dropDuplicates(["file", "line_no"]))

    nothing = F.lit(None).cast("long")
    quoted = feed(quotes, 1, 2, 7).select("symbol", "trade_day", F.col("volume").alias("quoted"),
                                          nothing.alias("detailed"))
    detailed = feed(details, 5, 0, 3).select("symbol", "trade_day", nothing.alias("quoted"),
                                             F.col("volume").alias("detailed"))
    return quoted.unionByName(detailed).groupBy("symbol", "trade_day").agg(
        F.sum("quoted").alias("quote_volume"), F.sum("detailed").alias("detail_volume"),
    ).withColumn("difference", F.col("quote_volume") - F.col("detail_volume"))
