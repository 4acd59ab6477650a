"""Forecasts learnt from past sales and calls.

* :func:`store_sales_forecast` predicts each store's daily units by exponential smoothing. A store's
  memory, the half-life of a day's influence, is the one that would have forecast its latest four
  weeks best.
* :func:`caller_churn_forecast` predicts which callers will call next month, by a logistic
  regression (Spark ML) on how recently and how often they called. It is fitted on the month before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once, field, with_fields
from tallyloom.functions.values import strict_long, strict_timestamp, utc_date_of
from tallyloom.session import stored

SALES_CUTOFF, CALLS_CUTOFF = dt.date(2016, 12, 4), dt.date(2016, 12, 1)
HORIZON = 28
# Days of the past that a forecast looks at.
HISTORY = 364
HALF_LIVES = [7, 28, 91, 364]
# Days of a weekday that count as much as the store's overall level.
WEEKDAY_PRIOR = 26


def daily_units(lines: DataFrame, before: dt.date) -> DataFrame:
    """``store_id, day, units`` of every store and day with valid sales before a day."""
    rows = computed_once(with_fields(lines.select("line")),
                         {"qty": strict_long(field("_f", 2)), "sold_at": strict_timestamp(field("_f", 4))})
    sales = rows.select(field("_f", 0).alias("store_id"), utc_date_of("sold_at").alias("day"), "qty")
    return sales.where(F.col("qty").isNotNull() & (F.col("day") < F.lit(before))).groupBy(
        "store_id", "day").agg(F.sum(F.col("qty").cast("double")).alias("units"))


def _level(half_life: int, age: Column, known_days: Column) -> Column:
    """Weighted mean of the daily units, where a day ``age`` days before the forecast weighs
    ``0.5 ** (age / half_life)`` and days without sales count as 0."""
    keep = F.lit(0.5 ** (1 / half_life))
    weights = keep * (1 - F.pow(keep, known_days)) / (1 - keep)
    return F.sum(F.when(age > 0, F.col("units") * F.pow(keep, age))) / F.max(weights)


def store_sales_forecast(lines: DataFrame, start: dt.date = SALES_CUTOFF,
                         horizon: int = HORIZON) -> DataFrame:
    """``store_id, day, forecast_qty`` for ``horizon`` days from ``start``, per store with sales before.

    Only sales before ``start`` are used. A store's forecast is its smoothed level plus what each
    weekday usually differs from the mean, drawn toward 0 where there are few days to tell. Each
    store's days are summed into a few figures, so no task holds a store's series.
    """
    days = stored(daily_units(lines, start), "daily-units")
    opened = days.groupBy("store_id").agg(F.min("day").alias("opened"))
    recent = days.join(opened, "store_id").select(
        "*", F.datediff(F.lit(start), "day").alias("age"),
        F.least(F.datediff(F.lit(start), "opened"), F.lit(HISTORY)).alias("known"))
    recent = recent.withColumn("units", F.when(F.col("age") <= HISTORY, F.col("units")).otherwise(0.0))
    age, known = F.col("age"), F.col("known")
    held_back = age <= horizon
    trial_days = F.greatest(known - horizon, F.lit(1))
    weekday = F.dayofweek("day")
    store = recent.groupBy("store_id").agg(
        *[_level(h, age, known).alias(f"level_{h}") for h in HALF_LIVES],
        *[F.coalesce(_level(h, age - horizon, trial_days), F.lit(0.0)).alias(f"trial_{h}")
          for h in HALF_LIVES],
        F.sum(F.when(held_back, F.col("units")).otherwise(0.0)).alias("actual"),
        (F.sum("units") / F.max(known)).alias("mean"), F.max(known / 7).alias("weeks"),
        *[F.sum(F.when(weekday == d, F.col("units")).otherwise(0.0)).alias(f"on_{d}")
          for d in range(1, 8)])
    # Of constant forecasts f, the squared error over the days held back is least where
    # horizon * f^2 - 2 * f * actual is.
    error = {h: horizon * F.pow(f"trial_{h}", F.lit(2)) - 2 * F.col(f"trial_{h}") * F.col("actual")
             for h in HALF_LIVES}
    best = F.array_min(F.array(*[F.named_struct(F.lit("error"), error[h], F.lit("level"),
                                                F.col(f"level_{h}")) for h in HALF_LIVES]))["level"]
    offsets = F.array(*[(F.col(f"on_{d}") - F.col("mean") * F.col("weeks"))
                        / (F.col("weeks") + WEEKDAY_PRIOR) for d in range(1, 8)])
    ahead = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=horizon - 1)))
    return store.select("store_id", best.alias("level"), offsets.alias("offsets"),
                        F.explode(ahead).alias("day")).select(
        "store_id", "day", (F.col("level") + F.get("offsets", F.dayofweek("day") - 1)).alias("forecast_qty"))


FEATURES = ["since_last", "last_month", "last_quarter", "monthly", "never_again"]


def _habits(calls: DataFrame, at: dt.date) -> DataFrame:
    """``caller`` and :data:`FEATURES` from the calls before a day."""
    age = F.datediff(F.lit(at), "day")
    per_caller = calls.where(age > 0).groupBy("caller").agg(
        F.min(age).alias("last"), F.max(age).alias("first"), F.sum("n").alias("n"),
        F.sum(F.when(age <= 30, F.col("n")).otherwise(0)).alias("month"),
        F.sum(F.when(age <= 91, F.col("n")).otherwise(0)).alias("quarter"))
    return per_caller.select(
        "caller", F.log1p("last").alias("since_last"), F.log1p("month").alias("last_month"),
        F.log1p("quarter").alias("last_quarter"),
        F.log1p(30 * F.col("n") / F.greatest("first", F.lit(30))).alias("monthly"),
        # A pause that is long for how often the caller calls.
        F.log1p(F.col("last") * F.col("n") / F.col("first")).alias("never_again"))


def caller_churn_forecast(lines: DataFrame, start: dt.date = CALLS_CUTOFF) -> DataFrame:
    """``caller, p_active``: the probability that a caller calls in the month from ``start``.

    One row per caller with an earlier call. Only calls before ``start`` are used: the model learns
    who of the callers known a month earlier called in that month. If all or none of them did, or
    there were none, everybody gets their share, counted with one active and one silent caller more.
    """
    rows = computed_once(with_fields(lines.select("line")), {"start_ts": strict_timestamp(field("_f", 2))})
    starts = rows.select(field("_f", 0).alias("caller"), utc_date_of("start_ts").alias("day"))
    calls = stored(starts.where((F.col("caller") != "") & (F.col("day") < F.lit(start)))
                   .groupBy("caller", "day").agg(F.count(F.lit(1)).alias("n")), "calls-per-day")
    month = (start - dt.timedelta(days=1)).replace(day=1)
    active = calls.where(F.col("day") >= F.lit(month)).select("caller").distinct()
    known = stored(_habits(calls, month).join(active.withColumn("label", F.lit(1.0)), "caller", "left")
                   .fillna(0.0, ["label"]), "known-callers")
    n, n_active = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    now = _habits(calls, start)
    if n_active in (0, n):
        return now.select("caller", F.lit((n_active + 1) / (n + 2)).alias("p_active"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(known))
    scored = model.transform(vectors.transform(now))
    return scored.select("caller", vector_to_array("probability")[1].alias("p_active"))
