"""Call-record reports: long-distance minutes, heavy callers and the call graph.

A call is valid with 5+ fields and real ``yyyy-MM-dd HH:mm:ss`` start and end times (UTC). Each
call is truncated to whole minutes before summing, so two calls of 30:59 make 60, and negative
durations count. Only the flag text ``1`` marks a long-distance call (``01``, `` 1`` and ``Y`` do
not). Every table row counts, exact repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.fields import field, n_fields, with_fields
from tallyloom.functions.values import utc_date_of
from tallyloom.operators.filters import filter_equals, having_at_least
from tallyloom.operators.graph import connected_components
from tallyloom.operators.page_rank import page_ranks
from tallyloom.operators.running import running_totals
from tallyloom.operators.triangles import triangle_counts
from tallyloom.operators.validate import rejected_rows, valid_rows
from tallyloom.plans.records import parse_calls
from tallyloom.plans.words import DISTINCT_LG_ENTRIES
from tallyloom.session import stored

CALL_COLUMNS = ["file", "line_no", "caller", "callee", "start_ts", "end_ts", "flag", "minutes",
                "loaded_at"]

LONG_DISTANCE = "1"
HEAVY_MINUTES = 60


def ingest_calls(lines: DataFrame) -> DataFrame:
    """Typed calls with whole-minute durations and provenance, repeats included."""
    return valid_rows(parse_calls(lines), CALL_COLUMNS)


def call_rejects(lines: DataFrame) -> DataFrame:
    """Call lines set aside, with reason ``short``, ``bad_start`` or ``bad_end``."""
    return rejected_rows(parse_calls(lines))


def long_distance(calls: DataFrame, flag: str = LONG_DISTANCE) -> DataFrame:
    """Valid calls whose flag is exactly ``flag``."""
    return filter_equals(calls, "flag", flag)


def caller_flagged_minutes(lines: DataFrame, flag: str = LONG_DISTANCE) -> DataFrame:
    """``caller, total_minutes, n_calls`` over long-distance calls, with no threshold."""
    return long_distance(ingest_calls(lines), flag).groupBy("caller").agg(
        F.sum("minutes").alias("total_minutes"), F.count(F.lit(1)).alias("n_calls"))


def heavy_callers(lines: DataFrame, flag: str = LONG_DISTANCE,
                  min_minutes: int = HEAVY_MINUTES) -> DataFrame:
    """``caller, total_minutes`` for callers whose long-distance minutes reach ``min_minutes``.

    The threshold applies once, to the final sum, so the result does not depend on how the
    input is split.
    """
    totals = long_distance(ingest_calls(lines), flag).groupBy("caller").agg(
        F.sum("minutes").alias("total_minutes"))
    return having_at_least(totals, "total_minutes", min_minutes)


def heavy_callers_legacy(lines: DataFrame, flag: str = LONG_DISTANCE,
                         min_minutes: int = HEAVY_MINUTES) -> DataFrame:
    """``caller, total_minutes`` as the legacy heavy-caller report computed them.

    The legacy report applied the threshold inside its combine step too, once per input split,
    so a caller's partial sum under the threshold in one split was lost. Here a split is a
    delivered file: per-file partial sums below ``min_minutes`` are dropped before the final
    sum, which is thresholded again.
    """
    partial = long_distance(ingest_calls(lines), flag).groupBy("file", "caller").agg(
        F.sum("minutes").alias("partial_minutes"))
    kept = partial.where(F.col("partial_minutes") >= min_minutes)
    totals = kept.groupBy("caller").agg(F.sum("partial_minutes").alias("total_minutes"))
    return totals.where(F.col("total_minutes") >= min_minutes)


def daily_heavy_callers(lines: DataFrame, flag: str = LONG_DISTANCE,
                        min_minutes: int = HEAVY_MINUTES) -> DataFrame:
    """``caller, day, total_minutes`` where one UTC start day's long-distance minutes reach 60."""
    calls = long_distance(ingest_calls(lines), flag).withColumn("day", utc_date_of("start_ts"))
    totals = calls.groupBy("caller", "day").agg(F.sum("minutes").alias("total_minutes"))
    return totals.where(F.col("total_minutes") >= min_minutes)


def caller_peak_hours(lines: DataFrame, flag: str = LONG_DISTANCE) -> DataFrame:
    """``caller, hour, n_calls, total_minutes`` of long-distance calls by UTC hour of day (0-23)
    of their start."""
    calls = long_distance(ingest_calls(lines), flag).withColumn(
        "hour", F.pmod(F.floor(F.unix_seconds("start_ts") / F.lit(3600)), F.lit(24)).cast("int"))
    return calls.groupBy("caller", "hour").agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("minutes").alias("total_minutes"))


def call_minutes_by_flag(lines: DataFrame) -> DataFrame:
    """``flag, n_calls, total_minutes`` per raw flag text."""
    return ingest_calls(lines).groupBy("flag").agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("minutes").alias("total_minutes"))


def calls_per_caller(lines: DataFrame, flag: str = LONG_DISTANCE) -> DataFrame:
    """``caller, n_calls, n_long_distance``: valid calls per caller and how many are flagged."""
    return ingest_calls(lines).groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(F.col("flag") == F.lit(flag)).alias("n_long_distance"))


def caller_callee_pairs(lines: DataFrame, flag: str = LONG_DISTANCE) -> DataFrame:
    """``caller, callee, n_calls, total_minutes, n_long_distance`` per ordered pair."""
    return ingest_calls(lines).groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum("minutes").alias("total_minutes"),
        F.count_if(F.col("flag") == F.lit(flag)).alias("n_long_distance"))


def long_distance_calls(lines: DataFrame, flag: str = LONG_DISTANCE) -> DataFrame:
    """``file, line_no, line, caller`` for lines with 5+ fields and flag exactly ``flag``.

    Times are not checked here.
    """
    parsed = with_fields(lines.select("file", "line_no", "line"))
    kept = parsed.where((n_fields("_f") >= 5) & (field("_f", 4) == F.lit(flag)))
    return kept.select("file", "line_no", "line", field("_f", 0).alias("caller"))


def approx_distinct_callers_daily(lines: DataFrame,
                                  lg_entries: int = DISTINCT_LG_ENTRIES) -> DataFrame:
    """``day, distinct_callers``: theta-sketch estimate of distinct callers per UTC start day.

    Exact up to ``2 ** lg_entries`` callers a day, about 0.8 % relative error beyond.
    """
    calls = ingest_calls(lines).withColumn("day", utc_date_of("start_ts"))
    sketch = F.theta_sketch_agg("caller", lg_entries)
    return calls.groupBy("day").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("distinct_callers"))


def call_links(lines: DataFrame) -> DataFrame:
    """``src, dst`` for every line with non-empty fields 0 and 1, whatever its times or flag."""
    parsed = with_fields(lines.select("line")).select(field("_f", 0).alias("src"),
                                                      field("_f", 1).alias("dst"))
    return parsed.where((F.length("src") > 0) & (F.length("dst") > 0))


def call_graph_components(lines: DataFrame) -> DataFrame:
    """``number, component, component_size`` over the undirected call graph.

    ``component`` is the smallest number (by bytes) connected to ``number`` by a chain of calls.
    """
    return connected_components(call_links(lines), "src", "dst").select(
        F.col("node").alias("number"), "component", "component_size")


def call_graph_rank(lines: DataFrame) -> DataFrame:
    """``number, rank``: importance of each phone number in the directed call graph (PageRank)."""
    return page_ranks(call_links(lines), "src", "dst").select(F.col("node").alias("number"), "rank")


def call_triangles(lines: DataFrame) -> DataFrame:
    """``number, n_contacts, n_triangles, clustering``: how closely a number's contacts are linked."""
    return triangle_counts(call_links(lines), "src", "dst").withColumnRenamed("node", "number")


def peak_concurrent_calls(lines: DataFrame) -> DataFrame:
    """``hour_start, peak_calls, peak_at``: most calls in progress at one moment of each UTC hour.

    A call is in progress from its start up to, but not including, its end, and calls begun in
    earlier hours count. Hours in which no call starts have no row. Lines loaded twice count once.

    Calls are turned into changes per second. The calls still open when an hour begins are a running
    total over hours, and within an hour at most 3600 changes are added up, so the work per task
    does not grow with the number of calls.
    """
    calls = (valid_rows(parse_calls(lines), ["file", "line_no", "start_ts", "end_ts"])
             .where("end_ts > start_ts").dropDuplicates(["file", "line_no"])
             .select(F.unix_seconds("start_ts").alias("start"), F.unix_seconds("end_ts").alias("end")))

    def hour_of(second):
        return second - F.pmod(second, F.lit(3600))

    def change(second, opened: int, started: int):
        return F.struct(second.alias("second"), F.lit(opened).alias("opened"),
                        F.lit(started).alias("started"))

    # The hour's first second has a row too, since the peak may be what earlier hours left open.
    start = F.col("start")
    changes = stored(calls.select(F.inline(F.array(
        change(start, 1, 1), change(F.col("end"), -1, 0), change(hour_of(start), 0, 0))))
        .groupBy("second").agg(F.sum("opened").alias("opened"), F.sum("started").alias("started"))
        .withColumn("hour", hour_of(F.col("second"))), "changes")
    hours = running_totals(changes.groupBy("hour").agg(
        F.sum("opened").alias("hour_opened"), F.sum("started").alias("hour_started")),
        [F.col("hour")], {"open_after": "hour_opened"})
    busy = hours.where("hour_started > 0").select(
        "hour", (F.col("open_after") - F.col("hour_opened")).alias("open_before"))
    so_far = F.sum("opened").over(Window.partitionBy("hour").orderBy("second"))
    moments = changes.join(busy, "hour").select(
        "hour", "second", (F.col("open_before") + so_far).alias("in_progress"))
    peak = F.max(F.struct("in_progress", (-F.col("second")).alias("earliest")))
    return moments.groupBy("hour").agg(peak.alias("peak")).select(
        F.timestamp_seconds("hour").alias("hour_start"),
        F.col("peak.in_progress").alias("peak_calls"),
        F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_at"))
