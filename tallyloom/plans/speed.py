"""Speeding statistics from speed readings.

A speed is compared as a 32-bit float, so ``65.000001`` rounds to 65 and is not over the limit.
NaN counts as a reading but never as an offence; infinities are ordinary values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once, field, with_fields
from tallyloom.functions.values import CONTROLS, strict_timestamp
from tallyloom.operators.aggregates import percent_over, percent_over_by_key
from tallyloom.operators.validate import rejected_rows, valid_rows
from tallyloom.plans.records import parse_speed_readings

READING_COLUMNS = ["file", "line_no", "vehicle_id", "speed", "reading_ts", "camera_id",
                   "loaded_at"]

SPEED_LIMIT = 65
# A pause of this length ends a trip.
PAUSE_MINUTES = 30
# Rank error at most n / QUANTILE_ACCURACY: a tenth of the 1 % the report allows.
QUANTILE_ACCURACY = 1_000


def ingest_speed_readings(lines: DataFrame) -> DataFrame:
    """Typed readings with provenance: one row per valid line, repeats included."""
    return valid_rows(parse_speed_readings(lines), READING_COLUMNS)


def speed_rejects(lines: DataFrame) -> DataFrame:
    """Speed lines set aside, with reason ``short`` or ``bad_speed``."""
    return rejected_rows(parse_speed_readings(lines))


def speeding_percent(lines: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """``vehicle_id, pct_over``: share of readings strictly above ``limit``, 0 to 100.

    A speed may be surrounded by spaces and control characters, such as a carriage return.
    """
    readings = valid_rows(parse_speed_readings(lines, padding=CONTROLS))
    return percent_over_by_key(readings, "vehicle_id", "speed", limit)


def camera_trips(lines: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``vehicle_id, started_at, ended_at, n_readings, cameras``: each vehicle's readings by trip.

    A reading ``pause_minutes`` or more after the one before it starts a new trip. A reading needs a
    vehicle, a camera and a valid time; its speed is not looked at. ``cameras`` lists the readings'
    cameras in time order, those of the same second in byte order. Lines loaded twice count once:
    copies fall into the same trip, where a set takes each line once.
    """
    times = computed_once(with_fields(lines.select("file", "line_no", "line")),
                          {"at": strict_timestamp(field("_f", 2))})
    readings = times.select(
        field("_f", 0).alias("vehicle_id"), "at",
        F.struct("at", field("_f", 3).alias("camera"), "file", "line_no").alias("reading")).where(
        "vehicle_id != '' AND reading.camera != '' AND at IS NOT NULL")
    # Times are whole seconds, so a gap half a second short of the pause separates exactly.
    gap = F.session_window("at", f"{pause_minutes * 60_000 - 500} milliseconds")
    trips = readings.groupBy("vehicle_id", gap).agg(
        F.sort_array(F.collect_set("reading")).alias("readings"))
    return trips.select(
        "vehicle_id", F.get("readings", F.lit(0))["at"].alias("started_at"),
        F.element_at("readings", -1)["at"].alias("ended_at"),
        F.size("readings").cast("long").alias("n_readings"),
        F.col("readings.camera").alias("cameras"))


def speeding_percent_by_camera(lines: DataFrame, limit: float = SPEED_LIMIT) -> DataFrame:
    """``camera_id, n_readings, pct_over`` per camera; lines without a camera form one group."""
    return ingest_speed_readings(lines).groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("n_readings"), percent_over("speed", limit).alias("pct_over"))


def vehicle_max_speed(lines: DataFrame) -> DataFrame:
    """``vehicle_id, max_speed, n_readings``; the maximum ignores NaN (null if all are NaN)."""
    speed = F.col("speed")
    return ingest_speed_readings(lines).groupBy("vehicle_id").agg(
        F.max(F.when(~F.isnan(speed), speed)).alias("max_speed"),
        F.count(F.lit(1)).alias("n_readings"))


def approx_speed_p95(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``vehicle_id, n_readings, p95_speed`` over readings that are not NaN."""
    readings = ingest_speed_readings(lines).where(~F.isnan("speed"))
    return readings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("speed", 0.95, accuracy).alias("p95_speed"))
