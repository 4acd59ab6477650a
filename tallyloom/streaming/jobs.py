"""Streaming versions of the jobs.

Every ``run_*`` function reads line files arriving in ``source`` (Parquet line tables), keeps its
progress and state in ``checkpoint`` and maintains its result under ``result``; ``read_*`` returns
the current result. A run processes everything that has arrived, in arrival order and in
micro-batches of at most ``files_per_batch`` files, then stops; running again later picks up
only the files that arrived since. No watermark is set, so late lines are always counted: the
state keeps one row per key, spread over the state store's partitions.

Running totals use Spark's streaming aggregation in update mode: the state store holds the
totals and each micro-batch appends only the totals that changed, with its batch id, so its cost
follows its own input rather than the size of the result. Reading takes each key's latest row. A
batch replayed after a failure appends the same rows with the same id, which changes nothing.
Ingestion jobs drop repeated ``(file, line_no)`` positions with streaming deduplication and write
through Spark's Parquet sink, which takes every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tallyloom.functions.tokens import tokens
from tallyloom.functions.values import CONTROLS, utc_date_of
from tallyloom.operators.lookups import LookupSpec, lookup_fields
from tallyloom.operators.validate import REJECT_COLUMNS
from tallyloom.plans import calls, employees, retail, speed, stocks
from tallyloom.plans.records import parse_calls, parse_quotes, parse_sales, parse_speed_readings
from tallyloom.session import STATE_CONF, session_settings
from tallyloom.sources.tables import LINE_SCHEMA

# Enough that a backlog of many files takes few micro-batches; each batch has a fixed cost.
FILES_PER_BATCH = 1000

# The number is fixed for a checkpoint's lifetime, so a small cluster leaves room to grow.
MIN_STATE_PARTITIONS = 32


def read_line_stream(spark: SparkSession, source: str,
                     files_per_batch: int = FILES_PER_BATCH, fmt: str = "parquet") -> DataFrame:
    """A stream of line-table rows from files arriving under ``source``.

    ``fmt="parquet"`` reads line tables. ``fmt="text"`` reads plain text files, one row per
    ``\n``-terminated line with its file path; a stream has no line numbers, so ``line_no`` and
    ``loaded_at`` are null, which suits the running totals but not the jobs that order or
    deduplicate by position.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "text":
        return reader.option("lineSep", "\n").text(source).select(
            F.col("_metadata.file_path").alias("file"), F.lit(None).cast("long").alias("line_no"),
            F.col("value").alias("line"), F.lit(None).cast("timestamp").alias("loaded_at"))
    return reader.schema(LINE_SCHEMA).parquet(source)


@dataclass(frozen=True)
class RunningAggregate:
    """A streaming aggregation and how its state becomes the result table.

    ``state`` is the streaming aggregation; ``flat`` turns its updated rows into flat
    ``keys`` plus values (``flat_schema``); ``finish`` turns the current flat rows into the
    result (``schema``).
    """

    state: Callable[[DataFrame], DataFrame]
    keys: list[str]
    flat_schema: T.StructType
    schema: T.StructType
    flat: Callable[[DataFrame], DataFrame] = lambda rows: rows
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def _state_partitions(spark: SparkSession) -> int:
    """Partitions for the state of a new streaming query: a few per core, at most the session's.

    Each one is opened, committed and synced in every micro-batch, and those on an executor share its
    memory for state. A batch query's shuffle can have far more partitions than that allows: their
    write buffers then shrink until every update waits for small files to be merged.
    """
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")),
               max(MIN_STATE_PARTITIONS, 3 * spark.sparkContext.defaultParallelism))


def _take_arrived(spark: SparkSession, writers: dict[str, DataStreamWriter]) -> None:
    """Run streaming queries, by checkpoint, side by side over what has arrived, then stop.

    Their state is kept on disk whatever the session is set to: the default store holds every key in
    executor memory. A query takes its settings when it starts, and an existing checkpoint
    keeps the store and the partitions it began with.
    """
    conf = STATE_CONF | {"spark.sql.shuffle.partitions": str(_state_partitions(spark))}
    queries = []
    try:
        with session_settings(spark, conf):
            for checkpoint, writer in writers.items():
                queries.append(writer.option("checkpointLocation", checkpoint)
                               .trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        # When one fails, the others stop too; the next run resumes them.
        for query in queries:
            query.stop()


def _parquet_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Appends the rows that arrived since the last run to the Parquet table at ``path``."""
    return rows.writeStream.format("parquet").option("path", path)


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
          "date": T.DateType(), "timestamp": T.TimestampType(),
          "decimal(38,2)": T.DecimalType(38, 2), "decimal(12,2)": T.DecimalType(12, 2)}


def _schema(columns: str) -> T.StructType:
    """A struct from ``"name type, name type"`` with the few types the result tables use."""
    pairs = [c.strip().split(" ", 1) for c in columns.split(", ")]
    return T.StructType([T.StructField(n, _TYPES[t.strip()], True) for n, t in pairs])


# Running totals -------------------------------------------------------------------------------

WORD_COUNT = RunningAggregate(
    state=lambda lines: lines.select(F.explode(tokens("line")).alias("word"))
    .groupBy("word").agg(F.count(F.lit(1)).alias("n")),
    keys=["word"],
    flat_schema=_schema("word string, n bigint"),
    schema=_schema("word string, n bigint"))


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


HEAVY_CALLERS = RunningAggregate(
    state=lambda lines: _valid(parse_calls(lines)).where(F.col("flag") == calls.LONG_DISTANCE)
    .groupBy("caller").agg(F.sum("minutes").alias("total_minutes")),
    keys=["caller"],
    flat_schema=_schema("caller string, total_minutes bigint"),
    # Minutes can be negative, so a caller may also drop back below the threshold.
    finish=lambda rows: rows.where(F.col("total_minutes") >= calls.HEAVY_MINUTES),
    schema=_schema("caller string, total_minutes bigint"))

SPEEDING_PERCENT = RunningAggregate(
    state=lambda lines: _valid(parse_speed_readings(lines, CONTROLS)).groupBy("vehicle_id").agg(
        F.count_if((F.col("speed") > F.lit(speed.SPEED_LIMIT)) & ~F.isnan("speed")).alias("n_over"),
        F.count(F.lit(1)).alias("n_readings")),
    keys=["vehicle_id"],
    flat_schema=_schema("vehicle_id string, n_over bigint, n_readings bigint"),
    finish=lambda state: state.select(
        "vehicle_id", ((F.col("n_over") * 100).cast("double") / F.col("n_readings"))
        .alias("pct_over")),
    schema=_schema("vehicle_id string, pct_over double"))

STORE_DAILY_SALES = RunningAggregate(
    state=lambda lines: _valid(parse_sales(lines)).withColumn("sale_day", utc_date_of("sold_at"))
    .groupBy("store_id", "sale_day").agg(
        F.sum("qty_sold").alias("total_qty"),
        F.sum(F.col("qty_sold") * F.col("unit_price")).alias("total_sales")),
    keys=["store_id", "sale_day"],
    flat_schema=_schema("store_id string, sale_day date, total_qty bigint, "
                        "total_sales decimal(38,2)"),
    schema=_schema("store_id string, sale_day date, total_qty bigint, "
                   "total_sales decimal(38,2)"))

CALL_MINUTES_HOURLY = RunningAggregate(
    state=lambda lines: _valid(parse_calls(lines)).where(F.col("flag") == calls.LONG_DISTANCE)
    .groupBy(F.window("start_ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_calls"), F.sum("minutes").alias("total_minutes")),
    keys=["window_start"],
    flat=lambda state: state.select(F.col("window.start").alias("window_start"), "n_calls",
                                    "total_minutes"),
    flat_schema=_schema("window_start timestamp, n_calls bigint, total_minutes bigint"),
    schema=_schema("window_start timestamp, n_calls bigint, total_minutes bigint"))

SYMBOL_DAILY_VOLUME = RunningAggregate(
    state=lambda lines: _valid(parse_quotes(lines)).groupBy("symbol", "trade_day").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("n_quotes")),
    keys=["symbol", "trade_day"],
    flat_schema=_schema("symbol string, trade_day date, total_volume bigint, n_quotes bigint"),
    schema=_schema("symbol string, trade_day date, total_volume bigint, n_quotes bigint"))


def _latest_lookup(spec: LookupSpec) -> RunningAggregate:
    def state(lines: DataFrame) -> DataFrame:
        usable = lookup_fields(lines, spec).where(F.col("n_fields") >= spec.min_fields)
        payload = F.struct(spec.value_name, "file", "line_no")
        return usable.groupBy("key").agg(
            F.max_by(payload, F.struct("file", "line_no")).alias("_latest"))

    columns = _schema(f"key string, {spec.value_name} string, file string, line_no bigint")
    return RunningAggregate(
        state=state,
        keys=["key"],
        flat=lambda s: s.select("key", f"_latest.{spec.value_name}", "_latest.file",
                                "_latest.line_no"),
        flat_schema=columns,
        schema=columns)


SALARY_UPSERT = _latest_lookup(employees.SALARY)
STORE_MASTER_UPSERT = _latest_lookup(retail.STORE_MASTER)

RUNNING = {
    "word_count": WORD_COUNT,
    "heavy_callers": HEAVY_CALLERS,
    "speeding_percent": SPEEDING_PERCENT,
    "store_daily_sales": STORE_DAILY_SALES,
    "call_minutes_hourly": CALL_MINUTES_HOURLY,
    "symbol_daily_volume": SYMBOL_DAILY_VOLUME,
    "salary_upsert": SALARY_UPSERT,
    "store_master_upsert": STORE_MASTER_UPSERT,
}


def run_running_aggregate(spark: SparkSession, job: str, source: str, checkpoint: str,
                          result: str, files_per_batch: int = FILES_PER_BATCH,
                          fmt: str = "parquet") -> None:
    """Bring the result of the running job ``job`` (a key of ``RUNNING``) up to date.

    The lookup upserts order lines by position, so they need line tables (``fmt="parquet"``).
    """
    if fmt == "text" and job in ("salary_upsert", "store_master_upsert"):
        raise ValueError(f"{job} orders lines by position and needs line tables as input")
    spec = RUNNING[job]
    # An empty table, if there is none yet, so that it can be read before any line arrives.
    spark.createDataFrame([], _with_batch(spec.flat_schema)).write.mode("ignore").parquet(result)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        (spec.flat(batch).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(result))

    totals = spec.state(read_line_stream(spark, source, files_per_batch, fmt))
    _take_arrived(spark, {
        checkpoint: totals.writeStream.outputMode("update").foreachBatch(append_changes)})


def read_running_aggregate(spark: SparkSession, job: str, result: str) -> DataFrame:
    """The current result of the running job ``job``: the latest row of every key."""
    spec = RUNNING[job]
    rows = spark.read.schema(_with_batch(spec.flat_schema)).parquet(result)
    values = [c for c in spec.flat_schema.names if c not in spec.keys]
    latest = rows.groupBy(*spec.keys).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    current = spec.finish(latest.select(*spec.keys, "_latest.*"))
    return current.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def _set_aside_short(spark: SparkSession, source: str, checkpoint: str, rejects: str,
                     spec: LookupSpec, files_per_batch: int) -> None:
    short = (lookup_fields(read_line_stream(spark, source, files_per_batch), spec)
             .where(F.col("n_fields") < spec.min_fields)
             .dropDuplicates(["file", "line_no"])
             .select("file", "line_no", "line", F.lit("short").alias("reason")))
    _take_arrived(spark, {checkpoint: _parquet_writer(short, rejects)})


def run_lookup_upsert(spark: SparkSession, job: str, source: str, checkpoint: str,
                      result: str, rejects: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Merge arriving lookup lines into the current lookup table (``salary_upsert`` or
    ``store_master_upsert``); lines with too few fields go to ``rejects`` once each."""
    spec = employees.SALARY if job == "salary_upsert" else retail.STORE_MASTER
    run_running_aggregate(spark, job, source, f"{checkpoint.rstrip('/')}/table", result,
                          files_per_batch)
    _set_aside_short(spark, source, f"{checkpoint.rstrip('/')}/rejects", rejects, spec,
                     files_per_batch)


# Exactly-once ingestion -----------------------------------------------------------------------

@dataclass(frozen=True)
class Ingest:
    parse: Callable[[DataFrame], DataFrame]
    columns: list[str]
    schema: T.StructType


INGESTS = {
    "quotes": Ingest(parse_quotes, stocks.QUOTE_COLUMNS, _schema(
        "file string, line_no bigint, venue string, symbol string, trade_day date, "
        "volume bigint, loaded_at timestamp")),
    "pos": Ingest(parse_sales, retail.SALE_COLUMNS, _schema(
        "file string, line_no bigint, store_id string, item_id string, qty_sold bigint, "
        "unit_price decimal(12,2), sold_at timestamp, loaded_at timestamp")),
}

REJECT_SCHEMA = _schema("file string, line_no bigint, line string, reason string")


def run_incremental_ingest(spark: SparkSession, kind: str, source: str, checkpoint: str,
                           table: str, rejects: str,
                           files_per_batch: int = FILES_PER_BATCH) -> None:
    """Ingest newly arrived lines of ``kind`` (``quotes`` or ``pos``) exactly once per position.

    A ``(file, line_no)`` already seen in an earlier batch or run adds nothing, so a file loaded
    twice is ingested once. Valid rows go to ``table`` and rejects to ``rejects``, each with its own
    progress, so that each remembers only its own positions.
    """
    spec = INGESTS[kind]
    parsed = spec.parse(read_line_stream(spark, source, files_per_batch))
    outputs = {"table": (F.col("reason").isNull(), spec.columns, table),
               "rejects": (F.col("reason").isNotNull(), REJECT_COLUMNS, rejects)}
    _take_arrived(spark, {
        f"{checkpoint.rstrip('/')}/{name}": _parquet_writer(
            parsed.where(wanted).select(*columns).dropDuplicates(["file", "line_no"]), path)
        for name, (wanted, columns, path) in outputs.items()})


def read_ingested(spark: SparkSession, kind: str, table: str) -> DataFrame:
    """The typed table built by :func:`run_incremental_ingest`."""
    return spark.read.schema(INGESTS[kind].schema).parquet(table)


def read_ingest_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """The lines set aside by an ingestion or a lookup upsert, with the reason."""
    return spark.read.schema(REJECT_SCHEMA).parquet(rejects)
