"""Text folders read as line tables.

``spark.read.text`` splits files into blocks read in parallel, so it does not know line numbers.
When they are needed, the lines are first written to the shared folder together with their block,
because Spark may cut the files into other blocks when it reads them again. The lines of every
block are then counted, and the blocks of one file are laid end to end, which gives each block's
first line number. That per-block table has one row per input split, far smaller than the data,
and is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.fields import with_fields
from tallyloom.operators.lookups import broadcast_if_small
from tallyloom.session import stored

# Most rows the per-block table may have for it to be broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_BLOCKS = 2_000_000


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   numbered: bool = False) -> DataFrame:
    """Headerless delimited records of any width: the line table plus ``fields``, the line split
    at every ``sep`` with no quoting or trimming and trailing empty fields dropped."""
    return with_fields(read_text_lines(spark, path, numbered), name="fields", sep=sep)


def read_text_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read text files under ``path`` (a file, folder or glob) as a line table.

    Lines end at ``\\n`` only, so a carriage return before it stays part of the line.
    ``line_no`` is the exact 1-based line number when ``numbered`` is true and null otherwise;
    ``loaded_at`` is always null.
    """
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    if not numbered:
        return raw.select("file", F.lit(None).cast("long").alias("line_no"), "line",
                          F.lit(None).cast("timestamp").alias("loaded_at"))
    raw = stored(raw, "lines")
    blocks = (raw.groupBy("file", "block_start")
              .agg(F.min("row_id").alias("first_row_id"), F.count("*").alias("n_lines")))
    by_file = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn(
        "first_line_no", F.coalesce(F.sum("n_lines").over(by_file), F.lit(0)) + 1)
    blocks = broadcast_if_small(blocks.select("file", "block_start", "first_row_id",
                                              "first_line_no"), MAX_BROADCAST_BLOCKS)
    numbered_rows = raw.join(blocks, ["file", "block_start"], "inner")
    return numbered_rows.select(
        "file",
        (F.col("first_line_no") + F.col("row_id") - F.col("first_row_id")).alias("line_no"),
        "line",
        F.lit(None).cast("timestamp").alias("loaded_at"))
