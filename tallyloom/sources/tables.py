"""Line tables: one row per delivered line, as Parquet.

Each table has the columns ``file`` (path of the delivered file), ``line_no`` (1-based position in
the file), ``line`` (the text without its newline) and ``loaded_at`` (load time of the file, null
for backfilled files). A file loaded twice leaves exact repeats of its rows; the same
``(file, line_no)`` never holds two different lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINE_COLUMNS = ["file", "line_no", "line", "loaded_at"]

LINE_SCHEMA = T.StructType([
    T.StructField("file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_line_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the line table ``name`` stored as ``<root>/<name>.parquet``.

    The schema is given, so planning does not open file footers to infer it.
    """
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(root, name))
