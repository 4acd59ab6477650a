"""Delimited text reports written to folders and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.fields import field, split_fields
from tallyloom.sources.sinks import write_report
from tallyloom.sources.text import read_text_lines

LOOKUP_REPORT_COLUMNS = ["key", "state", "file", "line_no"]


def text_report_roundtrip(spark: SparkSession, rows: DataFrame, folder: str,
                          columns: list[str] | None = None) -> DataFrame:
    """Write ``columns`` of ``rows`` as unquoted comma-separated lines into the new ``folder``
    and read them back, split the same way, with the input column types.

    Missing values are written as empty text. Writing fails if ``folder`` exists. Rows come back
    equal whenever no value holds a comma or a newline.
    """
    columns = columns or LOOKUP_REPORT_COLUMNS
    write_report(rows, folder, cols=columns, sep=",", null_text="")
    back = read_text_lines(spark, folder).select(split_fields("line").alias("_f"))
    types = {f.name: f.dataType for f in rows.schema.fields}
    return back.select(*[field("_f", i).try_cast(types[c]).alias(c) if types[c].typeName() != "string"
                         else F.coalesce(field("_f", i), F.lit("")).alias(c)
                         for i, c in enumerate(columns)])
