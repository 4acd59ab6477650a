"""Setting malformed rows aside.

A parsed table carries a ``reason`` column: null for a valid row, else the name of the first check
the row fails. Valid and rejected rows are then two filters of the same plan, so together they
hold every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMNS = ["file", "line_no", "line", "reason"]


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition is not true, or null when all pass.

    A null condition counts as failed.
    """
    reason = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed,
                                                                                F.lit(name))
    return reason if reason is not None else F.lit(None).cast("string")


def valid_rows(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows that passed every check, without the ``reason`` column."""
    keep = parsed.where(F.col("reason").isNull())
    return keep.select(*(columns or [c for c in parsed.columns if c != "reason"]))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Rows that failed a check: ``file, line_no, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
