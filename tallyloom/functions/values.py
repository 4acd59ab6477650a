"""Strict parsing of raw text values into typed columns.

Every parser returns null for text it does not accept, so validity is ``parsed.isNotNull()``.
Patterns anchor with ``\\A`` and ``\\z``: Java's ``$`` also matches before a final carriage
return, which would let ``123\\r`` pass as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions._cols import as_col

# An optional sign, then ASCII digits only; the range check is the cast to 64 bits.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"

# Java's float syntax: an optional sign, then NaN, Infinity, or decimal digits with an optional
# exponent and an optional f/F/d/D suffix. Hexadecimal floats are not accepted.
FLOAT_PATTERN = (r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
                 r"(?:[eE][+-]?[0-9]+)?[fFdD]?)")
# Characters allowed around a number: spaces, or all that Java trims.
SPACES, CONTROLS = r"\x20", r"\x00-\x20"

# Exactly yyyy-MM-dd HH:mm:ss with two-digit parts.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A money amount: optional sign, 1 to 10 digits, optionally a point and 1 or 2 digits.
PRICE_PATTERN = r"\A[+-]?[0-9]{1,10}(?:\.[0-9]{1,2})?\z"
UNSIGNED_PRICE_PATTERN = r"\A[0-9]{1,10}(?:\.[0-9]{1,2})?\z"
PRICE_TYPE = "decimal(12,2)"

# A yyyy-MM-dd segment of a path, such as quotes/2016-03-04/part-000.csv.
FILE_DAY_PATTERN = r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|\z)"


def strict_long(c: Column | str) -> Column:
    """A signed 64-bit integer written as an optional sign and ASCII digits, else null."""
    c = as_col(c)
    return F.when(c.rlike(LONG_PATTERN), c.try_cast("long"))


def java_float(c: Column | str, padding: str = SPACES) -> Column:
    """A 32-bit float in Java's decimal syntax (NaN and infinities kept), else null.

    The number may stand between characters of the class ``padding``. The text is rounded once,
    straight to float, so ``65.000001`` becomes ``65.0``.
    """
    number = F.regexp_extract(as_col(c), rf"\A[{padding}]*({FLOAT_PATTERN})[{padding}]*\z", 1)
    return number.try_cast("float")


def strict_timestamp(c: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` time on a real calendar date, read as UTC, else null.

    The zone is part of the parsed text, so the result does not depend on the session time zone.
    """
    c = as_col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def strict_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` date that exists on the calendar, else null."""
    c = as_col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def price_decimal(c: Column | str, signed: bool = True) -> Column:
    """A price with at most two decimals as ``decimal(12,2)``, else null.

    A leading sign is accepted only if ``signed``.
    """
    c = as_col(c)
    return F.when(c.rlike(PRICE_PATTERN if signed else UNSIGNED_PRICE_PATTERN), c.try_cast(PRICE_TYPE))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``: elapsed seconds divided by 60, truncated toward
    zero, so 59 seconds is 0 and an end 90 seconds before the start is -1."""
    seconds = F.unix_seconds(as_col(end)) - F.unix_seconds(as_col(start))
    return F.when(seconds >= 0, F.floor(seconds / F.lit(60))).otherwise(
        F.ceil(seconds / F.lit(60))).cast("long")


def utc_date_of(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(as_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_hour_of(ts: Column | str) -> Column:
    """The start of the UTC clock hour holding a timestamp."""
    seconds = F.unix_seconds(as_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def file_day(file: Column | str) -> Column:
    """The date named by the ``yyyy-MM-dd`` folder of a delivered file's path, else null."""
    return strict_date(F.regexp_extract(as_col(file), FILE_DAY_PATTERN, 1))
