"""Record layouts: raw lines parsed by position into typed columns plus a reject ``reason``.

Each parser keeps ``file, line_no, line, loaded_at`` for provenance, adds the typed fields of its
layout and a ``reason`` that is null for a valid row. Positions count from 0.

| Layout          | Fields read                                             | Valid when                       |
| --------------- | ------------------------------------------------------- | -------------------------------- |
| daily quotes    | 0 venue, 1 symbol, 2 trade day, 7 volume                | 8+ fields, integer volume        |
| stock details   | 3 volume, 5 stock key                                   | 6+ fields, integer volume        |
| speed readings  | 0 vehicle, 1 speed, 2 reading time, 3 camera            | 2+ fields, speed a number        |
| call records    | 0 caller, 1 callee, 2 start, 3 end, 4 flag              | 5+ fields, start and end valid   |
| point of sale   | 0 store, 1 item, 2 quantity, 3 unit price, 4 sale time  | see :func:`parse_sales`          |
| roster          | 0 employee id                                           | always                           |
| employees       | 0 employee id, 2 department, 4 joining day              | 5 fields, real joining day       |
| pay             | 0 employee id, 1 amount, 2 effective day                | 3 fields, amount and day valid   |
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import computed_once, field, n_fields, with_fields
from tallyloom.functions.values import (
    SPACES,
    elapsed_minutes,
    java_float,
    price_decimal,
    strict_date,
    strict_long,
    strict_timestamp,
)
from tallyloom.operators.validate import first_failure

PROVENANCE = ["file", "line_no", "line", "loaded_at"]


def _split(lines: DataFrame) -> DataFrame:
    return with_fields(lines.select(*PROVENANCE))


def _typed(lines: DataFrame, columns: dict) -> DataFrame:
    """The split lines plus typed fields, each parsed once per row."""
    return computed_once(_split(lines), columns)


def _f(position: int):
    return field("_f", position)


def _nf():
    return n_fields("_f")


def parse_quotes(lines: DataFrame) -> DataFrame:
    """Daily quotes: ``venue, symbol, trade_day, volume``; rejects are ``short``, ``bad_volume``.

    Header lines are rejected because their volume field is not a number.
    """
    df = _typed(lines, {"volume": strict_long(_f(7))})
    reason = first_failure([("short", _nf() >= 8), ("bad_volume", F.col("volume").isNotNull())])
    return df.select(*PROVENANCE,
                     _f(0).alias("venue"), _f(1).alias("symbol"),
                     strict_date(_f(2)).alias("trade_day"), "volume",
                     reason.alias("reason"))


def parse_stock_details(lines: DataFrame) -> DataFrame:
    """Stock details: ``stock_key, volume``; rejects are ``short``, ``bad_volume``.

    The key is field 5 as written, so an empty field 5 followed by more fields is the key ''.
    """
    df = _typed(lines, {"volume": strict_long(_f(3))})
    reason = first_failure([("short", _nf() >= 6), ("bad_volume", F.col("volume").isNotNull())])
    return df.select(*PROVENANCE, _f(5).alias("stock_key"), "volume", reason.alias("reason"))


def parse_speed_readings(lines: DataFrame, padding: str = SPACES) -> DataFrame:
    """Speed readings: ``vehicle_id, speed, reading_ts, camera_id``; rejects ``short``,
    ``bad_speed``. The speed is a 32-bit float, NaN and infinities kept, and may stand between
    characters of the class ``padding``."""
    df = _typed(lines, {"speed": java_float(_f(1), padding)})
    reason = first_failure([("short", _nf() >= 2), ("bad_speed", F.col("speed").isNotNull())])
    return df.select(*PROVENANCE,
                     _f(0).alias("vehicle_id"), "speed",
                     strict_timestamp(_f(2)).alias("reading_ts"), _f(3).alias("camera_id"),
                     reason.alias("reason"))


def parse_calls(lines: DataFrame) -> DataFrame:
    """Call records: ``caller, callee, start_ts, end_ts, flag, minutes``; rejects ``short``,
    ``bad_start``, ``bad_end``.

    ``minutes`` is the call's length in seconds divided by 60, truncated toward zero, so it is
    negative when the end precedes the start. The flag stays raw text: only ``1`` is long distance.
    """
    df = _typed(lines, {"start_ts": strict_timestamp(_f(2)), "end_ts": strict_timestamp(_f(3))})
    reason = first_failure([("short", _nf() >= 5),
                            ("bad_start", F.col("start_ts").isNotNull()),
                            ("bad_end", F.col("end_ts").isNotNull())])
    minutes = elapsed_minutes("start_ts", "end_ts")
    return df.select(*PROVENANCE,
                     _f(0).alias("caller"), _f(1).alias("callee"), "start_ts", "end_ts",
                     _f(4).alias("flag"), minutes.alias("minutes"),
                     reason.alias("reason"))


def parse_sales(lines: DataFrame) -> DataFrame:
    """Point-of-sale lines priced: ``store_id, item_id, qty_sold, unit_price, sold_at``.

    Valid with 4+ fields, an integer quantity and a price of 1 to 10 digits with at most two
    decimals (``$5``, ``5.``, ``1.005`` and ``''`` are not prices). Rejects are ``short``,
    ``bad_qty``, ``bad_price``. ``sold_at`` is null unless field 4 is a valid time.
    """
    df = _typed(lines, {"qty_sold": strict_long(_f(2)), "unit_price": price_decimal(_f(3))})
    reason = first_failure([("short", _nf() >= 4),
                            ("bad_qty", F.col("qty_sold").isNotNull()),
                            ("bad_price", F.col("unit_price").isNotNull())])
    return df.select(*PROVENANCE,
                     _f(0).alias("store_id"), _f(1).alias("item_id"), "qty_sold", "unit_price",
                     strict_timestamp(_f(4)).alias("sold_at"), reason.alias("reason"))


def parse_quantities(lines: DataFrame) -> DataFrame:
    """Point-of-sale lines for quantity reports: ``store_id, item_id, qty_sold``.

    Valid with 3+ fields and an integer quantity; the price is not looked at. Rejects are
    ``short`` and ``bad_qty``.
    """
    df = _typed(lines, {"qty_sold": strict_long(_f(2))})
    reason = first_failure([("short", _nf() >= 3), ("bad_qty", F.col("qty_sold").isNotNull())])
    return df.select(*PROVENANCE, _f(0).alias("store_id"), _f(1).alias("item_id"), "qty_sold",
                     reason.alias("reason"))


def parse_roster(lines: DataFrame, key: str = "emp_id") -> DataFrame:
    """Any line keyed by its field 0 (``''`` when the line has no field 0)."""
    return _split(lines).select(*PROVENANCE, F.coalesce(_f(0), F.lit("")).alias(key))


def parse_employees(lines: DataFrame) -> DataFrame:
    """Employee lines for payroll: ``emp_id, dept, joined``; rejects ``fields``, ``bad_joined``.

    A line needs exactly 5 fields, since a name with a comma would shift the department.
    """
    df = _typed(lines, {"joined": strict_date(_f(4))})
    reason = first_failure([("fields", _nf() == 5), ("bad_joined", F.col("joined").isNotNull())])
    return df.select(*PROVENANCE, _f(0).alias("emp_id"), _f(2).alias("dept"), "joined",
                     reason.alias("reason"))


def parse_pay(lines: DataFrame) -> DataFrame:
    """Salary lines for payroll: ``emp_id, amount, effective_day``; rejects ``fields``,
    ``bad_amount``, ``bad_day``. A line needs exactly 3 fields, and an amount has no sign."""
    df = _typed(lines, {"amount": price_decimal(_f(1), signed=False),
                        "effective_day": strict_date(_f(2))})
    reason = first_failure([("fields", _nf() == 3), ("bad_amount", F.col("amount").isNotNull()),
                            ("bad_day", F.col("effective_day").isNotNull())])
    return df.select(*PROVENANCE, _f(0).alias("emp_id"), "amount", "effective_day",
                     reason.alias("reason"))
