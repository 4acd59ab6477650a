"""The core parsers against small pure-Python models of their rules, on random odd strings.

Every string here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import warnings
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from tallyloom.functions import (
    java_float,
    price_decimal,
    split_fields,
    strict_long,
    strict_timestamp,
    tokens,
)

ALPHABET = [",", ",", "a", "7", " ", "\t", "\r", "\f", "\u000b", "é", "\U0001f600", "-",
            "+", "0"]


def _strings(n=600, seed=17):
    rng = random.Random(seed)
    out = ["", ",", ",,,", "a,", ",a", "1,,2,,", "\r", "+", "-0", "9223372036854775808"]
    out += ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]
    return out


def split_model(line: str) -> list[str]:
    """Split at every comma, drop trailing empty fields; an empty line is one empty field."""
    if line == "":
        return [""]
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens_model(line: str) -> list[str]:
    return re.findall(r"[^ \t\n\r\f]+", line)


def long_model(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def test_parsers_match_their_models(spark):
    values = _strings()
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", split_fields("v").alias("f"), tokens("v").alias("t"),
                    strict_long(F.col("v")).alias("n")).collect()
    for row in got:
        assert row["f"] == split_model(row["v"]), repr(row["v"])
        assert row["t"] == tokens_model(row["v"]), repr(row["v"])
        assert row["n"] == long_model(row["v"]), repr(row["v"])


JAVA_FLOAT = re.compile(
    r"[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")


def float_model(text: str):
    """Java's float syntax, spaces trimmed, rounded to 32 bits."""
    core = text.strip(" ")
    if JAVA_FLOAT.fullmatch(core) is None:
        return None
    number = core.rstrip("fFdD") if core[-1:] in "fFdD" and "Infinity" not in core else core
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", RuntimeWarning)  # too large for 32 bits is infinity
        return float(np.float32(float(number)))


def test_float_parser_matches_its_model(spark):
    rng = random.Random(5)
    pieces = ["6", "5", ".", "0", "1", "e", "E", "-", "+", "f", "d", " ", "\t", "x", "NaN",
              "Infinity", "inf"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(800)]
    values += ["65.000001", "65.00000001", "65.1", " 80", "70f", "1e2", "0x41", "-NaN"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", java_float(F.col("v")).alias("x")).collect()
    for row in got:
        want = float_model(row["v"])
        if want is None or row["x"] is None:
            assert want is None and row["x"] is None, repr(row["v"])
        elif math.isnan(want):
            assert math.isnan(row["x"]), repr(row["v"])
        else:
            assert row["x"] == want, repr(row["v"])


def time_model(text: str):
    """Seconds since the epoch for an exact ``yyyy-MM-dd HH:mm:ss`` real UTC time, else None."""
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text) is None:
        return None
    try:
        when = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.UTC)
    except ValueError:
        return None
    return int(when.timestamp())


def test_time_parser_matches_its_model(spark):
    rng = random.Random(9)

    def part(width, top):
        n = rng.randint(0, top)
        return str(n).zfill(width) if rng.random() < 0.9 else str(n)

    values = [f"{rng.choice(['2016', '2015', '2000', '1900'])}-{part(2, 13)}-{part(2, 32)}"
              f"{rng.choice([' ', ' ', 'T'])}{part(2, 24)}:{part(2, 60)}:{part(2, 60)}"
              for _ in range(800)]
    values += ["2016-02-29 23:59:59", "2015-02-29 00:00:00", "2016-02-30 10:00:00", ""]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", F.unix_seconds(strict_timestamp(F.col("v"))).alias("s")).collect()
    for row in got:
        assert row["s"] == time_model(row["v"]), repr(row["v"])


def price_model(text: str):
    if re.fullmatch(r"[+-]?[0-9]{1,10}(\.[0-9]{1,2})?", text) is None:
        return None
    return Decimal(text).quantize(Decimal("0.01"))


def test_price_parser_matches_its_model(spark):
    rng = random.Random(21)
    pieces = ["1", "2", "0", "9", ".", ",", "$", "-", "+", " ", "5"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(800)]
    values += ["9999999999.99", "12345678901", "1.005", "5.", ".5", "$12.50"]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", price_decimal(F.col("v")).alias("p")).collect()
    for row in got:
        assert row["p"] == price_model(row["v"]), repr(row["v"])
