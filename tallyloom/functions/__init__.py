"""Column expressions shared by every job. All are built from Spark built-in functions."""

from tallyloom.functions.fields import (
    computed_once,
    field,
    n_fields,
    project_positions,
    split_fields,
    with_fields,
)
from tallyloom.functions.render import render_delimited
from tallyloom.functions.tokens import TOKEN_PATTERN, tokens
from tallyloom.functions.values import (
    elapsed_minutes,
    file_day,
    java_float,
    price_decimal,
    strict_date,
    strict_long,
    strict_timestamp,
    utc_date_of,
    utc_hour_of,
)

__all__ = [
    "TOKEN_PATTERN",
    "computed_once",
    "elapsed_minutes",
    "field",
    "file_day",
    "java_float",
    "n_fields",
    "price_decimal",
    "project_positions",
    "render_delimited",
    "split_fields",
    "strict_date",
    "strict_long",
    "strict_timestamp",
    "tokens",
    "utc_date_of",
    "utc_hour_of",
    "with_fields",
]
