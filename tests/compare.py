"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

from tallyloom.sources.tables import table_path


def _cell(v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "NULL" if not isinstance(v, float) else "NULL/NaN"
    if isinstance(v, (np.floating, float)):
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return f"{float(v):.9g}"
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return str(int(v))
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "NaN"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    return repr(v)


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False)]
    return sorted(rows)


def duckdb_result(sql: str, root: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame([list(r) for r in cur.fetchall()], columns=columns, dtype=object)


def spark_result(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([list(r) for r in rows], columns=df.columns, dtype=object)


def assert_same(spark_df, sql: str, root: str, tables: list[str]) -> int:
    """Assert equal columns and equal multisets of rows; returns the row count."""
    expected = duckdb_result(sql, root, tables)
    actual = spark_result(spark_df)
    assert list(actual.columns) == list(expected.columns)
    a, e = canonical_rows(actual), canonical_rows(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only in result: {sorted(sa - se)[:5]}; "
            f"only expected: {sorted(se - sa)[:5]}")
    return len(a)
