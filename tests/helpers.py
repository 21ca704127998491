"""Comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = set(re.findall(r"\b([a-z_]+)\b", sql))
    for f in os.listdir(folder):
        name = f[:-len(".parquet")] if f.endswith(".parquet") else None
        if name and name in names:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, sql: str, folder: str):
    cols, expected = duckdb_rows(sql, folder)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    a, b = norm_rows(got), norm_rows(expected)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
