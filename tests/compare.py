"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    columns = df.columns
    return columns, rows_of([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(records, columns)


def assert_same_rows(left, right, what=""):
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    assert len(a) == len(b), f"{what}: {len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{what}: {x} != {y}"
