"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def _key(x):
    if x is None:
        return (2, 0.0, "")
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return (0, float(x), "")
    return (1, 0.0, str(x))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([tuple(r) for r in rows], columns=cols, dtype=object)
    return cols, _rows(pdf)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    data = res.fetchall()
    pdf = pd.DataFrame(data, columns=cols, dtype=object)
    return cols, _rows(pdf)


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def assert_same(df, con, sql: str, float_tol: float = 1e-6) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        for x, y, c in zip(a, b, s_cols):
            if _num(x) and _num(y):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), f"{c}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {a} vs {b}"
