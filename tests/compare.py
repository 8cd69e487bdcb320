"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("production_facts", "kpi_facts", "holiday_calendar", "model_grid")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return _close(float(a), float(b), rel, abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    import datetime as dt
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _close(b, a)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")]

    def key(t):
        return tuple((x is None, str(type(x)), str(x) if not isinstance(x, (int, float)) else round(x, 6))
                     for x in t)

    return sorted(out, key=key)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-6):
    """Spark result equals the DuckDB statement's result as a multiset (floats with tolerance)."""
    cols = spark_df.columns
    got = spark_df.toPandas()
    exp = duck(data_dir, sql)
    assert list(exp.columns) == cols or set(exp.columns) == set(cols), (list(exp.columns), cols)
    g = rows_of(got, cols)
    e = rows_of(exp, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
