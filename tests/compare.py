"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from marketlens.sources.tables import TABLE_COLUMNS


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_COLUMNS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "year") and hasattr(b, "year"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, key: list[str], rel: float = 1e-9) -> int:
    got = spark_df.toPandas()
    want = duckdb_frame(data_dir, sql)
    columns = list(spark_df.columns)
    assert sorted(want.columns) == sorted(columns), (list(want.columns), columns)
    g = {tuple(r[columns.index(k)] for k in key): r for r in rows_of(got, columns)}
    w = {tuple(r[columns.index(k)] for k in key): r for r in rows_of(want, columns)}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert len(w) == len(want), "duplicate keys in the reference result"
    assert set(g) == set(w), (sorted(set(g) - set(w))[:5], sorted(set(w) - set(g))[:5])
    for k in g:
        for name, a, b in zip(columns, g[k], w[k]):
            assert _close(a, b, rel=rel), (k, name, a, b)
    return len(g)
