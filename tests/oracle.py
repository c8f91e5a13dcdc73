"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("survey_docs", "station_readings", "station_backfill", "station_catalog", "archive_lines", "grid_weather",
          "susceptibility", "pest_catalog")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        sa, sb = str(a), str(b)
        if len(sa) == 10 or len(sb) == 10:
            return sa[:10] == sb[:10] and sa[10:].strip("0: ") == sb[10:].strip("0: ")
        return sa[:19] == sb[:19]
    return a == b


def assert_matches(spark_df, root: str, sql: str, key, tol: float = 1e-7) -> int:
    """Same rows by key and same values within ``tol`` (relative); returns the row count."""
    got = spark_df.toPandas()
    want = duck(root, sql)
    key = list(key)
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if len(got) == 0:
        return 0
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want[got.columns].sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            if not _same(a, b, tol):
                bad.append((c, i, a, b, {k: got[k][i] for k in key}))
                break
    assert not bad, f"mismatches: {bad[:5]}"
    return len(got)
