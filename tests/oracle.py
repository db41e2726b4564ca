"""Compare a Spark result with the same question asked of DuckDB over the raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "policy", "claim", "policy_prediction", "fold_score", "store_sales", "store_sales_future", "store_info",
    "store_traffic", "oil_price", "holiday_events", "demand_forecast",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _key_value(v):
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "date") and callable(v.date) and not isinstance(v, str):
        return v.date()
    return v


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql: str, key: list[str], rel: float = 1e-6, columns: list[str] | None = None):
    """Rows of the Spark frame and the SQL result must match by key, column by column."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"oracle lacks columns {missing}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def keyf(r):
        return tuple(str(_key_value(_norm(r[k]))) for k in key)

    g = {keyf(r): r for r in got.to_dict("records")}
    w = {keyf(r): r for r in want.to_dict("records")}
    assert len(g) == len(got), "duplicate keys in the Spark result"
    assert set(g) == set(w), f"keys differ: {sorted(set(g) ^ set(w))[:5]}"
    bad = []
    for k, row in g.items():
        for c in columns:
            if not _close(row[c], w[k][c], rel):
                bad.append((k, c, row[c], w[k][c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
