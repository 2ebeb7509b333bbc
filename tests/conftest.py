"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from inkpulse.session import build_session

TABLES = [
    "news",
    "behaviors",
    "article_vectors",
    "send_requests",
    "decisions",
    "bandit_rounds",
    "trial_outcomes",
    "campaign_plans",
    "desk_rules",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="inkpulse-ckpt-"))
    yield session
    session.stop()


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    if folder not in _duck_cache:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = os.path.join(folder, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[folder] = con
    return _duck_cache[folder]


def _norm_value(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm_value(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: _norm_value(x) for k, x in v.asDict().items()}
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol=1e-7) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], tol) for k in a)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        a2 = a.replace(tzinfo=None) if hasattr(a, "tzinfo") and a.tzinfo else a
        b2 = b.replace(tzinfo=None) if hasattr(b, "tzinfo") and b.tzinfo else b
        return a2 == b2
    return a == b


def rows_of_spark(df) -> list[dict]:
    return [{k: _norm_value(v) for k, v in r.asDict(recursive=True).items()} for r in df.collect()]


def rows_of_duck(con, sql) -> list[dict]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [{c: _norm_value(v) for c, v in zip(cols, row)} for row in cur.fetchall()]


def assert_same_rows(got: list[dict], want: list[dict], key: list[str] | None, tol=1e-7):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    if not got:
        return
    cols = list(want[0].keys())
    assert set(got[0].keys()) >= set(cols), f"columns {sorted(got[0])} lack some of {cols}"

    def sort_key(r):
        ks = key or cols
        return tuple((r[k] is None, str(r[k]) if not isinstance(r[k], (int, float)) else r[k]) for k in ks)

    got_s = sorted(got, key=sort_key)
    want_s = sorted(want, key=sort_key)
    for g, w in zip(got_s, want_s):
        for c in cols:
            assert _close(g[c], w[c], tol), f"column {c}: {g[c]!r} != {w[c]!r} in row {w}"
