"""Compare a Spark result with a DuckDB reference query, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    out = []
    idx = [names.index(c) for c in cols]
    for r in rel.fetchall():
        out.append(tuple(_norm(r[i]) for i in idx))
    return out


def _close(a, b):
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return False


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same(df, con, sql, expected_columns=None):
    cols, got = spark_rows(df)
    if expected_columns is not None:
        assert cols == list(expected_columns), f"columns {cols} != {list(expected_columns)}"
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got_s, want_s) if not _close(g, w)]
    if bad:
        # Fall back to multiset matching on rounded values for float noise in sort keys.
        remaining = list(want_s)
        unmatched = []
        for g in got_s:
            for i, w in enumerate(remaining):
                if _close(g, w):
                    remaining.pop(i)
                    break
            else:
                unmatched.append(g)
        assert not unmatched, (f"{len(unmatched)} rows differ; first: {unmatched[:3]}; "
                               f"reference has e.g. {remaining[:3]}")
