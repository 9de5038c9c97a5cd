"""Order-insensitive comparison of query results."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(pdf: pd.DataFrame, columns) -> list:
    out = [tuple(_norm(r[c]) for c in columns) for _, r in pdf.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(left: pd.DataFrame, right: pd.DataFrame):
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows(left, left.columns), rows(right, left.columns)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
