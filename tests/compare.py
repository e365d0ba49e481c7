"""Comparing a Spark job's rows with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def norm(v):
    """A hashable, order-insensitive-to-representation form of one value."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp | dt.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(norm(x) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None))


def spark_rows(df) -> pd.DataFrame:
    """Collect a Spark result as pandas, keeping nested values as Python objects."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=df.columns)


def _coarse(v):
    """A sort key that is stable under small floating-point differences."""
    if isinstance(v, float):
        return ("f", float(f"{v:.3g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(rel * max(abs(a), abs(b)), 1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(actual: pd.DataFrame, expected: pd.DataFrame, limit: int = 5, rel: float = 1e-6) -> str | None:
    """None when both frames hold the same multiset of rows on the same columns (floats equal
    within a relative tolerance), else a report."""
    if sorted(actual.columns) != sorted(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    cols = list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    if a == e:
        return None
    extra = sorted((a - e).elements(), key=_coarse)
    missing = sorted((e - a).elements(), key=_coarse)
    if len(extra) == len(missing) and all(_close(x, y, rel) for x, y in zip(extra, missing)):
        return None
    extra = extra[:limit]
    missing = missing[:limit]
    return (
        f"rows differ: actual {sum(a.values())} expected {sum(e.values())}\n"
        f"columns {cols}\nonly in actual: {extra}\nonly in expected: {missing}"
    )
