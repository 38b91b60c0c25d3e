"""Row-by-row comparison of a Spark result with an expected result."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None) if v.tzinfo is None else v).tz_localize(None) \
            if v.tzinfo is not None else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _equal(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_equal(x, y, rel) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def rows(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: Sequence[str],
                     rel: float = 1e-9, columns: Sequence[str] | None = None) -> None:
    """Same key set, and equal values per key (floats within ``rel``)."""
    columns = list(columns or expected.columns)
    assert list(actual.columns)[: len(columns)] == columns or set(columns) <= set(actual.columns)
    a = {tuple(r[: len(key)]): r for r in rows(actual, list(key) + [c for c in columns if c not in key])}
    e = {tuple(r[: len(key)]): r for r in rows(expected, list(key) + [c for c in columns if c not in key])}
    assert len(a) == len(actual), "duplicate keys in the result"
    assert len(e) == len(expected), "duplicate keys in the expected rows"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    bad = [(k, a[k], e[k]) for k in e if not _equal(list(a[k]), list(e[k]), rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
