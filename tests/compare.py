"""Multiset comparison of Spark rows with expected tuples, floats compared loosely."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def same_rows(actual, expected) -> tuple[bool, str]:
    a = Counter(tuple(_norm(v) for v in row) for row in actual)
    e = Counter(tuple(_norm(v) for v in row) for row in expected)
    if a == e:
        return True, ""
    extra = list((a - e).elements())[:5]
    missing = list((e - a).elements())[:5]
    return False, f"{sum(a.values())} rows vs {sum(e.values())} expected; extra {extra}; missing {missing}"


def assert_same(actual, expected):
    ok, msg = same_rows(actual, expected)
    assert ok, msg
