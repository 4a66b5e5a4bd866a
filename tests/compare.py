"""Multiset comparison of Spark rows with expected Python rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return round(float(v), 6)
    return v


def rows_of(df, columns=None):
    columns = columns or df.columns
    return [tuple(canon(r[c]) for c in columns) for r in df.select(*[f"`{c}`" for c in columns]).collect()]


def expected_rows(dicts, columns):
    return [tuple(canon(d[c]) for c in columns) for d in dicts]


def assert_same(actual, expected, label=""):
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
