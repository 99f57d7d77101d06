"""Helpers to compare query results as multisets of normalized rows.

Used by the test suite to check Spark jobs against reference SQL run on
DuckDB: floats are compared to 9 significant digits, NaN is a token of its
own, and decimals, dates and timestamps are compared by value.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalize_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    return v


def normalize_rows(rows) -> list[tuple]:
    return [tuple(normalize_value(v) for v in row) for row in rows]


def multiset_diff(left, right, limit: int = 5):
    """Rows only on the left and only on the right (up to ``limit`` each)."""
    a, b = Counter(normalize_rows(left)), Counter(normalize_rows(right))
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
