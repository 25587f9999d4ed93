"""Multiset comparison of result rows, tolerant to float rounding."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return (2, "nan") if math.isnan(f) else (3, round(f, 6))
    if isinstance(v, datetime.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (5, v.isoformat())
    return (6, str(v))


def assert_same_rows(actual, expected, context: str = "") -> None:
    a = sorted(tuple(_norm(v) for v in r) for r in actual)
    b = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(a) == len(b), f"{context}: {len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        if x == y:
            continue
        for p, q in zip(x, y):
            assert p == q or (p[0] == q[0] == 3 and abs(p[1] - q[1]) <= 1e-6 * max(1.0, abs(q[1]))), \
                f"{context}: row {x} differs from {y}"
