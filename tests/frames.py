"""Order-insensitive comparison of query results with reference results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if abs(v) < 2 ** 53 else v
    return v


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def diff_rows(got, expected, digits: int = 6, limit: int = 10) -> list[str]:
    """Differences between two row collections, ignoring order; decimals must be
    equal, floats are compared after rounding to ``digits`` places (relative for big values)."""
    g, e = normalized_rows(got, digits), normalized_rows(expected, digits)
    problems = []
    if len(g) != len(e):
        problems.append(f"row count {len(g)} != {len(e)}")
    for a, b in zip(g, e):
        if len(a) != len(b) or not all(_close(x, y, digits) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems


def _close(x, y, digits: int) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, Decimal) != isinstance(y, Decimal):
        x, y = float(x), float(y)
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=10 ** -(digits + 1) * 10, abs_tol=10 ** -digits)
    return x == y
