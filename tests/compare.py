"""Comparing Spark results with reference rows as multisets, with a float tolerance."""

from __future__ import annotations

import datetime
import math
from collections import Counter

REL_TOL = 1e-6
ABS_TOL = 1e-9


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (datetime.date,)):
        return float(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _key(row):
    # Sort key that tolerates mixed None / values and ignores float noise.
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return tuple(out)


def diff_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
              limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x} != {y}")
            if len(problems) >= limit:
                break
    if not problems and Counter(map(_key, a)) != Counter(map(_key, e)):
        problems.append("multisets differ")
    return problems
