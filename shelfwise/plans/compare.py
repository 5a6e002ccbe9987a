"""Comparing a Spark report with rows computed elsewhere (used by tests)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", v)


def _key(row):
    return tuple("" if v is None else str(v)[:12] if isinstance(v, float) else str(v) for v in row)


def _equal(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        if isinstance(a, Decimal) and isinstance(b, Decimal):
            return a == b
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def diff_rows(ours: list[tuple], theirs: list[tuple], key_columns: list[int] | None = None,
              rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Return descriptions of mismatches between two row lists (order ignored)."""
    problems = []
    if len(ours) != len(theirs):
        problems.append(f"row count {len(ours)} != {len(theirs)}")
    idx = key_columns
    if idx is None:
        a, b = sorted(ours, key=_key), sorted(theirs, key=_key)
    else:
        a = sorted(ours, key=lambda r: _key([r[i] for i in idx]))
        b = sorted(theirs, key=lambda r: _key([r[i] for i in idx]))
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if not _equal(x, y, rel, abs_tol):
                problems.append(f"column {i}: {x!r} != {y!r} in {ra!r}")
                break
        if len(problems) > 10:
            break
    return problems
