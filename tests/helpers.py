"""Comparison helpers for test results."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Order-insensitive equality of two row lists, floats compared with a tolerance."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"

    def key(r):
        return tuple((0, "") if v is None else (1, str(_norm(v))) for v in r)

    sa, sb = sorted(a, key=key), sorted(b, key=key)
    for x, y in zip(sa, sb):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"{x} vs {y}"
                    continue
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""
