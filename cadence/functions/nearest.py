"""Nearest-centre choice as plain CASE expressions.

Centres are few (three for songs), so they are inlined as literals and the
choice compiles into Spark's generated code: no join, no UDF, no shuffle.
Candidates are listed in priority order; a candidate wins when it is strictly
closer than every candidate before it and no farther than every one after
it, so ties go to the earlier candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pick(distances: list[Column], ids: list[int]) -> Column:
    if not ids:
        return F.lit(None).cast("int")
    if len(ids) == 1:
        return F.lit(ids[0])
    expr = None
    for i in range(len(ids) - 1):
        cond = None
        for j in range(len(ids)):
            if j == i:
                continue
            c = distances[i] < distances[j] if j < i else distances[i] <= distances[j]
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(ids[i])) if expr is None else expr.when(cond, F.lit(ids[i]))
    return expr.otherwise(F.lit(ids[-1]))


def nearest_1d(x: Column, centres: Sequence[tuple[int, float]]) -> Column:
    """Id of the centre with the least absolute difference to ``x``.

    ``centres`` is a sequence of ``(id, value)`` in priority order.
    """
    ids = [int(i) for i, _ in centres]
    d = [F.abs(x - F.lit(float(c))) for _, c in centres]
    return _pick(d, ids)


def nearest_2d(x: Column, y: Column, centres: Sequence[tuple[int, float, float]]) -> Column:
    """Id of the centre at the least Euclidean distance to ``(x, y)``.

    Squared distances are compared; the order is the same.
    """
    ids = [int(i) for i, _, _ in centres]
    d = []
    for _, cx, cy in centres:
        dx = x - F.lit(float(cx))
        dy = y - F.lit(float(cy))
        d.append(dx * dx + dy * dy)
    return _pick(d, ids)


def centre_value(cluster: Column, centres: Sequence[tuple[int, float]]) -> Column:
    """The centre value of a cluster id, as a CASE over the literal centres."""
    expr = None
    for i, c in centres:
        cond = cluster == F.lit(int(i))
        expr = F.when(cond, F.lit(float(c))) if expr is None else expr.when(cond, F.lit(float(c)))
    return expr if expr is not None else F.lit(None).cast("double")
