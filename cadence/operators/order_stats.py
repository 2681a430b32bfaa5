"""Exact order statistics without a global sort.

The input is a weighted histogram: one row per distinct value of a group (a
feature, say) with the number of rows holding it. A target is a 0-based
position in the group's sorted multiset of values. Each target keeps a value
window ``(lo, hi]`` known to hold it and its rank inside the window. A pass
asks ``percentile_approx`` for pivots that split the window's distinct values
evenly, counts exactly the weight at or below each pivot, and keeps the one
slice that holds the rank. Only when a window holds at most ``max_collect``
distinct values are its rows brought to the driver, already sorted by value.

Heavy duplicates cost nothing extra: a value holding a third of all rows is
one histogram row. Correctness does not rest on the approximation; it only
decides how many passes are needed (a handful even for very large inputs).
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.buckets import range_bucket


@dataclass
class _Target:
    group: Hashable
    position: int
    rank: int
    lo: float | None = None
    hi: float | None = None
    distinct: int = 0
    weight: int = 0


def _in_window(group_col: str, value_col: str, t: _Target):
    cond = F.col(group_col) == F.lit(t.group)
    if t.lo is not None:
        cond = cond & (F.col(value_col) > F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (F.col(value_col) <= F.lit(t.hi))
    return cond


def weighted_order_statistics(
    hist: DataFrame,
    group_col: str,
    value_col: str,
    weight_col: str,
    targets: Mapping[Hashable, Sequence[int]],
    *,
    max_collect: int = 5_000,
    fanout: int = 64,
    accuracy: int = 1_000,
    max_passes: int = 64,
    totals: Mapping[Hashable, tuple[int, int]] | None = None,
) -> dict[tuple[Hashable, int], float]:
    """Value at each 0-based sorted position of each group.

    ``hist`` must hold each (group, value) at most once with a positive weight.
    Positions outside a group's total weight are left out of the result.
    ``totals`` may give each group's (distinct values, weight) when known.
    """
    totals = totals or {
        r["g"]: (int(r["d"]), int(r["w"]))
        for r in hist.groupBy(F.col(group_col).alias("g"))
        .agg(F.count(F.lit(1)).alias("d"), F.sum(weight_col).alias("w"))
        .collect()
    }
    pending: list[_Target] = []
    for group, positions in targets.items():
        if group not in totals:
            continue
        d, w = totals[group]
        for p in positions:
            if 0 <= p < w:
                pending.append(_Target(group, int(p), int(p), None, None, d, w))

    result: dict[tuple[Hashable, int], float] = {}
    fractions = [i / fanout for i in range(1, fanout)]
    for _ in range(max_passes):
        if not pending:
            return result
        ready = [t for t in pending if t.distinct <= max_collect]
        if ready:
            cond = None
            for t in ready:
                c = _in_window(group_col, value_col, t)
                cond = c if cond is None else cond | c
            by_group: dict[Hashable, list[tuple[float, int]]] = {}
            for g, v, w in (
                hist.filter(cond)
                .select(F.col(group_col).alias("g"), F.col(value_col).alias("v"), F.col(weight_col).alias("w"))
                .collect()
            ):
                by_group.setdefault(g, []).append((v, w))
            for vals in by_group.values():
                vals.sort()
            for t in ready:
                window = [
                    (v, w)
                    for v, w in by_group.get(t.group, [])
                    if (t.lo is None or v > t.lo) and (t.hi is None or v <= t.hi)
                ]
                seen = 0
                for v, w in window:
                    seen += w
                    if seen > t.rank:
                        result[(t.group, t.position)] = v
                        break
            pending = [t for t in pending if t.distinct > max_collect]
            if not pending:
                return result

        # Targets of a group share their window until pivots part them.
        windows = {(t.group, t.lo, t.hi): t for t in pending}
        inside = [_in_window(group_col, value_col, t) for t in windows.values()]
        pivot_row = hist.agg(
            *[F.percentile_approx(F.when(c, F.col(value_col)), fractions, accuracy).alias(f"p{i}") for i, c in enumerate(inside)]
        ).collect()[0]
        cuts_of = {key: sorted(set(pivot_row[f"p{i}"] or [])) for i, key in enumerate(windows)}
        # One row per (window, slice) a histogram row falls in; slices are cut at the pivots.
        tagged = F.array(
            *[
                F.when(c, F.struct(F.lit(i).alias("t"), range_bucket(value_col, cuts).alias("b")))
                for i, (c, cuts) in enumerate(zip(inside, cuts_of.values()))
            ]
        )
        sliced = (
            hist.select(F.explode(F.filter(tagged, lambda e: e.isNotNull())).alias("e"), F.col(weight_col).alias("w"))
            .groupBy(F.col("e.t").alias("t"), F.col("e.b").alias("b"))
            .agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("d"))
            .collect()
        )
        slices: dict[tuple, dict[int, tuple[int, int]]] = {key: {} for key in windows}
        for r in sliced:
            slices[list(windows)[r["t"]]][int(r["b"])] = (int(r["w"]), int(r["d"]))

        advanced: list[_Target] = []
        for t in pending:
            window = (t.group, t.lo, t.hi)
            cuts = cuts_of[window]
            seen_w = 0
            nxt = None
            for b in range(len(cuts) + 1):
                w_b, d_b = slices[window].get(b, (0, 0))
                if seen_w + w_b > t.rank:
                    lo = t.lo if b == 0 else cuts[b - 1]
                    hi = t.hi if b == len(cuts) else cuts[b]
                    nxt = _Target(t.group, t.position, t.rank - seen_w, lo, hi, d_b, w_b)
                    break
                seen_w += w_b
            if nxt is None:
                raise RuntimeError("order statistic lies outside its window")
            if nxt.distinct >= t.distinct and nxt.distinct > max_collect:
                raise RuntimeError("order statistic search made no progress")
            advanced.append(nxt)
        pending = advanced
    raise RuntimeError("order statistic search did not finish")
