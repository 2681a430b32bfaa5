"""Single-linkage clustering in one dimension, without all pairs.

Single linkage to k clusters equals cutting a minimum spanning tree at its
k-1 longest edges, and on a line that tree joins neighbouring distinct
values. So the clusters come from the k-1 widest gaps between sorted
distinct values. Neighbours are found without a global sort: distinct values
are range-bucketed by approximate quantiles, a window inside each bucket
gives the gaps there, and the few gaps between buckets come from per-bucket
minima and maxima. The widest gaps are an ordered limit (a distributed
top-k); the k-1 cut points and the k cluster summaries are tiny.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.buckets import range_bucket_sql

ROWS_PER_BUCKET = 1_000_000


def distinct_values(points: DataFrame) -> DataFrame:
    """``(task, x, w, min_id)``: distinct values per task, rows holding each and the least id."""
    return points.groupBy("task", "x").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("min_id"))


def neighbour_gaps(dv: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``(task, lo, hi, gap, *lo_carry, *hi_carry)`` for every pair of neighbouring distinct values.

    ``dv`` holds each (task, x) once. Carried columns come back prefixed ``lo_``/``hi_``.
    """
    counts = {r["task"]: int(r["n"]) for r in dv.groupBy("task").agg(F.count(F.lit(1)).alias("n")).collect()}
    bucket_sql = []
    for task, n in counts.items():
        b = max(1, math.ceil(n / ROWS_PER_BUCKET))
        if b > 1:
            fr = [i / b for i in range(1, b)]
            q = dv.filter(F.col("task") == task).agg(F.percentile_approx("x", fr, 10 * b).alias("q")).collect()[0]["q"]
            bucket_sql.append((task, range_bucket_sql("x", q)))
    if bucket_sql:
        cases = " ".join(f"WHEN task = '{t.replace(chr(39), chr(39) * 2)}' THEN {sql}" for t, sql in bucket_sql)
        bucket = F.expr(f"CASE {cases} ELSE 0 END")
    else:
        bucket = F.lit(0)
    b = dv.withColumn("bucket", bucket)
    w = Window.partitionBy("task", "bucket").orderBy("x")
    prev = [F.lag(c).over(w).alias(f"lo_{c}") for c in carry]
    inside = b.select(
        "task", "bucket", F.lag("x").over(w).alias("lo"), F.col("x").alias("hi"), *prev, *[F.col(c).alias(f"hi_{c}") for c in carry]
    ).filter(F.col("lo").isNotNull())
    # Gaps across bucket borders: last value of a bucket against the first of the next non-empty one.
    ends = b.groupBy("task", "bucket").agg(
        F.max(F.struct("x", *carry)).alias("last"), F.min(F.struct("x", *carry)).alias("first")
    )
    wb = Window.partitionBy("task").orderBy("bucket")  # one row per bucket, so small
    across = ends.select("task", "bucket", F.lag("last").over(wb).alias("p"), F.col("first").alias("f")).filter(F.col("p").isNotNull())
    across = across.select(
        "task",
        "bucket",
        F.col("p.x").alias("lo"),
        F.col("f.x").alias("hi"),
        *[F.col(f"p.{c}").alias(f"lo_{c}") for c in carry],
        *[F.col(f"f.{c}").alias(f"hi_{c}") for c in carry],
    )
    gaps = inside.unionByName(across)
    return gaps.withColumn("gap", F.col("hi") - F.col("lo")).drop("bucket")


def widest_gaps(gaps: DataFrame, tasks: Sequence[str], k: int) -> dict[str, list[float]]:
    """Upper ends of the k-1 widest gaps per task (ties by lower value), sorted ascending."""
    out: dict[str, list[float]] = {t: [] for t in tasks}
    if k <= 1:
        return out
    tops = None
    for t in tasks:
        top = gaps.filter(F.col("task") == t).orderBy(F.desc("gap"), F.asc("lo")).limit(k - 1).select("task", "hi")
        tops = top if tops is None else tops.unionByName(top)
    for r in tops.collect():
        out[r["task"]].append(float(r["hi"]))
    for t in out:
        out[t].sort()
    return out


def cut_index(cuts: dict[str, list[float]]):
    """Column: 0-based cluster index of ``x`` in its task, counting cut points at or below it."""
    expr = None
    for t, cs in cuts.items():
        idx = F.lit(0)
        for c in cs:
            idx = idx + F.when(F.col("x") >= F.lit(c), 1).otherwise(0)
        cond = F.col("task") == F.lit(t)
        expr = F.when(cond, idx) if expr is None else expr.when(cond, idx)
    return expr if expr is not None else F.lit(0)


def single_linkage_1d(points: DataFrame, tasks: Sequence[str], k: int = 3):
    """Clusters of ``points`` (task, id, x) per task.

    Returns ``(summary, membership)``: summary rows ``(task, idx, name, size,
    lo, hi)`` (collected, k per task) and a DataFrame ``points + cluster``
    where a cluster is named by its least member id.
    """
    dv = distinct_values(points).cache()
    try:
        cuts = widest_gaps(neighbour_gaps(dv), tasks, k)
        idx = cut_index(cuts)
        summary = (
            dv.withColumn("idx", idx)
            .groupBy("task", "idx")
            .agg(F.min("min_id").alias("name"), F.sum("w").alias("size"), F.min("x").alias("lo"), F.max("x").alias("hi"))
            .collect()
        )
    finally:
        dv.unpersist()
    name = None
    for r in summary:
        cond = (F.col("task") == F.lit(r["task"])) & (F.col("_idx") == F.lit(int(r["idx"])))
        name = F.when(cond, F.lit(r["name"])) if name is None else name.when(cond, F.lit(r["name"]))
    membership = points.withColumn("_idx", idx).withColumn("cluster", name if name is not None else F.lit(None).cast("string")).drop("_idx")
    return summary, membership


def pair_distances_1d(summary) -> list[tuple]:
    """``(task, cluster_a, cluster_b, size_a, size_b, distance)`` for each pair of clusters of a task.

    Clusters on a line are intervals, so the least member distance between two
    of them is the lower end of the upper one minus the upper end of the lower one.
    """
    by_task: dict[str, list] = {}
    for r in summary:
        by_task.setdefault(r["task"], []).append(r)
    out = []
    for task, rs in by_task.items():
        rs = sorted(rs, key=lambda r: r["lo"])
        for i in range(len(rs)):
            for j in range(i + 1, len(rs)):
                a, b = rs[i], rs[j]
                dist = float(b["lo"]) - float(a["hi"])
                if a["name"] <= b["name"]:
                    out.append((task, a["name"], b["name"], int(a["size"]), int(b["size"]), dist))
                else:
                    out.append((task, b["name"], a["name"], int(b["size"]), int(a["size"]), dist))
    return out
