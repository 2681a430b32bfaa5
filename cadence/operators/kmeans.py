"""Lloyd's k-means over weighted histograms, several tasks at once.

The points of every task are first reduced to a histogram ``(task, x, y, w)``
of distinct points and their row counts; repeated values, which are common in
the song measures (a defaulted 0.0 can hold a third of a column), become one
row. Each round is then a single aggregation over that histogram for all tasks
together: the centres of a task are one row, broadcast to the points, and only
k rows per task come back to the driver. As the centres are data and not part
of the expressions, all rounds run the same generated code. A fixed number of
rounds is run; each round assigns with the current centres, and after every
round but the last the non-empty clusters move to their means while empty ones
vanish for good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.nearest import nearest_1d, nearest_2d
from cadence.operators.order_stats import weighted_order_statistics


@dataclass
class KMeansTask:
    """One clustering task over the histogram rows tagged ``name``.

    ``seeds`` are ``(id, x)`` for one dimension or ``(id, x, y)`` for two.
    With ``higher_centre_first`` a one-dimensional task breaks ties towards
    the lower id in round 1 and towards the higher centre afterwards;
    otherwise ties always go to the lower id.
    """

    name: str
    dims: int
    seeds: list[tuple]
    higher_centre_first: bool = False


@dataclass
class RoundState:
    round: int
    centres: list[tuple]  # in the priority order used to assign
    counts: dict[int, int] = field(default_factory=dict)
    sse: dict[int, float] = field(default_factory=dict)
    sums: dict[int, tuple[float, float]] = field(default_factory=dict)
    moved: int | None = None

    def centre_of(self, cluster: int) -> tuple:
        for c in self.centres:
            if c[0] == cluster:
                return c
        raise KeyError(cluster)


def priority(centres: Sequence[tuple], round_no: int, task: KMeansTask) -> list[tuple]:
    """Centres in the order that breaks distance ties."""
    if task.dims == 1 and task.higher_centre_first and round_no > 1:
        return sorted(centres, key=lambda c: (-c[1], c[0]))
    return sorted(centres, key=lambda c: c[0])


def assign(task: KMeansTask, centres: Sequence[tuple], x: Column, y: Column | None = None) -> Column:
    """Cluster id expression for centres already in priority order."""
    if task.dims == 1:
        return nearest_1d(x, [(c[0], c[1]) for c in centres])
    return nearest_2d(x, y, [(c[0], c[1], c[2]) for c in centres])


def _nearest(prefix: str, k: int) -> tuple[Column, Column]:
    """Least distance of a point to the centres in columns ``<prefix>_id<i>``, ``_x<i>``, ``_y<i>``, and the nearest one's id.

    Missing centres are null. Ties go to the centre listed first.
    """
    dx, dy = ([F.col(axis) - F.col(f"{prefix}_{axis}{i}") for i in range(k)] for axis in "xy")
    distances = [F.when(F.col("dims") == 1, F.abs(a)).otherwise(a * a + b * b) for a, b in zip(dx, dy)]
    least = F.least(*distances, F.lit(None).cast("double"))
    nearest = F.coalesce(*[F.when(d == least, F.col(f"{prefix}_id{i}")) for i, d in enumerate(distances)])
    return least, nearest


def run_kmeans(hist: DataFrame, tasks: Sequence[KMeansTask], rounds: int = 10) -> dict[str, list[RoundState]]:
    """History of every round of every task.

    ``hist`` has columns ``task``, ``x``, ``y`` (ignored for one dimension)
    and ``w`` (rows per distinct point).
    """
    history: dict[str, list[RoundState]] = {t.name: [] for t in tasks}
    current = {t.name: priority(t.seeds, 1, t) for t in tasks}
    previous: dict[str, list[tuple]] = {t.name: [] for t in tasks}
    k = max((len(t.seeds) for t in tasks), default=0)
    fields = [(f"{p}_{c}{i}", kind) for p in ("now", "before") for i in range(k) for c, kind in (("id", pa.int32()), ("x", pa.float64()), ("y", pa.float64()))]
    schema = pa.schema([("task", pa.string()), ("dims", pa.int32()), *fields])
    padded = lambda centres: [v for c in centres for v in (*c, 0.0)[:3]] + [None] * 3 * (k - len(centres))

    w = F.col("w")
    if k:
        (least, cluster), (_, before) = _nearest("now", k), _nearest("before", k)
        squared = F.when(F.col("dims") == 1, F.col("least") * F.col("least")).otherwise(F.col("least"))
        sums = [
            F.sum("w").alias("n"),
            F.sum(F.col("x") * w).alias("sx"),
            F.sum(F.col("y") * w).alias("sy"),
            F.sum(squared * w).alias("sse"),
            F.sum(F.when(F.col("before") != F.col("cluster"), w).otherwise(0)).alias("moved"),
        ]
    for r in range(1, rounds + 1):
        live = [t for t in tasks if current[t.name]]
        if not live:
            break
        rows = [(t.name, t.dims, *padded(current[t.name]), *padded(previous[t.name])) for t in live]
        # An Arrow table is part of the plan itself, which saves a job for each round.
        table = pa.Table.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), schema.types)], schema=schema)
        centres = F.broadcast(hist.sparkSession.createDataFrame(table))
        assigned = hist.join(centres, "task").select("task", "x", "y", "w", "dims", least.alias("least"), cluster.alias("cluster"), before.alias("before"))
        by_task: dict[str, list] = {}
        for row in assigned.groupBy("task", "cluster").agg(*sums).collect():
            by_task.setdefault(row["task"], []).append(row)
        for t in live:
            got = by_task.get(t.name, [])
            state = RoundState(r, list(current[t.name]))
            state.counts = {int(g["cluster"]): int(g["n"]) for g in got}
            state.sse = {int(g["cluster"]): float(g["sse"]) for g in got}
            state.sums = {int(g["cluster"]): (float(g["sx"]), float(g["sy"])) for g in got}
            state.moved = sum(int(g["moved"]) for g in got) if previous[t.name] else None
            history[t.name].append(state)
            previous[t.name] = current[t.name]
            if r < rounds:
                means = [(c, sx / state.counts[c], sy / state.counts[c]) for c, (sx, sy) in state.sums.items()]
                current[t.name] = priority([m[: t.dims + 1] for m in means], r + 1, t)
    return history


def quartile_seed_positions(n: int) -> list[int]:
    """0-based sorted positions of the three seeds: floor(n/4), floor(n/2), floor(3n/4)."""
    return [n // 4, n // 2, (3 * n) // 4]


def quartile_seeds(hist: DataFrame, task_names: Sequence[str], max_collect: int = 5_000) -> dict[str, list[tuple[int, float]]]:
    """Exact quartile seeds (clusters 1, 2, 3) of the one-dimensional tasks."""
    sub = hist.filter(F.col("task").isin(list(task_names))).select("task", "x", "w")
    totals = {
        r["task"]: (int(r["d"]), int(r["n"]))
        for r in sub.groupBy("task").agg(F.count(F.lit(1)).alias("d"), F.sum("w").alias("n")).collect()
    }
    targets = {name: quartile_seed_positions(n) for name, (_, n) in totals.items() if n > 0}
    values = weighted_order_statistics(sub, "task", "x", "w", targets, max_collect=max_collect, totals=totals)
    out: dict[str, list[tuple[int, float]]] = {}
    for name in task_names:
        if name not in targets:
            out[name] = []
            continue
        out[name] = [(i + 1, values[(name, p)]) for i, p in enumerate(targets[name])]
    return out


def final_round(history: Sequence[RoundState]) -> RoundState | None:
    return history[-1] if history else None
