"""Song clustering tasks and the weighted histograms they run on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.parsing import parse_measure
from cadence.operators.kmeans import KMeansTask, RoundState, priority, quartile_seeds, run_kmeans
from cadence.sources.tables import SONGS, read_table

# The four one-dimensional song tasks: task name and the measure it clusters.
ONE_D_TASKS = ("loudness", "duration", "tempo", "song_hotness")
# The two-dimensional task: song hotness against artist hotness.
COMBINED = "combined_hotness"
COMBINED_AXES = ("song_hotness", "artist_hotness")

# Names of the clusters of each task, by cluster id.
CLUSTER_LABELS = {
    "loudness": {1: "quiet", 2: "medium", 3: "loud"},
    "duration": {1: "short", 2: "medium", 3: "long"},
    "tempo": {1: "slow", 2: "medium", 3: "fast"},
    "song_hotness": {1: "cool", 2: "mild", 3: "hot"},
}
COMBINED_LABELS = {0: "cool", 1: "mild", 2: "hot"}

ROUNDS = 10


def task_points(raw: DataFrame, tasks: Sequence[str], extra: Sequence[str] = (), measure=parse_measure) -> DataFrame:
    """Long form ``(task, x, y, *extra)``: one row per input row and task.

    ``y`` is the artist hotness for the combined task and 0.0 otherwise.
    ``measure`` gives a column's number; typed songs need no parsing.
    """
    needed = set()
    for t in tasks:
        needed.update(COMBINED_AXES if t == COMBINED else (t,))
    parsed = raw.select(*extra, *[measure(F.col(c)).alias(c) for c in sorted(needed)])
    kept = parsed.columns[: len(extra)]
    structs = []
    for t in tasks:
        if t == COMBINED:
            xs, ys = F.col(COMBINED_AXES[0]), F.col(COMBINED_AXES[1])
        else:
            xs, ys = F.col(t), F.lit(0.0)
        structs.append(F.struct(F.lit(t).alias("task"), xs.alias("x"), ys.alias("y")))
    return parsed.select(*kept, F.inline(F.array(*structs)))


def histogram(points: DataFrame) -> DataFrame:
    """Distinct ``(task, x, y)`` with their row counts ``w``; partial aggregation keeps hot values cheap."""
    return points.groupBy("task", "x", "y").agg(F.count(F.lit(1)).alias("w"))


def one_d_task(name: str, seeds) -> KMeansTask:
    return KMeansTask(name, 1, list(seeds), higher_centre_first=True)


def combined_task(seeds) -> KMeansTask:
    return KMeansTask(COMBINED, 2, list(seeds))


def run_song_kmeans(
    spark: SparkSession,
    tables_dir: str,
    tasks: Sequence[str] = ONE_D_TASKS,
    combined_seeds: Sequence[tuple] | None = None,
    rounds: int = ROUNDS,
) -> tuple[dict[str, list[RoundState]], dict[str, KMeansTask]]:
    """Runs the chosen song tasks over the song table; returns the history per task."""
    return cluster_songs(read_table(spark, tables_dir, SONGS), tasks, combined_seeds, rounds)


def cluster_songs(
    songs: DataFrame,
    tasks: Sequence[str] = ONE_D_TASKS,
    combined_seeds: Sequence[tuple] | None = None,
    rounds: int = ROUNDS,
    measure=parse_measure,
) -> tuple[dict[str, list[RoundState]], dict[str, KMeansTask]]:
    """Runs the chosen tasks on one shared histogram of the songs, every row counted."""
    hist = histogram(task_points(songs, tasks, measure=measure)).cache()
    try:
        one_d = [t for t in tasks if t != COMBINED]
        seeds = quartile_seeds(hist, one_d) if one_d else {}
        specs: dict[str, KMeansTask] = {t: one_d_task(t, seeds[t]) for t in one_d}
        if COMBINED in tasks:
            specs[COMBINED] = combined_task(combined_seeds or [])
        history = run_kmeans(hist, [specs[t] for t in tasks], rounds)
    finally:
        hist.unpersist()
    return history, specs


def final_assignment(spec: KMeansTask, history: list[RoundState], x, y=None):
    """Cluster expression of the last round, with that round's tie order."""
    from cadence.operators.kmeans import assign

    if not history:
        return None
    last = history[-1]
    return assign(spec, priority(last.centres, last.round, spec), x, y)


def assigned_points(
    spark: SparkSession,
    tables_dir: str,
    tasks: Sequence[str],
    history: dict[str, list[RoundState]],
    specs: dict[str, KMeansTask],
    extra: Sequence[str] = ("track_id",),
) -> DataFrame:
    """Every input row of every task with its last-round cluster: ``(task, cluster, x, y, *extra)``."""
    raw = read_table(spark, tables_dir, SONGS)
    pts = task_points(raw, tasks, extra)
    expr = None
    for t in tasks:
        e = final_assignment(specs[t], history[t], F.col("x"), F.col("y"))
        if e is None:
            continue
        cond = F.col("task") == F.lit(t)
        expr = F.when(cond, e) if expr is None else expr.when(cond, e)
    if expr is None:
        return pts.limit(0).withColumn("cluster", F.lit(None).cast("int"))
    return pts.withColumn("cluster", expr).filter(F.col("cluster").isNotNull())


def track_labels(songs: DataFrame, history: dict[str, list[RoundState]], specs: dict[str, KMeansTask], measure=parse_measure) -> DataFrame:
    """``(track_id, <task>...)``: each row's final cluster of every task, by name; null only if nothing was clustered."""
    needed = sorted({c for t in specs for c in (COMBINED_AXES if t == COMBINED else (t,))})
    typed = songs.select("track_id", *[measure(F.col(c)).alias(f"m_{c}") for c in needed])
    labels = []
    for t, spec in specs.items():
        axes = COMBINED_AXES if t == COMBINED else (t, t)
        cluster = final_assignment(spec, history[t], *[F.col(f"m_{c}") for c in axes])
        names = F.create_map(*[F.lit(v) for item in (COMBINED_LABELS if t == COMBINED else CLUSTER_LABELS[t]).items() for v in item])
        labels.append((F.lit(None).cast("string") if cluster is None else names[cluster]).alias(t))
    return typed.select("track_id", *labels)
