"""Song k-means jobs: the per-task clusterings and their traces and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.nearest import nearest_1d, nearest_2d
from cadence.functions.parsing import parse_measure
from cadence.functions.sql import measure_sql
from cadence.plans.song_features import (
    CLUSTER_LABELS,
    COMBINED,
    ONE_D_TASKS,
    assigned_points,
    histogram,
    run_song_kmeans,
    task_points,
    track_labels,
)
from cadence.operators.kmeans import quartile_seeds as exact_quartile_seeds
from cadence.sources.tables import SONGS, read_table

# Fixed loudness centres used to score songs: cluster id and centre in dB.
LOUDNESS_CENTRES = ((1, -20.0), (2, -10.0), (3, -5.0))
# Fixed combined-hotness centres: cluster id, song hotness, artist hotness.
HOTNESS_CENTRES = ((0, 0.0, 0.3), (1, 0.4, 0.5), (2, 0.8, 0.8))


_LOUD = measure_sql("loudness")
_NEAREST_LOUDNESS = (
    f"CASE WHEN abs({_LOUD} + 20.0) <= abs({_LOUD} + 10.0) AND abs({_LOUD} + 20.0) <= abs({_LOUD} + 5.0) THEN 1 "
    f"WHEN abs({_LOUD} + 10.0) <= abs({_LOUD} + 5.0) THEN 2 ELSE 3 END"
)
# Reference SQL (DuckDB, over views named after the tables) of the fixed-centre jobs.
ASSIGN_NEAREST_1D_SQL = f"SELECT track_id, {_LOUD} AS loudness, {_NEAREST_LOUDNESS} AS cluster FROM song_info"
UPDATE_CENTROIDS_1D_SQL = f"SELECT cluster, avg(loudness) AS centre, count(*) AS n FROM ({ASSIGN_NEAREST_1D_SQL}) GROUP BY cluster"


def _one_feature(spark: SparkSession, tables_dir: str, feature: str) -> DataFrame:
    history, specs = run_song_kmeans(spark, tables_dir, (feature,))
    pts = assigned_points(spark, tables_dir, (feature,), history, specs)
    return pts.select("cluster", "track_id", F.col("x").alias(feature))


def kmeans_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quiet, medium and loud songs: ten rounds of k-means on loudness from quartile seeds."""
    return _one_feature(spark, tables_dir, "loudness")


def kmeans_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short, medium and long songs: ten rounds of k-means on duration from quartile seeds."""
    return _one_feature(spark, tables_dir, "duration")


def kmeans_tempo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slow, medium and fast songs: ten rounds of k-means on tempo from quartile seeds."""
    return _one_feature(spark, tables_dir, "tempo")


def kmeans_song_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cool, mild and hot songs: ten rounds of k-means on song hotness from quartile seeds."""
    return _one_feature(spark, tables_dir, "song_hotness")


def quartile_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact seed values at sorted positions n/4, n/2 and 3n/4 of each one-dimensional feature."""
    raw = read_table(spark, tables_dir, SONGS)
    hist = histogram(task_points(raw, ONE_D_TASKS)).cache()
    try:
        seeds = exact_quartile_seeds(hist, ONE_D_TASKS)
    finally:
        hist.unpersist()
    rows = [(f, int(c), float(v)) for f in ONE_D_TASKS for c, v in seeds[f]]
    schema = "feature string, cluster int, seed double"
    return spark.createDataFrame(rows, schema)


def sample_seeds(spark: SparkSession, tables_dir: str, k: int = 3, seed: int | None = None) -> DataFrame:
    """Three song rows drawn at random without replacement, as clusters 0, 1 and 2.

    Each row gets a random key and the k least keys win: every partition
    keeps only its k best and the driver merges them, so no sort of the table.
    """
    raw = read_table(spark, tables_dir, SONGS)
    key = F.rand(seed) if seed is not None else F.rand()
    drawn = (
        raw.select(
            "track_id",
            parse_measure(F.col("song_hotness")).alias("song_hotness"),
            parse_measure(F.col("artist_hotness")).alias("artist_hotness"),
            key.alias("_key"),
        )
        .orderBy("_key")
        .limit(k)
    )
    w = F.row_number().over(_single_window("_key")) - 1
    return drawn.select(w.cast("int").alias("cluster"), "track_id", "song_hotness", "artist_hotness")


def _single_window(order_col: str):
    from pyspark.sql import Window

    # applied after a limit of k rows only, so one partition is right here
    return Window.orderBy(order_col)


def _combined(spark: SparkSession, tables_dir: str, seeds) -> DataFrame:
    history, specs = run_song_kmeans(spark, tables_dir, (COMBINED,), combined_seeds=seeds)
    pts = assigned_points(spark, tables_dir, (COMBINED,), history, specs)
    hist = history[COMBINED]
    if not hist:
        return pts.select(
            "cluster", "track_id", F.col("x").alias("song_hotness"), F.col("y").alias("artist_hotness"),
            F.lit(None).cast("double").alias("centre_song_hotness"),
            F.lit(None).cast("double").alias("centre_artist_hotness"),
        )
    centres = hist[-1].centres
    cx = cy = None
    for cid, x, y in centres:
        cond = F.col("cluster") == F.lit(cid)
        cx = F.when(cond, F.lit(float(x))) if cx is None else cx.when(cond, F.lit(float(x)))
        cy = F.when(cond, F.lit(float(y))) if cy is None else cy.when(cond, F.lit(float(y)))
    return pts.select(
        "cluster",
        "track_id",
        F.col("x").alias("song_hotness"),
        F.col("y").alias("artist_hotness"),
        cx.alias("centre_song_hotness"),
        cy.alias("centre_artist_hotness"),
    )


def kmeans_combined_hotness(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Two-dimensional k-means on (song hotness, artist hotness) from three random rows."""
    drawn = sample_seeds(spark, tables_dir, seed=seed).collect()
    seeds = [(int(r["cluster"]), float(r["song_hotness"]), float(r["artist_hotness"])) for r in drawn]
    return _combined(spark, tables_dir, seeds)


def kmeans_combined_hotness_fixed_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible two-dimensional k-means started from three given centres."""
    return _combined(spark, tables_dir, list(HOTNESS_CENTRES))


def assign_nearest_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song's loudness scored against the fixed loudness centres."""
    raw = read_table(spark, tables_dir, SONGS)
    x = parse_measure(F.col("loudness"))
    return raw.select("track_id", x.alias("loudness")).select(
        "track_id", "loudness", nearest_1d(F.col("loudness"), LOUDNESS_CENTRES).alias("cluster")
    )


def assign_nearest_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song's (song hotness, artist hotness) scored against the fixed centres."""
    raw = read_table(spark, tables_dir, SONGS)
    df = raw.select(
        "track_id",
        parse_measure(F.col("song_hotness")).alias("song_hotness"),
        parse_measure(F.col("artist_hotness")).alias("artist_hotness"),
    )
    return df.withColumn(
        "cluster", nearest_2d(F.col("song_hotness"), F.col("artist_hotness"), HOTNESS_CENTRES)
    )


def update_centroids_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means update on loudness from the fixed centres: mean and size per cluster."""
    df = assign_nearest_1d(spark, tables_dir)
    return df.groupBy("cluster").agg(F.avg("loudness").alias("centre"), F.count(F.lit(1)).alias("n"))


def update_centroids_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means update on both hotness measures from the fixed centres."""
    df = assign_nearest_2d(spark, tables_dir)
    return df.groupBy("cluster").agg(
        F.avg("song_hotness").alias("centre_song_hotness"),
        F.avg("artist_hotness").alias("centre_artist_hotness"),
        F.count(F.lit(1)).alias("n"),
    )


def kmeans_centroid_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and size of every cluster of the four one-dimensional tasks in every round."""
    history, _ = run_song_kmeans(spark, tables_dir, ONE_D_TASKS)
    rows = []
    for f in ONE_D_TASKS:
        for st in history[f]:
            for c in sorted(st.centres):
                rows.append((f, st.round, int(c[0]), float(c[1]), int(st.counts.get(c[0], 0))))
    return spark.createDataFrame(rows, "feature string, round int, cluster int, centre double, n bigint")


def kmeans_error_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared error, clusters used and rows moved per task and round, to see how fast it converges."""
    history, _ = run_song_kmeans(spark, tables_dir, ONE_D_TASKS)
    rows = []
    for f in ONE_D_TASKS:
        for st in history[f]:
            used = sum(1 for n in st.counts.values() if n > 0)
            rows.append((f, st.round, float(sum(st.sse.values())), used, st.moved))
    return spark.createDataFrame(rows, "feature string, round int, sse double, clusters int, moved bigint")


def _final_one_d(spark: SparkSession, tables_dir: str, tasks=ONE_D_TASKS, extra=("track_id",)) -> DataFrame:
    history, specs = run_song_kmeans(spark, tables_dir, tasks)
    return assigned_points(spark, tables_dir, tasks, history, specs, extra)


def label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, sizes and centres of the final clusters of the four one-dimensional tasks."""
    pts = _final_one_d(spark, tables_dir, extra=())
    stats = pts.groupBy("task", "cluster").agg(F.count(F.lit(1)).alias("size"), F.avg("x").alias("centre"))
    label = None
    for task, names in CLUSTER_LABELS.items():
        for cid, name in names.items():
            cond = (F.col("task") == task) & (F.col("cluster") == cid)
            label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return stats.select("task", "cluster", label.alias("label"), "size", "centre")


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, mean, maximum and population deviation of each final cluster."""
    pts = _final_one_d(spark, tables_dir, extra=())
    return pts.groupBy("task", "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("min"),
        F.avg("x").alias("mean"),
        F.max("x").alias("max"),
        F.stddev_pop("x").alias("stddev"),
    )


def hotness_by_feature_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song hotness inside each final loudness, duration and tempo cluster."""
    tasks = ("loudness", "duration", "tempo")
    pts = _final_one_d(spark, tables_dir, tasks, extra=(parse_measure(F.col("song_hotness")).alias("hot"),))
    return pts.groupBy("task", "cluster").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("hot").alias("mean_hotness"),
        F.avg(F.when(F.col("hot") == 0.0, 1.0).otherwise(0.0)).alias("zero_share"),
    )


def song_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The names of every track's final clusters: loudness, length, tempo, hotness and combined hotness.

    All song rows are clustered; copies of a track give one row. The combined
    clusters start from the fixed centres.
    """
    history, specs = run_song_kmeans(spark, tables_dir, ONE_D_TASKS + (COMBINED,), combined_seeds=list(HOTNESS_CENTRES))
    tracks = read_table(spark, tables_dir, SONGS).dropDuplicates(["track_id"])
    names = {"loudness": "loudness_label", "duration": "length_label", "tempo": "tempo_label", "song_hotness": "hotness_label", COMBINED: "combined_label"}
    return track_labels(tracks, history, specs).select("track_id", *[F.col(t).alias(name) for t, name in names.items()])
