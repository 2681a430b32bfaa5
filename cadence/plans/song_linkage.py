"""Song single-linkage jobs: cluster distances, memberships, the closest pair and method agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.parsing import parse_measure
from cadence.operators import linkage as lk
from cadence.operators import linkage2d as lk2
from cadence.operators.box_tree import SAME
from cadence.plans.song_features import COMBINED, ONE_D_TASKS, assigned_points, run_song_kmeans, task_points
from cadence.sources.tables import SONGS, read_table

K = 3
PAIR_SCHEMA = "cluster_a string, cluster_b string, size_a bigint, size_b bigint, distance double"


def _points(spark, d, tasks, per_track: bool) -> DataFrame:
    raw = read_table(spark, d, SONGS)
    if per_track:
        raw = raw.dropDuplicates(["track_id"])
    return task_points(raw, tasks, ("track_id",)).select("task", F.col("track_id").alias("id"), "x")


def linkage_pairs_1d(spark: SparkSession, tables_dir: str, tasks=ONE_D_TASKS) -> list[tuple]:
    summary, _ = lk.single_linkage_1d(_points(spark, tables_dir, tasks, False), tasks, K)
    return lk.pair_distances_1d(summary)


def _one(spark, d, feature) -> DataFrame:
    rows = [r[1:] for r in linkage_pairs_1d(spark, d, (feature,))]
    return spark.createDataFrame(rows, PAIR_SCHEMA)


def linkage_loudness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three single-linkage loudness clusters and the least distance between each pair."""
    return _one(spark, tables_dir, "loudness")


def linkage_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three single-linkage duration clusters and the least distance between each pair."""
    return _one(spark, tables_dir, "duration")


def linkage_tempo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three single-linkage tempo clusters and the least distance between each pair."""
    return _one(spark, tables_dir, "tempo")


def linkage_song_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three single-linkage song-hotness clusters and the least distance between each pair."""
    return _one(spark, tables_dir, "song_hotness")


def linkage_membership_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-linkage cluster of every track on each one-dimensional feature."""
    pts = _points(spark, tables_dir, ONE_D_TASKS, True)
    _, membership = lk.single_linkage_1d(pts, ONE_D_TASKS, K)
    return membership.select(F.col("task").alias("feature"), F.col("id").alias("track_id"), "x", "cluster")


def closest_song_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two different tracks with the closest loudness, ties to the least pair of ids."""
    schema = "track_a string, track_b string, loudness_a double, loudness_b double, distance double"
    tracks = read_table(spark, tables_dir, SONGS).dropDuplicates(["track_id"]).select(
        "track_id", parse_measure(F.col("loudness")).alias("x")
    ).cache()
    try:
        dv = tracks.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.min("track_id").alias("t1")).cache()
        # Of the tracks that share a value, the least id and the next one with the same value.
        tie = dv.filter(F.col("c") >= 2).orderBy("t1").first()
        if tie:
            x, t1 = tie["x"], tie["t1"]
            t2 = tracks.filter((F.col("x") == x) & (F.col("track_id") > t1)).agg(F.min("track_id")).first()[0]
            return spark.createDataFrame([(t1, t2, x, x, 0.0)], schema)
        gaps = lk.neighbour_gaps(dv.select(F.lit("x").alias("task"), "x", "t1"), carry=("t1",))
        a = F.least("lo_t1", "hi_t1")
        b = F.greatest("lo_t1", "hi_t1")
        la = F.when(F.col("lo_t1") < F.col("hi_t1"), F.col("lo")).otherwise(F.col("hi"))
        lb = F.when(F.col("lo_t1") < F.col("hi_t1"), F.col("hi")).otherwise(F.col("lo"))
        best = gaps.select(a.alias("track_a"), b.alias("track_b"), la.alias("loudness_a"), lb.alias("loudness_b"), F.col("gap").alias("distance"))
        best = best.orderBy("distance", "track_a", "track_b").limit(1)
        return spark.createDataFrame(best.collect(), schema)
    finally:
        tracks.unpersist()


def method_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of final k-means and single-linkage clusters per one-dimensional feature."""
    history, specs = run_song_kmeans(spark, tables_dir, ONE_D_TASKS)
    pts = assigned_points(spark, tables_dir, ONE_D_TASKS, history, specs, extra=("track_id",))
    pts = pts.select("task", F.col("track_id").alias("id"), "x", F.col("cluster").alias("kmeans_cluster"))
    _, both = lk.single_linkage_1d(pts, ONE_D_TASKS, K)
    g = both.groupBy("task", "kmeans_cluster", F.col("cluster").alias("linkage_cluster")).agg(F.count(F.lit(1)).alias("n"))
    totals = g.groupBy("task").agg(F.sum("n").alias("total"))
    return g.join(F.broadcast(totals), "task").select(
        F.col("task").alias("feature"), "kmeans_cluster", "linkage_cluster", "n", (F.col("n") / F.col("total")).alias("share")
    )


def _combined_points(spark, d, per_track: bool) -> DataFrame:
    raw = read_table(spark, d, SONGS)
    if per_track:
        raw = raw.dropDuplicates(["track_id"])
    return task_points(raw, (COMBINED,), ("track_id",)).select(F.col("track_id").alias("id"), "x", "y")


def linkage_combined_hotness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three single-linkage clusters on (song hotness, artist hotness) and the least distance between each pair."""
    _, pairs = lk2.single_linkage_2d(_combined_points(spark, tables_dir, False), K)
    return spark.createDataFrame(pairs, PAIR_SCHEMA)


def linkage_membership_2d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-dimensional single-linkage cluster of every track."""
    membership, _ = lk2.single_linkage_2d(_combined_points(spark, tables_dir, True), K)
    return membership.select(
        F.col("id").alias("track_id"), F.col("x").alias("song_hotness"), F.col("y").alias("artist_hotness"), "cluster"
    )


ASSOCIATION_FEATURES = ("loudness", "duration", "tempo", "song_hotness")


def combined_hotness_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each feature's variance explained by the two-dimensional linkage cluster (eta squared)."""
    raw = read_table(spark, tables_dir, SONGS).dropDuplicates(["track_id"])
    feats = [parse_measure(F.col(c)).alias(f"f_{c}") for c in ASSOCIATION_FEATURES]
    base = raw.select(
        F.col("track_id").alias("id"),
        parse_measure(F.col("song_hotness")).alias("x"),
        parse_measure(F.col("artist_hotness")).alias("y"),
        *feats,
    )
    membership, _ = lk2.single_linkage_2d(base, K)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"f_{c}").alias("v")) for c in ASSOCIATION_FEATURES]
    long = membership.select("cluster", F.inline(F.array(*structs)))
    per = long.groupBy("feature", "cluster").agg(
        F.count(F.lit(1)).alias("nc"), F.avg("v").alias("mc"), F.var_pop("v").alias("vc")
    )
    w = per.groupBy("feature").agg((F.sum(F.col("nc") * F.col("mc")) / F.sum("nc")).alias("m"))
    j = per.join(w, "feature")
    between = F.col("nc") * (F.col("mc") - F.col("m")) * (F.col("mc") - F.col("m"))
    g = j.groupBy("feature").agg(
        F.sum("nc").alias("n"),
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.sum(between).alias("ssb"),
        F.sum(F.col("nc") * F.col("vc") + between).alias("sst"),
    )
    return g.select("feature", "n", "clusters", F.when(F.col("sst") > 0, F.col("ssb") / F.col("sst")).alias("eta_squared"))


def linkage_cut_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spanning-tree edges at which single linkage cuts each task into three clusters.

    ``tied`` counts the tree edges of the same length, among which the choice is free.
    """
    points = _points(spark, tables_dir, ONE_D_TASKS, False)
    values = lk.distinct_values(points).cache()
    gaps = lk.neighbour_gaps(values, carry=("min_id",)).select("task", F.col("lo_min_id").alias("a"), F.col("hi_min_id").alias("b"), F.col("gap").alias("distance")).cache()
    rows = []
    for task in ONE_D_TASKS:
        edges = gaps.filter(F.col("task") == task)
        for number, r in enumerate(edges.orderBy(F.desc("distance"), "a", "b").limit(K - 1).collect(), 1):
            tied = edges.filter(F.abs(F.col("distance") - r["distance"]) <= SAME * r["distance"]).count()
            rows.append((task, number, *sorted((r["a"], r["b"])), r["distance"], tied))
    combined = lk2.cut_edges(_combined_points(spark, tables_dir, False), K)
    rows += [(COMBINED, number, *edge) for number, edge in enumerate(combined, 1)]
    values.unpersist()
    gaps.unpersist()
    return spark.createDataFrame(rows, "task string, edge int, track_a string, track_b string, distance double, tied bigint")
