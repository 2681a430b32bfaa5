"""Artist-term clustering jobs: seeds, rounds, summaries and the entry point that writes every round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.words import python_words, term_words
from cadence.operators import popularity as pop
from cadence.operators import terms as tk
from cadence.session import output_dir, stored
from cadence.sources.tables import SIMILAR, SONGS, TERMS, read_table
from cadence.sources.text import latest_run, read_folders, write_run

SEEDS = 30
ROUNDS = 10


def _inputs(spark: SparkSession, tables_dir: str):
    songs = read_table(spark, tables_dir, SONGS)
    similar = read_table(spark, tables_dir, SIMILAR)
    rows = tk.term_rows(read_table(spark, tables_dir, TERMS))
    return pop.popularity(songs, similar), rows


def _seeds(spark: SparkSession, tables_dir: str):
    p, rows = _inputs(spark, tables_dir)
    return tk.term_seeds(p, rows, SEEDS), rows


def term_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 seed term rows: term rows of the most popular artists."""
    seeds, _ = _seeds(spark, tables_dir)
    data = [(c, a, t, p, sorted(python_words(t))) for c, a, t, p in seeds]
    schema = "cluster int, artist_id string, term string, popularity double, words array<string>"
    return spark.createDataFrame(data, schema)


def assign_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round assignment of every term row to the seed sharing most words, with the overlap."""
    seeds, rows = _seeds(spark, tables_dir)
    centres = {c: sorted(python_words(t)) for c, _, t, _ in seeds}
    if not centres:
        return rows.limit(0).select(
            F.lit(None).cast("int").alias("cluster"), "artist_id", "term", F.lit(None).cast("int").alias("overlap")
        )
    choice = tk.overlap_choice(term_words("term"), centres)
    return rows.select(choice.alias("ch"), "artist_id", "term").select(
        F.col("ch.c").alias("cluster"), "artist_id", "term", (-F.col("ch.k")).cast("int").alias("overlap")
    )


def update_term_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round centre update: words common to every member term, and member rows."""
    seeds, rows = _seeds(spark, tables_dir)
    centres = {c: sorted(python_words(t)) for c, _, t, _ in seeds}
    schema = "cluster int, words array<string>, members bigint"
    if not centres:
        return spark.createDataFrame([], schema)
    bags = tk.distinct_term_bags(rows)
    assigned = bags.select("term", "words", "rows", tk.assign_cluster(F.col("words"), centres).alias("cluster"))
    new_bags, _ = tk.update_centres(assigned)
    members = assigned.groupBy("cluster").agg(F.sum("rows").alias("members"))
    words = spark.createDataFrame([(c, w) for c, w in new_bags.items()], "cluster int, words array<string>")
    return words.join(members, "cluster").select("cluster", "words", "members")


def _final(spark: SparkSession, tables_dir: str):
    seeds, rows = _seeds(spark, tables_dir)
    history = tk.run_term_kmeans(rows, seeds, ROUNDS)
    return history, rows


def _per_term(history, rows: DataFrame) -> DataFrame:
    """``(term, rounds)``: each distinct term once with its cluster in every round.

    The word-overlap expressions run once per distinct term, not once per row;
    very common terms therefore cost nothing extra.
    """
    bags = tk.distinct_term_bags(rows)
    return bags.select("term", F.array(*[tk.assign_cluster(F.col("words"), st.centres) for st in history]).alias("rounds"))


def _assigned_rows(history, rows: DataFrame) -> DataFrame:
    per = _per_term(history, rows)
    return rows.join(per, "term").select(F.element_at("rounds", -1).alias("cluster"), "artist_id", "term")


def kmeans_commonality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry point of term clustering: popularity picks 30 seed terms, then ten rounds.

    Every round's assignment is written as headerless comma text
    ``cluster,artist_id,term`` to the folder ``kmeans_commonality/<round>`` of
    one run, which counts once all rounds are written. Returns the last
    round's assignment.
    """
    history, rows = _final(spark, tables_dir)
    if not history:
        return rows.limit(0).select(F.lit(None).cast("int").alias("cluster"), "artist_id", "term")
    joined = stored(rows.join(_per_term(history, rows), "term"), "term-clusters")
    rounds = {state.round: joined.select(F.element_at("rounds", state.round).alias("cluster"), "artist_id", "term") for state in history}
    write_run(spark, {f"kmeans_commonality/{k}": clusters for k, clusters in rounds.items()}, out_dir or output_dir(spark, "term-clusters"))
    return rounds[len(history)]


def read_saved_term_clusters(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Term clusters of all rounds of the last complete run in ``root``, read from its text folders.

    With no ``root``, the clustering first runs on the tables. Returns ``(round, cluster, artist_id, term)``.
    """
    schema = "cluster int, artist_id string, term string"
    if root is None:
        root = output_dir(spark, "term-clusters")
        if kmeans_commonality(spark, tables_dir, out_dir=root).isEmpty():
            return spark.createDataFrame([], f"round int, {schema}")
    saved = read_folders(spark, f"{latest_run(spark, root)}/kmeans_commonality", schema, 1, ["round"])
    return saved.select(F.col("round").cast("int").alias("round"), "cluster", "artist_id", "term")


def term_kmeans_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre words and member rows of every term cluster in each round."""
    history, _ = _final(spark, tables_dir)
    rows = [(st.round, c, sorted(words), st.members.get(c, 0)) for st in history for c, words in st.centres.items()]
    return spark.createDataFrame(rows, "round int, cluster int, words array<string>, members bigint")


def term_cluster_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, artists, distinct terms and centre words of each final term cluster."""
    history, rows = _final(spark, tables_dir)
    schema = "cluster int, rows bigint, artists bigint, terms bigint, words array<string>"
    if not history:
        return spark.createDataFrame([], schema)
    final = _assigned_rows(history, rows)
    g = final.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("artist_id").alias("artists"),
        F.countDistinct("term").alias("terms"),
    )
    words = spark.createDataFrame(
        [(c, sorted(b)) for c, b in history[-1].centres.items()], "cluster int, words array<string>"
    )
    return g.join(F.broadcast(words), "cluster").select("cluster", "rows", "artists", "terms", "words")


def artist_term_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each artist, the sorted distinct final clusters its terms fall in."""
    history, rows = _final(spark, tables_dir)
    if not history:
        return spark.createDataFrame([], "artist_id string, clusters array<int>, n_clusters int")
    final = _assigned_rows(history, rows)
    g = final.groupBy("artist_id").agg(F.array_sort(F.collect_set("cluster")).alias("clusters"))
    return g.select("artist_id", "clusters", F.size("clusters").cast("int").alias("n_clusters"))
