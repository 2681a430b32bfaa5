"""Artist jobs: familiarity, counts, popularity, trendsetters and data-quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.parsing import parse_measure
from cadence.functions.sql import measure_sql, trimmed_sql
from cadence.functions.text import present, strip_ws
from cadence.operators import popularity as pop
from cadence.sources.tables import SIMILAR, SONGS, TERMS, read_table

_FAM = measure_sql("artist_familiarity")
_HOT = measure_sql("artist_hotness")
_SA = trimmed_sql("artist_id")
_SB = trimmed_sql("similar_artist_id")

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
ARTIST_FAMILIARITY_SQL = f"SELECT artist_id, avg({_FAM}) AS familiarity FROM song_info GROUP BY artist_id"
ARTIST_SONG_COUNT_SQL = "SELECT artist_id, count(*) AS song_count FROM song_info GROUP BY artist_id"
SIMILAR_ARTIST_COUNT_SQL = "SELECT artist_id, count(*) AS similar_count FROM similar_artist GROUP BY artist_id"
ARTIST_POPULARITY_SQL = f"""
WITH s AS (SELECT artist_id, avg({_FAM}) AS familiarity, count(*) AS song_count FROM song_info GROUP BY artist_id),
e AS (SELECT artist_id, count(*) AS similar_count FROM similar_artist GROUP BY artist_id)
SELECT s.artist_id, familiarity, song_count, similar_count, familiarity * song_count * similar_count AS popularity
FROM s JOIN e ON s.artist_id = e.artist_id
"""
TRENDSETTERS_SQL = f"""
WITH p AS ({ARTIST_POPULARITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, artist_id) AS INTEGER) AS rank, artist_id, popularity
FROM p ORDER BY popularity DESC, artist_id LIMIT 30
"""
ARTIST_POPULARITY_DISTINCT_SQL = f"""
WITH t AS (SELECT DISTINCT ON (track_id) * FROM song_info),
s AS (SELECT artist_id, avg({_FAM}) AS familiarity, count(DISTINCT song_id) AS songs FROM t GROUP BY artist_id),
e AS (SELECT {_SA} AS a, {_SB} AS b FROM similar_artist),
m AS (SELECT a AS artist_id, count(DISTINCT b) AS "similar" FROM e
      WHERE a IS NOT NULL AND a <> '' AND b IS NOT NULL AND b <> '' AND a <> b GROUP BY a)
SELECT s.artist_id, familiarity, songs, m."similar", familiarity * songs * m."similar" AS popularity
FROM s JOIN m ON s.artist_id = m.artist_id
"""
ARTISTS_MISSING_POPULARITY_SQL = """
WITH a AS (SELECT artist_id FROM song_info UNION SELECT artist_id FROM similar_artist UNION SELECT artist_id FROM artist_term),
f AS (SELECT artist_id,
        artist_id IN (SELECT artist_id FROM song_info) AS has_songs,
        artist_id IN (SELECT artist_id FROM similar_artist) AS has_pairs,
        artist_id IN (SELECT artist_id FROM artist_term) AS has_terms FROM a)
SELECT * FROM f WHERE NOT has_songs OR NOT has_pairs
"""
ARTIST_SUMMARY_SQL = f"""
WITH b AS (SELECT artist_id, count(*) AS rows, count(DISTINCT track_id) AS tracks, count(DISTINCT song_id) AS songs,
                  avg({_FAM}) AS familiarity, max({_HOT}) AS hotness FROM song_info GROUP BY artist_id),
e AS (SELECT artist_id, count(*) AS n FROM similar_artist GROUP BY artist_id),
t AS (SELECT artist_id, count(DISTINCT term) AS n FROM artist_term WHERE term IS NOT NULL GROUP BY artist_id)
SELECT b.*, coalesce(e.n, 0) AS similar_rows, coalesce(t.n, 0) AS terms
FROM b LEFT JOIN e ON b.artist_id = e.artist_id LEFT JOIN t ON b.artist_id = t.artist_id
"""
DANGLING_SIMILARITY_EDGES_SQL = f"""
WITH e AS (SELECT {_SA} AS artist_id, {_SB} AS similar_artist_id FROM similar_artist),
p AS (SELECT artist_id, similar_artist_id, count(*) AS rows FROM e
      WHERE artist_id IS NOT NULL AND artist_id <> '' AND similar_artist_id IS NOT NULL AND similar_artist_id <> ''
      GROUP BY ALL),
k AS (SELECT DISTINCT {_SA} AS k FROM song_info)
SELECT artist_id, similar_artist_id, artist_id IN (SELECT k FROM k) AS source_known,
       similar_artist_id IN (SELECT k FROM k) AS target_known, rows
FROM p WHERE NOT (artist_id IN (SELECT k FROM k)) OR NOT (similar_artist_id IN (SELECT k FROM k))
"""
TERM_ARTIST_COUNTS_SQL = (
    "SELECT term, count(DISTINCT artist_id) AS artists, count(*) AS rows FROM artist_term WHERE term IS NOT NULL GROUP BY term"
)
SONGS_WITH_MANY_TRACKS_SQL = """
SELECT song_id, count(DISTINCT track_id) AS tracks, count(*) AS rows, count(DISTINCT artist_id) AS artists
FROM song_info WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(DISTINCT track_id) > 1
"""


def _songs(spark, d):
    return read_table(spark, d, SONGS)


def _similar(spark, d):
    return read_table(spark, d, SIMILAR)


def _terms(spark, d):
    return read_table(spark, d, TERMS)


def artist_familiarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean familiarity per artist over its song records, defaulted zeros included."""
    return pop.artist_song_stats(_songs(spark, tables_dir)).select("artist_id", "familiarity")


def artist_song_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song records per artist: rows, not distinct songs."""
    return pop.artist_song_stats(_songs(spark, tables_dir)).select("artist_id", "song_count")


def similar_artist_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed similar-artist pairs per artist (out-degree), repeats and self-loops included."""
    return pop.similar_counts(_similar(spark, tables_dir))


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Familiarity x song records x similar pairs, for artists present in both inputs."""
    return pop.popularity(_songs(spark, tables_dir), _similar(spark, tables_dir))


def artist_popularity_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popularity counting each track once, distinct songs and distinct similar artists."""
    songs = _songs(spark, tables_dir).select("artist_id", "track_id", "song_id", "artist_familiarity")
    tracks = songs.dropDuplicates(["track_id"])
    s = tracks.groupBy("artist_id").agg(
        F.avg(parse_measure(F.col("artist_familiarity"))).alias("familiarity"),
        F.countDistinct("song_id").alias("songs"),
    )
    e = _similar(spark, tables_dir).select(strip_ws("artist_id").alias("a"), strip_ws("similar_artist_id").alias("b"))
    e = e.filter(present("a") & present("b") & (F.col("a") != F.col("b")))
    sim = e.groupBy(F.col("a").alias("artist_id")).agg(F.countDistinct("b").alias("similar"))
    return s.join(sim, "artist_id", "inner").select(
        "artist_id",
        "familiarity",
        "songs",
        "similar",
        (F.col("familiarity") * F.col("songs") * F.col("similar")).alias("popularity"),
    )


def trendsetters(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """The 30 most popular artists, ranked, ties by artist id."""
    return pop.top_artists(artist_popularity(spark, tables_dir), k)


def artists_missing_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists without popularity and why: no song records or no similar-artist pairs."""
    s = _songs(spark, tables_dir).select("artist_id").distinct().withColumn("src", F.lit(1))
    e = _similar(spark, tables_dir).select("artist_id").distinct().withColumn("src", F.lit(2))
    t = _terms(spark, tables_dir).select("artist_id").distinct().withColumn("src", F.lit(3))
    flags = (
        s.unionByName(e)
        .unionByName(t)
        .groupBy("artist_id")
        .agg(
            F.max(F.col("src") == 1).alias("has_songs"),
            F.max(F.col("src") == 2).alias("has_pairs"),
            F.max(F.col("src") == 3).alias("has_terms"),
        )
    )
    return flags.filter(~F.col("has_songs") | ~F.col("has_pairs"))


def artist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per artist with song records."""
    songs = _songs(spark, tables_dir)
    base = songs.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("track_id").alias("tracks"),
        F.countDistinct("song_id").alias("songs"),
        F.avg(parse_measure(F.col("artist_familiarity"))).alias("familiarity"),
        F.max(parse_measure(F.col("artist_hotness"))).alias("hotness"),
    )
    sim = pop.similar_counts(_similar(spark, tables_dir)).withColumnRenamed("similar_count", "similar_rows")
    terms = (
        _terms(spark, tables_dir)
        .filter(F.col("term").isNotNull())
        .groupBy("artist_id")
        .agg(F.countDistinct("term").alias("terms"))
    )
    out = base.join(sim, "artist_id", "left").join(terms, "artist_id", "left")
    return out.select(
        "artist_id",
        "rows",
        "tracks",
        "songs",
        "familiarity",
        "hotness",
        F.coalesce("similar_rows", F.lit(0)).cast("bigint").alias("similar_rows"),
        F.coalesce("terms", F.lit(0)).cast("bigint").alias("terms"),
    )


def dangling_similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar-artist pairs naming an artist that has no song records."""
    e = _similar(spark, tables_dir).select(
        strip_ws("artist_id").alias("artist_id"), strip_ws("similar_artist_id").alias("similar_artist_id")
    )
    e = e.filter(present("artist_id") & present("similar_artist_id"))
    pairs = e.groupBy("artist_id", "similar_artist_id").agg(F.count(F.lit(1)).alias("rows"))
    known = _songs(spark, tables_dir).select(strip_ws("artist_id").alias("k")).distinct()
    src = known.select(F.col("k").alias("artist_id"), F.lit(True).alias("source_known"))
    dst = known.select(F.col("k").alias("similar_artist_id"), F.lit(True).alias("target_known"))
    out = pairs.join(src, "artist_id", "left").join(dst, "similar_artist_id", "left")
    out = out.select(
        "artist_id",
        "similar_artist_id",
        F.coalesce("source_known", F.lit(False)).alias("source_known"),
        F.coalesce("target_known", F.lit(False)).alias("target_known"),
        "rows",
    )
    return out.filter(~F.col("source_known") | ~F.col("target_known"))


def term_artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each term is used: distinct artists and rows per term."""
    t = _terms(spark, tables_dir).filter(F.col("term").isNotNull())
    return t.groupBy("term").agg(F.countDistinct("artist_id").alias("artists"), F.count(F.lit(1)).alias("rows"))


def songs_with_many_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs released on more than one track."""
    s = _songs(spark, tables_dir).select("song_id", "track_id", "artist_id").filter(F.col("song_id").isNotNull())
    g = s.groupBy("song_id").agg(
        F.countDistinct("track_id").alias("tracks"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("artist_id").alias("artists"),
    )
    return g.filter(F.col("tracks") > 1)


def approx_distinct_songs_per_artist(spark: SparkSession, tables_dir: str, lg_buckets: int = 14) -> DataFrame:
    """Distinct songs per artist estimated by HyperLogLog sketches, merged across partitions; small counts are near exact."""
    s = _songs(spark, tables_dir).select("artist_id", "song_id").filter(F.col("song_id").isNotNull())
    return s.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("song_id", lg_buckets)).cast("bigint").alias("songs_estimate"))
