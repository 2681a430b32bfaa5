"""Artist popularity: mean familiarity x song records x listed similar artists.

Both counts include repeated rows. The per-artist aggregates are computed
with partial (map-side) aggregation, so an artist holding a large share of
the records costs no more than any other; the join that combines them runs
on one row per artist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.parsing import parse_measure


def artist_song_stats(songs_raw: DataFrame) -> DataFrame:
    """``(artist_id, familiarity, song_count)`` over every song row, defaulted zeros included."""
    return songs_raw.groupBy("artist_id").agg(
        F.avg(parse_measure(F.col("artist_familiarity"))).alias("familiarity"),
        F.count(F.lit(1)).alias("song_count"),
    )


def similar_counts(similar_raw: DataFrame) -> DataFrame:
    """``(artist_id, similar_count)``: rows listed per artist, repeats and self-loops included."""
    return similar_raw.groupBy("artist_id").agg(F.count(F.lit(1)).alias("similar_count"))


def popularity(songs_raw: DataFrame, similar_raw: DataFrame) -> DataFrame:
    """``(artist_id, familiarity, song_count, similar_count, popularity)`` for artists in both inputs."""
    s = artist_song_stats(songs_raw)
    e = similar_counts(similar_raw)
    return s.join(e, "artist_id", "inner").select(
        "artist_id",
        "familiarity",
        "song_count",
        "similar_count",
        (F.col("familiarity") * F.col("song_count") * F.col("similar_count")).alias("popularity"),
    )


def top_artists(pop: DataFrame, k: int = 30) -> DataFrame:
    """The k most popular artists, ties by artist id, with their 1-based rank.

    The limit becomes a per-partition top-k merged on the driver; only k rows
    are ranked afterwards.
    """
    from pyspark.sql import Window

    top = pop.orderBy(F.desc("popularity"), F.asc("artist_id")).limit(k)
    w = Window.orderBy(F.desc("popularity"), F.asc("artist_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "artist_id", "popularity")
