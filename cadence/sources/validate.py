"""Validation of the similar-artist and artist-term tables: accepted rows and quarantined rows with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.text import present, strip_ws


def split_similar(similar_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trims both ids; pairs missing an id are quarantined. Repeats and self-loops stay."""
    t = similar_raw.select(
        strip_ws("artist_id").alias("artist_id"),
        strip_ws("similar_artist_id").alias("similar_artist_id"),
        F.col("artist_id").alias("raw_artist_id"),
        F.col("similar_artist_id").alias("raw_similar_artist_id"),
    )
    ok = present("artist_id") & present("similar_artist_id")
    reason = F.when(~present("artist_id"), "missing artist_id").otherwise("missing similar_artist_id")
    accepted = t.filter(ok).select("artist_id", "similar_artist_id")
    quarantined = t.filter(~ok).select(
        F.col("raw_artist_id").alias("artist_id"), F.col("raw_similar_artist_id").alias("similar_artist_id"), reason.alias("reason")
    )
    return accepted, quarantined


def split_terms(terms_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trims artist ids; rows missing the artist or the term are quarantined. Terms stay exactly as given."""
    t = terms_raw.select(strip_ws("artist_id").alias("artist_id"), F.col("term"), F.col("artist_id").alias("raw_artist_id"))
    ok = present("artist_id") & F.col("term").isNotNull()
    reason = F.when(~present("artist_id"), "missing artist_id").otherwise("missing term")
    accepted = t.filter(ok).select("artist_id", "term")
    quarantined = t.filter(~ok).select(F.col("raw_artist_id").alias("artist_id"), "term", reason.alias("reason"))
    return accepted, quarantined
