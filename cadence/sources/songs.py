"""Typing song records and parsing delivered ';' text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.parsing import MEASURES, parse_key, parse_measure
from cadence.sources.tables import SONG_FIELDS

# Identifying text fields copied unchanged into typed records.
TEXT_FIELDS = ("track_id", "song_id", "artist_id", "artist_name", "album", "title")

TYPED_COLUMNS = TEXT_FIELDS + ("duration", "loudness", "tempo", "song_key") + (
    "key_confidence",
    "artist_familiarity",
    "artist_hotness",
    "song_hotness",
)

HEADER_PREFIX = "track_id;"
BYTE_ORDER_MARK = "\ufeff"


def typed_song_columns(field) -> list[Column]:
    """Typed record columns from a function mapping a field name to its raw token."""
    out = [field(name).alias(name) for name in TEXT_FIELDS]
    for name in ("duration", "loudness", "tempo"):
        out.append(parse_measure(field(name)).alias(name))
    out.append(parse_key(field("song_key")).alias("song_key"))
    for name in ("key_confidence", "artist_familiarity", "artist_hotness", "song_hotness"):
        out.append(parse_measure(field(name)).alias(name))
    return out


def clean_song_measures(raw: DataFrame) -> DataFrame:
    """Typed songs: measures as doubles with 0.0 defaults, key as int with -1, text kept."""
    return raw.select(*typed_song_columns(F.col))


def measure_columns(raw: DataFrame, names=MEASURES) -> DataFrame:
    """Only the parsed measures a job needs, so the scan reads no other column."""
    return raw.select(*[parse_measure(F.col(n)).alias(n) for n in names])


def normalised_line(line) -> Column:
    """A delivered line without one trailing carriage return and a leading byte-order mark."""
    c = F.col(line) if isinstance(line, str) else line
    no_cr = F.regexp_replace(c, "\r\\z", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``text``, ``fields`` and ``kind`` (header, blank, accepted, quarantined) and ``reason``."""
    text = normalised_line(line_col)
    df = lines.withColumn("text", text)
    fields = F.split(F.col("text"), ";", -1)
    df = df.withColumn("fields", fields)
    is_header = F.col("text").startswith(HEADER_PREFIX)
    is_blank = F.col("text").rlike(r"^\s*$")
    n = F.size("fields")
    bad_count = n != F.lit(len(SONG_FIELDS))
    empty_id = F.col("fields")[0] == F.lit("")
    kind = (
        F.when(is_header, "header")
        .when(is_blank, "blank")
        .when(bad_count | empty_id, "quarantined")
        .otherwise("accepted")
    )
    reason = (
        F.when(kind != "quarantined", F.lit(None).cast("string"))
        .when(bad_count, F.concat(F.lit("expected 26 fields, found "), n.cast("string")))
        .otherwise(F.lit("empty track_id"))
    )
    return df.withColumn("kind", kind).withColumn("reason", reason)


def parse_accepted_lines(classified: DataFrame, keep=("file_name", "line_no")) -> DataFrame:
    """Typed records of accepted lines, fields taken by position."""
    pos = {name: i for i, name in enumerate(SONG_FIELDS)}
    acc = classified.filter(F.col("kind") == "accepted")
    return acc.select(*[F.col(k) for k in keep], *typed_song_columns(lambda name: F.col("fields")[pos[name]]))
