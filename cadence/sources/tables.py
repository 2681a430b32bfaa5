"""Reading the catalogue tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 26 fields of a delivered song record, in record order.
SONG_FIELDS = (
    "track_id",
    "audio_md5",
    "end_of_fade_in",
    "start_of_fade_out",
    "analysis_sample_rate",
    "duration",
    "loudness",
    "tempo",
    "song_key",
    "key_confidence",
    "song_mode",
    "mode_confidence",
    "time_signature",
    "time_signature_confidence",
    "danceability",
    "energy",
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_familiarity",
    "artist_hotness",
    "genre",
    "album",
    "song_id",
    "title",
    "song_hotness",
)

SONGS = "song_info"
SONG_LINES = "song_info_lines"
SONG_FILES = "song_info_files"
SIMILAR = "similar_artist"
TERMS = "artist_term"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A catalogue table; callers project the columns they need so the scan prunes."""
    return spark.read.parquet(table_path(tables_dir, name))
