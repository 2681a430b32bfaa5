"""Reading folders of ';' text files that start with a header line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.songs import typed_song_columns
from cadence.sources.tables import SONG_FIELDS

# A control character that no line holds keeps each line in one column; quotes are ordinary characters.
WHOLE_LINES = {"sep": "\u0001", "quote": "", "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(line, fields)`` of all files without each file's first line; blank lines are skipped."""
    lines = spark.read.schema("line string").options(**WHOLE_LINES, enforceSchema="true").csv(folder)
    return lines.withColumn("fields", F.split("line", ";", -1))


def song_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed songs, and the lines that are none with the reason."""
    place = {name: i for i, name in enumerate(SONG_FIELDS)}
    n = F.size("fields")
    reason = F.when(n != len(SONG_FIELDS), F.concat(F.lit("expected 26 fields, found "), n.cast("string"))).when(F.col("fields")[0] == "", "empty track_id")
    judged = lines.withColumn("reason", reason)
    accepted = judged.filter(F.col("reason").isNull()).select(*typed_song_columns(lambda name: F.get("fields", F.lit(place[name]))))
    return accepted, judged.filter(F.col("reason").isNotNull()).select("line", "reason")


def first_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """The first fields of each line under the given names; missing ones are empty."""
    return lines.select(*[F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(names)])
