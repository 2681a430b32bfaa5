"""The song catalogue table: one row per track, upserted by version.

An upsert writes the merged catalogue as a new version of the table and then
switches to it, so a stop on the way loses nothing. Small batches are added
beside the last version instead, and readers take the newest row of each track.
A batch that is run again gives the same table, because the winner of each track
is decided by its version key ``(sent_at, file_name, line_no)`` and never by
arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources import versions
from cadence.sources.songs import TYPED_COLUMNS

VERSION_COLS = ("version_sent_at", "version_file", "version_line")
CATALOGUE_COLUMNS = TYPED_COLUMNS + ("version_sent_at",)


def initial_catalogue(typed_songs: DataFrame) -> DataFrame:
    """One row per track from typed song records whose copies are identical."""
    base = typed_songs.dropDuplicates(["track_id"])
    return base.select(
        *TYPED_COLUMNS,
        F.lit(None).cast("timestamp").alias("version_sent_at"),
        F.lit(None).cast("string").alias("version_file"),
        F.lit(None).cast("long").alias("version_line"),
    )


def create(spark: SparkSession, path: str, typed_songs: DataFrame) -> None:
    """Writes the starting catalogue unless the table already exists."""
    if versions.read(spark, path) is None:
        versions.update(spark, path, lambda current: initial_catalogue(typed_songs) if current is None else current)


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """The winning delivered record per track: greatest (sent_at, file_name, line_no).

    A max over a struct is a partial aggregate, so a track delivered many
    times costs one buffer per task, not a group on one task.
    """
    fields = [c for c in TYPED_COLUMNS if c != "track_id"]
    best = deliveries.groupBy("track_id").agg(
        F.max(F.struct(F.col("sent_at"), F.col("file_name"), F.col("line_no"), *[F.col(c) for c in fields])).alias("v")
    )
    return best.select(
        "track_id",
        *[F.col(f"v.{c}").alias(c) for c in fields],
        F.col("v.sent_at").alias("version_sent_at"),
        F.col("v.file_name").alias("version_file"),
        F.col("v.line_no").alias("version_line"),
    ).select(*TYPED_COLUMNS, *VERSION_COLS)


def newest(rows: DataFrame) -> DataFrame:
    """The row with the newest version of each track.

    Struct ordering puts null fields first, so a row without a version loses to any delivery.
    """
    fields = [c for c in TYPED_COLUMNS if c != "track_id"]
    best = rows.groupBy("track_id").agg(F.max(F.struct(*VERSION_COLS, *fields)).alias("row"))
    return best.select("track_id", "row.*").select(*TYPED_COLUMNS, *VERSION_COLS)


def merged(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The catalogue with delivered records (typed, with sent_at, file_name, line_no) worked in."""
    key = F.struct(F.col("version_sent_at"), F.col("version_file"), F.col("version_line"))
    both = current.select(*TYPED_COLUMNS, *VERSION_COLS, F.lit(0).alias("src")).unionByName(
        latest_versions(deliveries).withColumn("src", F.lit(1))
    )
    # Per track keep the row with the newest version. Struct ordering puts null
    # fields first, so a catalogue row without a version loses to any delivery;
    # equal versions keep the stored row.
    ranked = both.groupBy("track_id").agg(
        F.max(
            F.struct(
                key.alias("k"),
                (-F.col("src")).alias("s"),
                F.struct(*[F.col(c) for c in TYPED_COLUMNS if c != "track_id"], *[F.col(c) for c in VERSION_COLS]).alias("row"),
            )
        ).alias("m")
    )
    return ranked.select("track_id", "m.row.*").select(*TYPED_COLUMNS, *VERSION_COLS)


def upsert(spark: SparkSession, path: str, deliveries: DataFrame) -> None:
    """Merges delivered records into the catalogue at ``path``."""
    versions.update(spark, path, lambda current: merged(current, deliveries))


def upsert_batch(spark: SparkSession, path: str, deliveries: DataFrame) -> None:
    """As ``upsert``, but writes only the delivered tracks, and the whole catalogue once these have piled up."""
    versions.add(spark, path, latest_versions(deliveries))
    if versions.crowded(spark, path):
        versions.update(spark, path, newest)


def read(spark: SparkSession, path: str) -> DataFrame:
    rows, additions = versions.read_parts(spark, path)
    return (newest(rows) if additions else rows).select(*CATALOGUE_COLUMNS)
