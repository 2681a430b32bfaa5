"""Streaming ingest, catalogue upsert, popularity and loudness scoring.

Each job reads new Parquet files from a source folder as they appear, works
on each micro-batch with ``foreachBatch`` and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off. Writes are
idempotent (keyed appends and bucket replacements), so a batch that is run
again after a failure adds nothing twice. ``available_now`` processes what
is there and stops; otherwise the query keeps running and is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.nearest import nearest_1d
from cadence.functions.parsing import parse_measure
from cadence.plans.song_kmeans import LOUDNESS_CENTRES
from cadence.sources import catalogue, keyed, versions
from cadence.sources import songs as song_src
from cadence.sources.tables import SONG_FIELDS

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
SONG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in SONG_FIELDS])
LINE_KEY = ["file_name", "line_no"]


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return writer.start()


def ingest_song_lines(spark: SparkSession, source: str, out_dir: str, checkpoint: str | None = None,
                      files_per_batch: int = 1, available_now: bool = True) -> DataFrame | None:
    """Parses arriving lines; appends accepted songs to ``<out>/songs`` and quarantined lines to ``<out>/quarantine``.

    A line that arrives again (same file and line number) is dropped.
    """
    ckpt = checkpoint or f"{out_dir}/_checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = song_src.classify_lines(batch.dropDuplicates(LINE_KEY))
        accepted = song_src.parse_accepted_lines(lines)
        quarantined = lines.filter(F.col("kind") == "quarantined").select("file_name", "line_no", "line", "reason")
        keyed.append_new_keys(spark, f"{out_dir}/songs", accepted, LINE_KEY)
        keyed.append_new_keys(spark, f"{out_dir}/quarantine", quarantined, LINE_KEY)

    q = _run(_source(spark, source, LINE_SCHEMA, files_per_batch), handle, ckpt, available_now)
    return q if q is not None else spark.read.parquet(f"{out_dir}/songs")


def merge_song_lines(spark: SparkSession, source: str, catalogue_path: str, out_dir: str, checkpoint: str | None = None,
                     files_per_batch: int = 1, available_now: bool = True) -> DataFrame | None:
    """Upserts each batch of arriving records into the catalogue; the latest-sent version wins whenever it arrives."""
    ckpt = checkpoint or f"{out_dir}/_checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = song_src.classify_lines(batch.dropDuplicates(LINE_KEY))
        quarantined = lines.filter(F.col("kind") == "quarantined").select("file_name", "line_no", "line", "reason")
        keyed.append_new_keys(spark, f"{out_dir}/quarantine", quarantined, LINE_KEY)
        accepted = song_src.parse_accepted_lines(lines, keep=("file_name", "line_no", "sent_at")).cache()
        try:
            if not accepted.isEmpty():
                catalogue.upsert_batch(spark, catalogue_path, accepted)
        finally:
            accepted.unpersist()

    q = _run(_source(spark, source, LINE_SCHEMA, files_per_batch), handle, ckpt, available_now)
    return q if q is not None else catalogue.read(spark, catalogue_path)


def stream_popularity(spark: SparkSession, source: str, similar: DataFrame, out_dir: str, checkpoint: str | None = None,
                      files_per_batch: int = 1, available_now: bool = True) -> DataFrame | None:
    """Keeps per-artist familiarity sums and record counts as streaming state; each batch
    replaces the popularity rows of the artists it changed in ``<out>/popularity``.
    """
    ckpt = checkpoint or f"{out_dir}/_checkpoint"
    counts = similar.groupBy("artist_id").agg(F.count(F.lit(1)).alias("similar_count"))
    songs = _source(spark, source, SONG_SCHEMA, files_per_batch)
    state = songs.groupBy("artist_id").agg(
        F.sum(parse_measure(F.col("artist_familiarity"))).alias("fam_sum"), F.count(F.lit(1)).alias("song_count")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(counts, "artist_id", "inner").select(
            "artist_id",
            (F.col("fam_sum") / F.col("song_count")).alias("familiarity"),
            "song_count",
            "similar_count",
            (F.col("fam_sum") / F.col("song_count") * F.col("song_count") * F.col("similar_count")).alias("popularity"),
        )
        rows = rows.persist()  # read twice below; the stateful aggregation runs once
        try:
            keyed.replace_rows(spark, f"{out_dir}/popularity", rows, ["artist_id"])
        finally:
            rows.unpersist()

    writer = state.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", ckpt)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        table = versions.read(spark, f"{out_dir}/popularity")
        if table is None:
            return spark.createDataFrame([], "artist_id string, familiarity double, song_count bigint, similar_count bigint, popularity double")
        return table
    return writer.start()


def score_loudness(spark: SparkSession, source: str, out_dir: str, checkpoint: str | None = None,
                   files_per_batch: int = 1, available_now: bool = True) -> DataFrame | None:
    """Scores each arriving accepted record against the fixed loudness centres; each record once."""
    ckpt = checkpoint or f"{out_dir}/_checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = song_src.classify_lines(batch.dropDuplicates(LINE_KEY))
        acc = lines.filter(F.col("kind") == "accepted").select(
            "file_name", "line_no", F.col("fields")[0].alias("track_id"), parse_measure(F.col("fields")[6]).alias("loudness")
        )
        scored = acc.withColumn("cluster", nearest_1d(F.col("loudness"), LOUDNESS_CENTRES))
        keyed.append_new_keys(spark, f"{out_dir}/scores", scored, LINE_KEY)

    q = _run(_source(spark, source, LINE_SCHEMA, files_per_batch), handle, ckpt, available_now)
    return q if q is not None else spark.read.parquet(f"{out_dir}/scores")
