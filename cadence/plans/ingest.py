"""Ingest jobs: delivered song lines, validated pairs and terms, the catalogue upsert and a delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.plans.song_features import ONE_D_TASKS, cluster_songs, track_labels
from cadence.session import output_dir, work_dir
from cadence.sources import catalogue, delimited, loads, versions
from cadence.sources import songs as song_src
from cadence.sources.tables import SIMILAR, SONG_FILES, SONG_LINES, SONGS, TERMS, read_table
from cadence.sources.validate import split_similar, split_terms


# Reference SQL (DuckDB, over views named after the tables) of the delivery report.
DELIVERY_LATENESS_REPORT_SQL = r"""
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM song_info_lines),
t AS (SELECT *, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text FROM l),
k AS (SELECT *, CASE WHEN starts_with(text, 'track_id;') THEN 'header'
                     WHEN regexp_full_match(text, '\s*') THEN 'blank'
                     WHEN len(string_split(text, ';')) <> 26 OR split_part(text, ';', 1) = '' THEN 'quarantined'
                     ELSE 'accepted' END AS kind FROM t)
SELECT file_name, min(sent_at) AS sent_at, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS header_lines,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines, count(*) FILTER (WHERE kind = 'accepted') AS accepted_lines,
       count(*) FILTER (WHERE kind = 'quarantined') AS quarantined_lines,
       min(received_at) > min(sent_at) + INTERVAL 24 HOURS AS late
FROM k GROUP BY file_name
"""

DELIVERY_COMPLETENESS_SQL = """
WITH m AS (SELECT file_name, any_value(line_count) AS expected FROM song_info_files GROUP BY file_name),
l AS (SELECT DISTINCT file_name, line_no FROM song_info_lines),
c AS (SELECT file_name, any_value(expected) AS expected_lines, count(line_no) AS received_lines,
             count(*) FILTER (WHERE line_no BETWEEN 1 AND expected) AS numbered
      FROM m FULL JOIN l USING (file_name) GROUP BY file_name)
SELECT file_name, expected_lines, received_lines, greatest(expected_lines, 0) - numbered AS missing_lines,
       CASE WHEN received_lines = 0 THEN 'absent' WHEN expected_lines IS NULL THEN 'unannounced'
            WHEN greatest(expected_lines, 0) > numbered THEN 'incomplete'
            WHEN received_lines > expected_lines THEN 'surplus' ELSE 'complete' END AS status
FROM (SELECT file_name, expected_lines, received_lines, CASE WHEN expected_lines IS NOT NULL THEN numbered END AS numbered FROM c)
"""


def delivered_lines(lines_raw: DataFrame) -> DataFrame:
    """Lines once per (file_name, line_no), classified; copies of a line are identical."""
    once = lines_raw.dropDuplicates(["file_name", "line_no"])
    return song_src.classify_lines(once)


def append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> None:
    """Appends the rows whose key the table at ``path`` does not hold yet."""
    if versions.exists(spark, path):
        have = spark.read.schema(df.schema).parquet(path).select(*key)
        df = df.join(have, key, "left_anti")
    df.write.mode("append").parquet(path)


def load_song_info(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parses delivered ';' lines into typed songs; headers and blanks skipped, malformed lines quarantined.

    Accepted rows go to ``<out>/songs`` and quarantined lines with a reason to
    ``<out>/quarantine``; rows already present (by file and line) are not
    added again, so a rerun on the same lines changes nothing.
    """
    target = out_dir or output_dir(spark, "song-ingest")
    lines = delivered_lines(read_table(spark, tables_dir, SONG_LINES)).cache()
    try:
        accepted = song_src.parse_accepted_lines(lines)
        quarantined = lines.filter(F.col("kind") == "quarantined").select("file_name", "line_no", "line", "reason")
        append_new(spark, accepted, f"{target}/songs", ["file_name", "line_no"])
        append_new(spark, quarantined, f"{target}/quarantine", ["file_name", "line_no"])
    finally:
        lines.unpersist()
    # The folder may hold the songs of earlier deliveries too.
    own = read_table(spark, tables_dir, SONG_LINES).select("file_name", "line_no")
    return spark.read.parquet(f"{target}/songs").join(own, ["file_name", "line_no"], "left_semi")


def load_further_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads delivered files month by month into one songs table and reports what every load added.

    A file belongs to the month in which its last line arrived. Files that an
    earlier load or run put into ``out_dir`` are skipped. ``new_tracks`` counts
    the tracks that the table lacked before the load.
    """
    target = out_dir or output_dir(spark, "song-loads")
    lines = read_table(spark, tables_dir, SONG_LINES)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(F.max("received_at").cast("timestamp")) / 86_400_000_000).cast("int"))
    months = lines.groupBy("file_name").agg(F.trunc(day, "month").cast("string").alias("month"))
    # Dealt by month once, so that each load reads its own files only.
    offered = f"{work_dir(spark, 'deliveries')}/lines"
    lines.select("file_name", "line_no", "line").join(months, "file_name").write.partitionBy("month").parquet(offered)
    offered = spark.read.schema("file_name string, line_no long, line string, month string").parquet(offered)
    for (month,) in months.select("month").distinct().orderBy("month").collect():
        loads.load_files(spark, offered.filter(F.col("month") == month).drop("month"), target, month)

    files = loads.loaded(spark, target, "files")
    if files is None:
        return spark.createDataFrame([], "month date, files bigint, added bigint, quarantined bigint, new_tracks bigint, table_rows bigint")
    songs, count = loads.loaded(spark, target, "songs"), F.count(F.lit(1))
    first = songs.groupBy("track_id").agg(F.min("load").alias("load"))
    parts = {"files": files, "added": songs, "quarantined": loads.loaded(spark, target, "quarantine"), "new_tracks": first}
    report = None
    for name, rows in parts.items():
        counts = rows.groupBy("load").agg(count.alias(name))
        report = counts if report is None else report.join(counts, "load", "left")
    report = report.fillna(0)
    # One row per load, so a single partition is right here.
    return report.select(F.col("load").cast("date").alias("month"), *parts, F.sum("added").over(Window.orderBy("load")).alias("table_rows"))


def load_similar_artists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated directed pairs: ids trimmed, pairs missing an id quarantined with a reason."""
    target = out_dir or output_dir(spark, "similar-artists")
    accepted, quarantined = split_similar(read_table(spark, tables_dir, SIMILAR))
    versions.write_once(accepted, f"{target}/edges")
    versions.write_once(quarantined, f"{target}/quarantine")
    return spark.read.parquet(f"{target}/edges")


def load_artist_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated terms: artist ids trimmed, rows missing artist or term quarantined with a reason."""
    target = out_dir or output_dir(spark, "artist-terms")
    accepted, quarantined = split_terms(read_table(spark, tables_dir, TERMS))
    versions.write_once(accepted, f"{target}/terms")
    versions.write_once(quarantined, f"{target}/quarantine")
    return spark.read.parquet(f"{target}/terms")


def accepted_deliveries(lines_raw: DataFrame) -> DataFrame:
    """Typed accepted records with their version key (sent_at, file_name, line_no)."""
    lines = delivered_lines(lines_raw)
    return song_src.parse_accepted_lines(lines, keep=("file_name", "line_no", "sent_at"))


def merge_song_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upserts delivered records into the catalogue by track id; the latest-sent version wins.

    The catalogue starts from ``song_info`` and lives at ``<out>/catalogue``;
    malformed lines are quarantined as the line loader does.
    """
    target = out_dir or output_dir(spark, "catalogue")
    path = f"{target}/catalogue"
    catalogue.create(spark, path, song_src.clean_song_measures(read_table(spark, tables_dir, SONGS)))
    lines_raw = read_table(spark, tables_dir, SONG_LINES)
    lines = delivered_lines(lines_raw)
    append_new(
        spark,
        lines.filter(F.col("kind") == "quarantined").select("file_name", "line_no", "line", "reason"),
        f"{target}/quarantine",
        ["file_name", "line_no"],
    )
    catalogue.upsert(spark, path, accepted_deliveries(lines_raw))
    return catalogue.read(spark, path)


def delivery_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: sent and received times, line kinds and whether it arrived over a day late."""
    lines = delivered_lines(read_table(spark, tables_dir, SONG_LINES))
    g = lines.groupBy("file_name").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "blank").alias("blank_lines"),
        F.count_if(F.col("kind") == "accepted").alias("accepted_lines"),
        F.count_if(F.col("kind") == "quarantined").alias("quarantined_lines"),
    )
    late = F.col("first_received") > F.col("sent_at") + F.expr("INTERVAL 24 HOURS")
    return g.withColumn("late", late)


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every announced or delivered file with the lines expected, received and missing, and what that makes it.

    ``absent`` files sent no line, ``unannounced`` ones have no line count in
    the manifest; others are ``incomplete``, ``surplus`` or ``complete``.
    """
    manifest = read_table(spark, tables_dir, SONG_FILES).groupBy("file_name").agg(F.max("line_count").alias("expected"))
    arrived = read_table(spark, tables_dir, SONG_LINES).select("file_name", "line_no").distinct()
    files = manifest.join(arrived, "file_name", "full").groupBy("file_name").agg(
        F.max("expected").alias("expected_lines"),
        F.count("line_no").alias("received_lines"),
        F.count_if(F.col("line_no").between(F.lit(1), F.col("expected"))).alias("numbered"),
    )
    missing = F.when(F.col("expected_lines").isNotNull(), F.greatest("expected_lines", F.lit(0)) - F.col("numbered"))
    status = (
        F.when(F.col("received_lines") == 0, "absent")
        .when(F.col("expected_lines").isNull(), "unannounced")
        .when(F.col("missing_lines") > 0, "incomplete")
        .when(F.col("received_lines") > F.col("expected_lines"), "surplus")
        .otherwise("complete")
    )
    return files.withColumn("missing_lines", missing).select("file_name", "expected_lines", "received_lines", "missing_lines", status.alias("status"))


def import_text_files(spark: SparkSession, songs: str, similar: str, terms: str, out_dir: str | None = None) -> DataFrame:
    """Imports folders of ';' text files of songs, similar artists and artist terms, each file with a header line.

    Writes typed tables to ``<out>/songs``, ``similar_artists`` and
    ``artist_terms``, and song lines without 26 fields or without a track id
    to ``<out>/quarantine`` with a reason. Returns one row per accepted line:
    ``source``, ``artist_id``, ``item`` (track, similar artist or term) and,
    for songs, the measures.
    """
    target = out_dir or output_dir(spark, "text-import")
    accepted, quarantined = delimited.song_records(delimited.read_lines(spark, songs))
    tables = {
        "songs": accepted,
        "quarantine": quarantined,
        "similar_artists": delimited.first_fields(delimited.read_lines(spark, similar), ("artist_id", "similar_artist_id")),
        "artist_terms": delimited.first_fields(delimited.read_lines(spark, terms), ("artist_id", "term")),
    }
    for name, table in tables.items():
        versions.write_once(table, f"{target}/{name}")
    measures = ("duration", "loudness", "tempo", "artist_familiarity", "artist_hotness", "song_hotness")
    items = {"songs": "track_id", "similar_artists": "similar_artist_id", "artist_terms": "term"}
    parts = [
        spark.read.parquet(f"{target}/{name}").select(
            F.lit(name).alias("source"), "artist_id", F.col(item).alias("item"), *[F.col(m) if name == "songs" else F.lit(None).cast("double").alias(m) for m in measures]
        )
        for name, item in items.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def recluster_after_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracks by their loudness, length, tempo and hotness group before and after the deliveries are merged.

    Both catalogues are clustered with every track counted once. The new
    catalogue stays at ``<out>/catalogue`` and every track's new groups at
    ``<out>/groups``. New tracks have the old group ``added``.
    """
    target = out_dir or output_dir(spark, "recluster")
    old = read_table(spark, tables_dir, SONGS).dropDuplicates(["track_id"])
    new = merge_song_deliveries(spark, tables_dir, target)
    typed = {"measure": lambda c: c}
    versions.write_once(track_labels(new, *cluster_songs(new, **typed), **typed), f"{target}/groups")
    before = track_labels(old, *cluster_songs(old))
    pairs = spark.read.parquet(f"{target}/groups").alias("n").join(before.alias("o"), "track_id", "left")
    moves = [F.struct(F.lit(t).alias("feature"), F.coalesce(f"o.{t}", F.lit("added")).alias("old_label"), F.col(f"n.{t}").alias("new_label")) for t in ONE_D_TASKS]
    return pairs.select(F.inline(F.array(*moves))).groupBy("feature", "old_label", "new_label").agg(F.count(F.lit(1)).alias("tracks"))
