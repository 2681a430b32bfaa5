"""Result folders and tables that are written more than once."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cadence.plans import artists, ingest
from cadence.sources import commits, keyed, versions


def test_stop_between_writing_and_switching_loses_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    old = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    keyed.replace_rows(spark, path, old, ["k"])
    new = spark.range(90, 110).select(F.col("id").alias("k"), F.lit("new").alias("v"))

    with monkeypatch.context() as m:
        m.setattr(versions, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            keyed.replace_rows(spark, path, new, ["k"])
    assert versions.read(spark, path).where("v = 'old'").count() == 100
    for _ in range(3):
        keyed.replace_rows(spark, path, new, ["k"])
    rows = {r["k"]: r["v"] for r in versions.read(spark, path).collect()}
    assert rows == {k: "new" if k >= 90 else "old" for k in range(110)}


def test_two_writers_lose_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    row = lambda k, v: spark.createDataFrame([(k, v)], "k int, v string")
    keyed.replace_rows(spark, path, row(0, "start"), ["k"])

    def slower(*args):
        """Another writer is quicker."""
        monkeypatch.undo()
        keyed.replace_rows(spark, path, row(1, "other"), ["k"])
        return commits.commit(*args)

    monkeypatch.setattr(versions, "commit", slower)
    keyed.replace_rows(spark, path, row(2, "own"), ["k"])
    assert sorted(map(tuple, versions.read(spark, path).collect())) == [(0, "start"), (1, "other"), (2, "own")]


def test_distinct_song_estimates_are_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in artists._songs(spark, sf001).where("song_id is not null").groupBy("artist_id").agg(F.count_distinct("song_id")).collect()}
    for r in artists.approx_distinct_songs_per_artist(spark, sf001).collect():
        assert abs(r["songs_estimate"] - exact[r["artist_id"]]) <= 0.05 * exact[r["artist_id"]]


def test_import_drops_headers_and_quarantines_lines(spark, tmp_path):
    """The records are made up for the test."""
    song = ";".join(["TR1", *["x"] * 4, " 200.5 ", "nan", *["x"] * 9, "AR1", 'A "quoted" name', *["x"] * 8])
    files = {"songs": ["header", song, song + ";more", song.replace("TR1", "", 1)], "similar": ["header", "AR1;AR2;x", "AR1;"], "terms": ["header", "AR1; Rock ;x"]}
    for name, lines in files.items():
        for k in range(2):
            (tmp_path / name).mkdir(exist_ok=True)
            (tmp_path / name / f"{k}.txt").write_text("\n".join(lines) + "\n")
    out = ingest.import_text_files(spark, *[str(tmp_path / name) for name in files], out_dir=str(tmp_path / "out"))
    got = sorted((r["source"], r["artist_id"], r["item"], r["duration"], r["loudness"]) for r in out.collect())
    assert got[::2] == got[1::2] == [("artist_terms", "AR1", " Rock ", None, None), ("similar_artists", "AR1", "", None, None), ("similar_artists", "AR1", "AR2", None, None), ("songs", "AR1", "TR1", 200.5, 0.0)]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 4
