"""Token parsing, delivered-line loading, the catalogue upsert and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import duckdb
import pytest

from cadence.functions.parsing import parse_key, parse_measure
from cadence.plans import ingest
from cadence.sources import catalogue, commits, loads, versions
from cadence.sources import songs as song_src
from cadence.sources.tables import SONG_FIELDS
from cadence.streaming import jobs
from tests import brute


def test_token_rules(spark):
    toks = ["NA", "", "nan", "inf", "1.5", " -2e1 ", "1e400", "12,5", "1.2.3", "?", None]
    df = spark.createDataFrame([(t,) for t in toks], "t string")
    got = [r[0] for r in df.select(parse_measure("t")).collect()]
    assert got == [0.0, 0.0, 0.0, 0.0, 1.5, -20.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    keys = spark.createDataFrame([(t,) for t in ["5", "5.0", "NA", " 3", "-2", "12"]], "t string")
    assert [r[0] for r in keys.select(parse_key("t")).collect()] == [5, -1, -1, -1, -2, 12]


def _line(track="TR1", loud="-5.0", extra=None):
    fields = ["x"] * 26
    fields[0] = track
    fields[6] = loud
    if extra is not None:
        fields.append(extra)
    return ";".join(fields)


def test_line_classes(spark):
    header = ";".join(SONG_FIELDS)
    # made-up delivery lines for the test
    lines = [
        ("f", 1, "\ufeff" + header),
        ("f", 2, _line() + "\r"),
        ("f", 3, "   "),
        ("f", 4, _line(extra="")),
        ("f", 5, _line(track="")),
        ("f", 6, "#eof"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    kinds = {r["line_no"]: r["kind"] for r in song_src.classify_lines(df).collect()}
    assert kinds == {1: "header", 2: "accepted", 3: "blank", 4: "quarantined", 5: "quarantined", 6: "quarantined"}


def test_load_song_info_matches_plain_parse(spark, sf001):
    got = {(r["file_name"], r["line_no"]): r for r in ingest.load_song_info(spark, sf001).collect()}
    rows = duckdb.sql(f"SELECT DISTINCT file_name, line_no, line FROM '{sf001}/song_info_lines.parquet'").fetchall()
    want = {}
    for f, n, line in rows:
        t = line[:-1] if line.endswith("\r") else line
        t = t[1:] if t.startswith("\ufeff") else t
        if t.startswith("track_id;") or t.strip() == "":
            continue
        parts = t.split(";")
        if len(parts) != 26 or parts[0] == "":
            continue
        want[(f, n)] = (parts[0], brute.parse(parts[6]), parts[23])
    assert set(got) == set(want)
    for k, (track, loud, song) in want.items():
        r = got[k]
        assert (r["track_id"], r["loudness"], r["song_id"]) == (track, loud, song)


def test_rerun_adds_no_row_twice(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    a = ingest.load_song_info(spark, sf0001, out_dir=out).count()
    b = ingest.load_song_info(spark, sf0001, out_dir=out).count()
    assert a == b


def test_merge_keeps_latest_sent_version(spark, sf001):
    got = {r["track_id"]: r for r in ingest.merge_song_deliveries(spark, sf001).collect()}
    base = duckdb.sql(f"SELECT DISTINCT ON (track_id) track_id FROM '{sf001}/song_info.parquet'").fetchall()
    lines = duckdb.sql(
        f"SELECT DISTINCT file_name, line_no, sent_at, line FROM '{sf001}/song_info_lines.parquet'"
    ).fetchall()
    best = {}
    for f, n, sent, line in lines:
        t = line[:-1] if line.endswith("\r") else line
        t = t[1:] if t.startswith("\ufeff") else t
        parts = t.split(";")
        if t.startswith("track_id;") or t.strip() == "" or len(parts) != 26 or parts[0] == "":
            continue
        key = (sent.replace(tzinfo=None), f, n)
        if parts[0] not in best or key > best[parts[0]][0]:
            best[parts[0]] = (key, brute.parse(parts[25]))
    assert set(got) == {t for (t,) in base} | set(best)
    for track, (key, hot) in best.items():
        assert got[track]["version_sent_at"] == key[0]
        assert got[track]["song_hotness"] == hot


def test_streaming_ingest_restarts_without_repeats(spark):
    src = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-")
    t0 = dt.datetime(2026, 1, 1)
    # made-up delivery lines for the test; line 2 arrives twice
    first = [("f1", 1, t0, t0, ";".join(SONG_FIELDS)), ("f1", 2, t0, t0, _line("TRA", "-21")), ("f1", 3, t0, t0, "bad")]
    second = [("f1", 2, t0, t0, _line("TRA", "-21")), ("f2", 1, t0, t0, _line("TRB", "-4.9"))]
    schema = jobs.LINE_SCHEMA
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(src)
    jobs.score_loudness(spark, src, out)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    res = jobs.score_loudness(spark, src, out)
    got = sorted((r["file_name"], r["line_no"], r["cluster"]) for r in res.collect())
    assert got == [("f1", 2, 1), ("f2", 1, 3)]
    quarantine = spark.read.parquet(os.path.join(out, "scores")).count()
    assert quarantine == 2


def test_a_batch_writes_only_its_own_tracks(spark, tmp_path, monkeypatch):
    src, out, path = (str(tmp_path / name) for name in ("arrivals", "stream", "catalogue"))
    # made-up songs and delivery lines for the test
    rng = random.Random(1)
    songs = spark.createDataFrame([tuple([f"TR{i}", *[f"x{rng.random()}" for _ in range(25)]]) for i in range(500)], SONG_FIELDS)
    catalogue.create(spark, path, song_src.clean_song_measures(songs))
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    batches = [
        [("f3", 1, day[2], day[2], _line("TR1", "-3"))],
        [("f2", 1, day[1], day[3], _line("TR1", "-2")), ("f2", 2, day[1], day[3], _line("NEW", "-2"))],
        [("f3", 1, day[2], day[3], _line("TR1", "-3"))],
    ]

    def arrive(lines):
        spark.createDataFrame(lines, jobs.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        rows = {r["track_id"]: (r["loudness"], r["version_sent_at"]) for r in jobs.merge_song_lines(spark, src, path, out).collect()}
        assert len(rows) == (500 if lines is batches[0] else 501) and rows["TR1"] == (-3.0, day[2]) and rows["TR2"] == (0.0, None)
        return rows

    for lines in batches:
        rows = arrive(lines)
    assert rows["NEW"] == (-2.0, day[1])
    assert spark.read.parquet(f"{path}/version-*", f"{path}/addition-*").count() == 500 + 4
    # Once additions have piled up, the catalogue is written anew.
    monkeypatch.setattr(versions, "MOST_ADDITIONS", 4)
    assert arrive(batches[2]) == rows
    assert versions.read_parts(spark, path)[1] == 0 and versions.read(spark, path).count() == 501


def song_rows(table):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in table.select("file_name", "line_no", "track_id", "duration", "song_hotness").collect())


def test_files_are_loaded_once_month_by_month(spark, sf0001, tmp_path):
    lines = {(f, n): (str(at)[:7], line) for f, n, at, line in duckdb.sql(f"SELECT file_name, line_no, received_at, line FROM '{sf0001}/song_info_lines.parquet'").fetchall()}
    months = {}
    for (f, _), (month, _) in lines.items():
        months[f] = max(month, months.get(f, ""))
    for _ in range(2):  # the second time, all files are there
        report = {str(r["month"])[:7]: r for r in ingest.load_further_files(spark, sf0001, str(tmp_path)).collect()}
        whole = song_rows(ingest.load_song_info(spark, sf0001))
        assert song_rows(loads.loaded(spark, str(tmp_path), "songs")) == whole
        assert len(report) == len(set(months.values())) and commits.complete_runs(spark, str(tmp_path))[len(report):] == []
        seen, so_far = set(), 0
        for month in sorted(report):
            own = [r for r in whole if months[r[0]] == month]
            tracks, so_far = {r[2] for r in own}, so_far + len(own)
            r = report[month]
            assert (r["files"], r["added"], r["new_tracks"], r["table_rows"]) == (sum(m == month for m in months.values()), len(own), len(tracks - seen), so_far)
            seen |= tracks


def test_stopped_and_simultaneous_loads(spark, tmp_path, monkeypatch):
    """The records are made up for the test."""
    line = lambda track: ";".join([track, *["x"] * 25])
    deliver = lambda *files: spark.createDataFrame([(f, n, line(f"{f}{n}") if n else "bad") for f in files for n in range(3)], "file_name string, line_no long, line string")
    out = str(tmp_path)
    tracks = lambda: sorted(r["track_id"] for r in loads.loaded(spark, out, "songs").collect())
    loads.load_files(spark, deliver("a"), out, "1")
    with monkeypatch.context() as m:
        m.setattr(loads, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.load_files(spark, deliver("a", "b"), out, "2")
    assert tracks() == ["a1", "a2"]

    def slower(*args):
        """Another load of file b is quicker."""
        monkeypatch.undo()
        loads.load_files(spark, deliver("b"), out, "other")
        return commits.commit(*args)

    monkeypatch.setattr(loads, "commit", slower)
    loads.load_files(spark, deliver("a", "b", "c"), out, "2")
    assert tracks() == ["a1", "a2", "b1", "b2", "c1", "c2"]
    assert {r["file_name"]: r["load"] for r in loads.loaded(spark, out, "quarantine").collect()} == {"a": "1", "b": "other", "c": "2"}
