"""Jobs on songs, pairs and terms against plain Python on a small table folder."""

from __future__ import annotations

import statistics
from collections import Counter

import duckdb
import pytest

from cadence.plans import ingest, song_kmeans, song_quality
from tests import brute

MEASURES = ("loudness", "duration", "tempo", "song_hotness", "artist_hotness")
NAMES = {
    "loudness": ("quiet", "medium", "loud"), "duration": ("short", "medium", "long"),
    "tempo": ("slow", "medium", "fast"), "song_hotness": ("cool", "mild", "hot"),
}
CENTRES = {0: (0.0, 0.3), 1: (0.4, 0.5), 2: (0.8, 0.8)}


@pytest.fixture(scope="module")
def songs(sf0001):
    """Delivered rows as {measure: number}, with the track and whether its song hotness is a number."""
    rows = duckdb.sql(f"SELECT track_id, song_hotness, {', '.join(MEASURES)} FROM '{sf0001}/song_info.parquet'").fetchall()
    return [{"track_id": t, "token": token, **dict(zip(MEASURES, map(brute.parse, values)))} for t, token, *values in rows]


@pytest.fixture(scope="module")
def clusters(songs):
    """Last cluster of every row, and centres of all rounds, by measure."""
    return {m: brute.kmeans_1d([s[m] for s in songs]) for m in NAMES}


def grouped(songs, clusters, measure, value):
    groups = {}
    for s, c in zip(songs, clusters[measure][0]):
        groups.setdefault((measure, c), []).append(s[value])
    return groups


def test_cluster_tables(spark, sf0001, songs, clusters):
    own = {k: v for m in NAMES for k, v in grouped(songs, clusters, m, m).items()}
    labels = {(r["task"], r["cluster"]): tuple(r)[2:] for r in song_kmeans.label_clusters(spark, sf0001).collect()}
    assert labels == {(m, c): (NAMES[m][c - 1], len(v), pytest.approx(statistics.mean(v))) for (m, c), v in own.items()}
    profile = {(r["task"], r["cluster"]): tuple(r)[2:] for r in song_kmeans.cluster_profile(spark, sf0001).collect()}
    assert profile == {k: (len(v), min(v), pytest.approx(statistics.mean(v)), max(v), pytest.approx(statistics.pstdev(v), abs=1e-9)) for k, v in own.items()}
    hotness = {(r["task"], r["cluster"]): tuple(r)[2:] for r in song_kmeans.hotness_by_feature_cluster(spark, sf0001).collect()}
    expected = {k: v for m in ("loudness", "duration", "tempo") for k, v in grouped(songs, clusters, m, "song_hotness").items()}
    assert hotness == {k: (len(v), pytest.approx(statistics.mean(v)), pytest.approx(v.count(0.0) / len(v))) for k, v in expected.items()}
    trace = {(r["feature"], r["round"], r["cluster"]): (r["centre"], r["n"]) for r in song_kmeans.kmeans_centroid_trace(spark, sf0001).collect()}
    counts = {(m, k): Counter(brute.kmeans_1d([s[m] for s in songs], k)[0]) for m in NAMES for k in (1, 4, 10)}
    for (m, k), n in counts.items():
        assert {c: v for (f, r, c), v in trace.items() if (f, r) == (m, k)} == {c: (pytest.approx(x), n[c]) for c, x in clusters[m][1][k - 1].items()}


def test_labels_of_every_track(spark, sf0001, songs, clusters):
    found = {r["track_id"]: tuple(r)[1:5] for r in song_kmeans.song_labels(spark, sf0001).collect()}
    by_row = zip(*[[NAMES[m][c - 1] for c in clusters[m][0]] for m in NAMES])
    assert found == {s["track_id"]: labels for s, labels in zip(songs, by_row)}


def test_two_dimensional_steps(spark, sf0001, songs):
    nearest = lambda p: min(CENTRES, key=lambda c: ((p[0] - CENTRES[c][0]) ** 2 + (p[1] - CENTRES[c][1]) ** 2, c))
    rows = [(s["track_id"], s["song_hotness"], s["artist_hotness"], nearest((s["song_hotness"], s["artist_hotness"]))) for s in songs]
    assert Counter(map(tuple, song_kmeans.assign_nearest_2d(spark, sf0001).collect())) == Counter(rows)
    means = {c: [r for r in rows if r[3] == c] for c in {r[3] for r in rows}}
    found = {r["cluster"]: tuple(r)[1:] for r in song_kmeans.update_centroids_2d(spark, sf0001).collect()}
    assert found == {c: (pytest.approx(statistics.mean(r[1] for r in own)), pytest.approx(statistics.mean(r[2] for r in own)), len(own)) for c, own in means.items()}


def test_random_seeds_are_rows(spark, sf0001, songs):
    rows = Counter((s["track_id"], s["song_hotness"], s["artist_hotness"]) for s in songs)
    draws = [song_kmeans.sample_seeds(spark, sf0001).orderBy("cluster").collect() for _ in range(3)]
    for draw in draws:
        assert [r["cluster"] for r in draw] == [0, 1, 2] and not Counter(tuple(r)[1:] for r in draw) - rows
    assert len({tuple(map(tuple, d)) for d in draws}) > 1


def test_correlation_and_quantiles(spark, sf0001, songs):
    found = {(r["feature"], r["scope"]): (r["n"], r["r"]) for r in song_quality.hotness_correlation(spark, sf0001).collect()}
    for scope, own in (("all", songs), ("rated", [s for s in songs if brute.is_number(s["token"])])):
        for m in ("loudness", "duration", "tempo"):
            assert found[m, scope] == (len(own), pytest.approx(statistics.correlation([s[m] for s in own], [s["song_hotness"] for s in own])))
    for r in song_quality.approx_feature_quantiles(spark, sf0001).collect():
        values, slack = [s[r["feature"]] for s in songs], 0.01 * len(songs)
        assert r["value"] in values and sum(v <= r["value"] for v in values) >= r["q"] * len(values) - slack
        assert sum(v >= r["value"] for v in values) >= (1 - r["q"]) * len(values) - slack


def test_pairs_and_terms_are_validated(spark, sf0001, tmp_path):
    pairs = duckdb.sql(f"SELECT artist_id, similar_artist_id FROM '{sf0001}/similar_artist.parquet'").fetchall()
    kept = Counter((a.strip(), b.strip()) for a, b in pairs if (a or "").strip() and (b or "").strip())
    assert Counter(map(tuple, ingest.load_similar_artists(spark, sf0001, str(tmp_path / "pairs")).collect())) == kept
    assert spark.read.parquet(str(tmp_path / "pairs/quarantine")).where("reason is not null").count() == len(pairs) - kept.total()
    terms = duckdb.sql(f"SELECT artist_id, term FROM '{sf0001}/artist_term.parquet'").fetchall()
    kept = Counter((a.strip(), t) for a, t in terms if (a or "").strip() and t is not None)
    assert Counter(map(tuple, ingest.load_artist_terms(spark, sf0001, str(tmp_path / "terms")).collect())) == kept
    assert spark.read.parquet(str(tmp_path / "terms/quarantine")).where("reason is not null").count() == len(terms) - kept.total()


def test_groups_before_and_after_deliveries(spark, sf0001):
    """Both catalogues are clustered with every track counted once."""
    labels = []
    new = {r["track_id"]: r.asDict() for r in ingest.merge_song_deliveries(spark, sf0001).collect()}
    old = {t: {m: brute.parse(v) for m, v in zip(NAMES, values)} for t, *values in duckdb.sql(f"SELECT track_id, {', '.join(NAMES)} FROM '{sf0001}/song_info.parquet'").fetchall()}
    for catalogue in (old, new):
        labels.append({m: dict(zip(catalogue, (NAMES[m][c - 1] for c in brute.kmeans_1d([s[m] for s in catalogue.values()])[0]))) for m in NAMES})
    expected = Counter((m, labels[0][m].get(t, "added"), label) for m in NAMES for t, label in labels[1][m].items())
    assert {tuple(r)[:3]: r["tracks"] for r in ingest.recluster_after_deliveries(spark, sf0001).collect()} == expected
