"""Single linkage against naive merging and gap cutting."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import mean

import duckdb
import pytest

from cadence.operators import box_tree
from cadence.operators import linkage as lk
from cadence.operators.linkage2d import single_linkage_2d
from cadence.plans import song_linkage
from tests import brute


def test_hand_case_one_dimension(spark):
    vals = [1, 2, 3, 10, 11, 12, 20, 21]
    pts = spark.createDataFrame([("t", f"p{v:02d}", float(v)) for v in vals], "task string, id string, x double")
    summary, membership = lk.single_linkage_1d(pts, ["t"], 3)
    pairs = sorted((r[3], r[5]) for r in lk.pair_distances_1d(summary))
    assert [d for _, d in sorted(pairs, key=lambda p: p[1])] == [7.0, 8.0, 17.0]
    names = {r["id"]: r["cluster"] for r in membership.collect()}
    assert names["p03"] == "p01" and names["p12"] == "p10" and names["p21"] == "p20"


def test_fewer_distinct_values_than_clusters(spark):
    pts = spark.createDataFrame([("t", "a", 1.0), ("t", "b", 1.0), ("t", "c", 2.0)], "task string, id string, x double")
    summary, _ = lk.single_linkage_1d(pts, ["t"], 3)
    assert len(summary) == 2


def test_one_dimensional_memberships_match_gap_cut(spark, sf001):
    got = song_linkage.linkage_membership_1d(spark, sf001).collect()
    for feature in ("loudness", "duration", "song_hotness"):  # tempo has tied widest gaps
        rows = duckdb.sql(f"SELECT DISTINCT ON (track_id) track_id, {feature} FROM '{sf001}/song_info.parquet'").fetchall()
        xs = {t: brute.parse(v) for t, v in rows}
        idx = brute.gap_clusters(list(xs.values()))
        names = {}
        for t, x in xs.items():
            names[idx[x]] = min(names.get(idx[x], t), t)
        want = {t: names[idx[x]] for t, x in xs.items()}
        have = {r["track_id"]: r["cluster"] for r in got if r["feature"] == feature}
        assert have == want, feature


MEASURES = ("loudness", "duration", "tempo", "song_hotness", "artist_hotness")


@pytest.fixture(scope="module")
def songs(sf0001):
    """Delivered rows as (track_id, {measure: number})."""
    rows = duckdb.sql(f"SELECT track_id, {', '.join(MEASURES)} FROM '{sf0001}/song_info.parquet'").fetchall()
    return [(r[0], dict(zip(MEASURES, map(brute.parse, r[1:])))) for r in rows]


def sized_pairs(songs, *measures):
    points = {t: tuple(m[x] for x in measures) for t, m in songs}
    names, pairs = brute.linkage(points)
    sizes = Counter(names[points[t]] for t, _ in songs)
    return names, [(a, b, sizes[a], sizes[b], pytest.approx(d)) for a, b, d in pairs]


@pytest.mark.parametrize("measure", ["loudness", "duration", "tempo", "song_hotness"])
def test_cluster_distances_of_one_measure(spark, sf0001, songs, measure):
    found = getattr(song_linkage, f"linkage_{measure}")(spark, sf0001).collect()
    assert sorted(map(tuple, found)) == sized_pairs(songs, measure)[1]


@pytest.mark.parametrize("boxes", [box_tree.MOST_BOXES, 5])
def test_clusters_of_combined_hotness(spark, sf0001, songs, boxes, monkeypatch):
    monkeypatch.setattr(box_tree, "MOST_BOXES", boxes)
    names, pairs = sized_pairs(songs, "song_hotness", "artist_hotness")
    assert sorted(map(tuple, song_linkage.linkage_combined_hotness(spark, sf0001).collect())) == pairs
    if boxes > 5:
        members = {r["track_id"]: r["cluster"] for r in song_linkage.linkage_membership_2d(spark, sf0001).collect()}
        assert members == {t: names[m["song_hotness"], m["artist_hotness"]] for t, m in songs}


def test_variance_explained_by_combined_hotness(spark, sf0001, songs):
    names, _ = sized_pairs(songs, "song_hotness", "artist_hotness")
    tracks = dict(songs)
    for r in song_linkage.combined_hotness_association(spark, sf0001).collect():
        values = {}
        for m in tracks.values():
            values.setdefault(names[m["song_hotness"], m["artist_hotness"]], []).append(m[r["feature"]])
        everything = [v for own in values.values() for v in own]
        between = sum(len(own) * (mean(own) - mean(everything)) ** 2 for own in values.values())
        assert (r["n"], r["clusters"]) == (len(tracks), len(values))
        assert r["eta_squared"] == pytest.approx(between / sum((v - mean(everything)) ** 2 for v in everything))


def test_cut_edges(spark, sf0001, songs):
    found = {(r["task"], r["edge"]): r for r in song_linkage.linkage_cut_edges(spark, sf0001).collect()}
    assert len(found) == 10
    for task in ("loudness", "duration", "tempo", "song_hotness", "combined_hotness"):
        measures = ("song_hotness", "artist_hotness") if task == "combined_hotness" else (task,)
        points = {t: tuple(m[x] for x in measures) for t, m in songs}
        edges = brute.spanning_edges(set(points.values()))
        for number in (1, 2):
            r, length = found[task, number], edges[number - 1][0]
            assert r["distance"] == pytest.approx(length)
            assert r["tied"] == sum(abs(e[0] - length) <= 1e-9 * length for e in edges)
            assert r["track_a"] < r["track_b"] and math.dist(points[r["track_a"]], points[r["track_b"]]) == pytest.approx(length)


def test_methods_compared(spark, sf0001, songs):
    """Every delivered row is counted once under its k-means and its linkage cluster."""
    found = song_linkage.method_agreement(spark, sf0001).collect()
    for feature in ("loudness", "song_hotness"):
        xs = [m[feature] for _, m in songs]
        names, _ = brute.linkage({t: (m[feature],) for t, m in songs})
        expected = Counter((cluster, names[x,]) for cluster, x in zip(brute.kmeans_1d(xs)[0], xs))
        own = {(r["kmeans_cluster"], r["linkage_cluster"]): r for r in found if r["feature"] == feature}
        assert {k: r["n"] for k, r in own.items()} == expected
        assert all(r["share"] == pytest.approx(r["n"] / len(xs)) for r in own.values())


@pytest.mark.parametrize("points", [[], [(1, 1)], [(1, 1), (2, 2)], [(x, y) for x in range(4) for y in range(4)]])
def test_few_and_tied_points(spark, points):
    rows = [(f"p{k}", float(x), float(y)) for k, (x, y) in enumerate(points * 2)]
    membership, pairs = single_linkage_2d(spark.createDataFrame(rows, "id string, x double, y double"), 3)
    clusters = {r["cluster"] for r in membership.collect()}
    assert len(clusters) == min(3, len(points)) and len(pairs) == math.comb(len(clusters), 2)
    assert sum(r[2] for r in pairs) == sum(len(clusters) - 1 - sorted(clusters).index(r["cluster"]) for r in membership.collect())


@pytest.mark.parametrize("boxes", [box_tree.MOST_BOXES, 5])
@pytest.mark.parametrize("far", [3.0, 1e9])
def test_two_dimensions_match_naive_merging(spark, far, boxes, monkeypatch):
    monkeypatch.setattr(box_tree, "MOST_BOXES", boxes)
    rng = random.Random(3)
    pts = [(f"p{i:03d}", round(rng.random(), 2), round(rng.random(), 2)) for i in range(60)]
    pts += [(f"l{i}", 0.0, round(rng.random(), 3)) for i in range(30)]
    pts += [("z1", far, 3.0), ("z2", 3.0, 3.1), ("q", -2.0, 0.0), ("p000b", pts[0][1], pts[0][2])]
    df = spark.createDataFrame(pts, "id string, x double, y double")
    membership, pairs = single_linkage_2d(df, 3)
    groups = {}
    for i, x, y in pts:
        groups.setdefault((x, y), []).append(i)
    clusters = [{p} for p in groups]
    while len(clusters) > 3:
        best = None
        for i in range(len(clusters)):
            for j in range(i + 1, len(clusters)):
                d = min(math.dist(a, b) for a in clusters[i] for b in clusters[j])
                if best is None or d < best[0]:
                    best = (d, i, j)
        _, i, j = best
        clusters[i] |= clusters.pop(j)
    want = []
    for i in range(3):
        for j in range(i + 1, 3):
            na = min(min(groups[p]) for p in clusters[i])
            nb = min(min(groups[p]) for p in clusters[j])
            sa = sum(len(groups[p]) for p in clusters[i])
            sb = sum(len(groups[p]) for p in clusters[j])
            d = min(math.dist(a, b) for a in clusters[i] for b in clusters[j])
            if na > nb:
                na, nb, sa, sb = nb, na, sb, sa
            want.append((na, nb, sa, sb, round(d, 9)))
    assert sorted((a, b, sa, sb, round(d, 9)) for a, b, sa, sb, d in pairs) == sorted(want)
    names = {p: min(min(groups[q]) for q in c) for c in clusters for p in c}
    assert {r["id"]: r["cluster"] for r in membership.collect()} == {i: names[x, y] for i, x, y in pts}


def test_closest_pair(spark, sf001):
    row = song_linkage.closest_song_pair(spark, sf001).collect()[0]
    rows = duckdb.sql(f"SELECT DISTINCT ON (track_id) track_id, loudness FROM '{sf001}/song_info.parquet'").fetchall()
    pts = sorted((brute.parse(v), t) for t, v in rows)
    best = None
    for (x1, t1), (x2, t2) in zip(pts, pts[1:]):
        cand = (x2 - x1, min(t1, t2), max(t1, t2))
        best = cand if best is None or cand < best else best
    # equal values: any two tracks sharing a value are at distance 0
    by = {}
    for x, t in pts:
        by.setdefault(x, []).append(t)
    zero = sorted(tuple(sorted(v)[:2]) for v in by.values() if len(v) > 1)
    if zero:
        best = (0.0, zero[0][0], zero[0][1])
    assert (row["distance"], row["track_a"], row["track_b"]) == best
