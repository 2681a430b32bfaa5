"""Song k-means against a plain-Python run of the same rule."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from cadence.operators.kmeans import KMeansTask, quartile_seeds, run_kmeans
from cadence.operators.order_stats import weighted_order_statistics
from cadence.plans import song_kmeans
from tests import brute


def _hist(spark, task, values):
    df = spark.createDataFrame([(task, float(v), 0.0) for v in values], "task string, x double, y double")
    return df.groupBy("task", "x", "y").agg(F.count(F.lit(1)).alias("w"))


def _run_1d(spark, values):
    hist = _hist(spark, "t", values)
    seeds = quartile_seeds(hist, ["t"])
    return seeds["t"], run_kmeans(hist, [KMeansTask("t", 1, seeds["t"], True)])["t"]


def test_quartile_seeds_are_sorted_positions(spark):
    seeds, _ = _run_1d(spark, range(8))
    assert [v for _, v in seeds] == [2.0, 4.0, 6.0]


def test_hand_case_seeds_and_final_centres(spark):
    seeds, hist = _run_1d(spark, [1, 2, 3, 10, 11, 12, 20, 21])
    assert [v for _, v in seeds] == [3.0, 11.0, 20.0]
    assert sorted(c[1] for c in hist[-1].centres) == [2.0, 11.0, 20.5]


def test_lost_cluster_vanishes(spark):
    _, hist = _run_1d(spark, [0, 0, 0, 0, 0, 0.4, 0.5, 0.9])
    last = hist[-1]
    assert sorted(c[0] for c in last.centres) == [1, 3]
    assert last.counts == {1: 5, 3: 3}


def test_tie_rules_change_after_round_one(spark):
    _, hist = _run_1d(spark, [0, 2, 4, 6, 20, 22])
    assert [v for _, v in sorted(hist[0].centres)] == [2.0, 6.0, 20.0]
    assert sorted(c[1] for c in hist[-1].centres) == [1.0, 5.0, 21.0]


def test_order_statistics_narrowing_matches_sort(spark):
    # small collect limit forces several narrowing passes
    import random

    rng = random.Random(5)
    vals = [rng.choice([0.0, 0.0, 0.0, rng.random()]) for _ in range(3000)] + [rng.random() for _ in range(2000)]
    hist = _hist(spark, "t", vals).select("task", "x", "w")
    n = len(vals)
    pos = [0, n // 4, n // 2, (3 * n) // 4, n - 1]
    got = weighted_order_statistics(hist, "task", "x", "w", {"t": pos}, max_collect=50, fanout=4)
    s = sorted(vals)
    assert [got[("t", p)] for p in pos] == [s[p] for p in pos]


@pytest.mark.parametrize("feature", ["loudness", "duration", "tempo", "song_hotness"])
def test_one_dimensional_tasks_match_plain_run(spark, sf001, feature):
    job = getattr(song_kmeans, f"kmeans_{feature}")
    got = job(spark, sf001).collect()
    tokens = [r[0] for r in duckdb.sql(f"SELECT {feature} FROM '{sf001}/song_info.parquet'").fetchall()]
    xs = [brute.parse(t) for t in tokens]
    assign, _ = brute.kmeans_1d(xs)
    want = sorted(zip(xs, assign))
    have = sorted((r[feature], r["cluster"]) for r in got)
    assert len(have) == len(want)
    mismatched = sum(1 for a, b in zip(have, want) if a != b)
    assert mismatched == 0


def test_fixed_seed_two_dimensional_task_matches_plain_run(spark, sf001):
    got = song_kmeans.kmeans_combined_hotness_fixed_seeds(spark, sf001).collect()
    rows = duckdb.sql(f"SELECT song_hotness, artist_hotness FROM '{sf001}/song_info.parquet'").fetchall()
    pts = [(brute.parse(a), brute.parse(b)) for a, b in rows]
    seeds = {c: (x, y) for c, x, y in song_kmeans.HOTNESS_CENTRES}
    assign, cent = brute.kmeans_2d(pts, seeds)
    assert sorted(zip(pts, assign)) == sorted(((r["song_hotness"], r["artist_hotness"]), r["cluster"]) for r in got)
    for r in got[:50]:
        cx, cy = cent[r["cluster"]]
        assert abs(r["centre_song_hotness"] - cx) < 1e-9 and abs(r["centre_artist_hotness"] - cy) < 1e-9


def test_random_seed_run_keeps_its_laws(spark, sf001):
    rows = song_kmeans.kmeans_combined_hotness(spark, sf001, seed=11).collect()
    centres = {r["cluster"]: (r["centre_song_hotness"], r["centre_artist_hotness"]) for r in rows}
    assert 1 <= len(centres) <= 3
    for r in rows[:500]:
        d = {c: (r["song_hotness"] - x) ** 2 + (r["artist_hotness"] - y) ** 2 for c, (x, y) in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-12


def test_error_by_round_never_rises(spark, sf001):
    rows = song_kmeans.kmeans_error_by_round(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["feature"], []).append((r["round"], r["sse"]))
    for seq in by.values():
        sse = [s for _, s in sorted(seq)]
        assert all(b <= a * (1 + 1e-9) for a, b in zip(sse, sse[1:]))
