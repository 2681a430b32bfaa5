"""Term clustering, commonality and graph distances against plain-Python versions."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from cadence.functions.words import bag_intersection_size, python_bag_intersection, term_words
from cadence.operators import terms as tk
from cadence.plans import artists, terms
from tests import brute


def test_bag_overlap_counts_repeats(spark):
    df = spark.createDataFrame([("la la land",), ("  la  ",), ("",)], "term string")
    got = [r[0] for r in df.select(bag_intersection_size(term_words("term"), ["la", "la"])).collect()]
    assert got == [2, 1, 0]
    assert python_bag_intersection(["la", "la", "land"], ["la", "la"]) == ["la", "la"]


def test_hand_case_term_clustering(spark):
    rows = [("A", "hard rock"), ("A", "soft rock"), ("B", "hard rock"), ("B", "jazz"), ("B", "rock"), ("C", "soft pop")]
    df = spark.createDataFrame(rows, "artist_id string, term string")
    seeds = [(0, "A", "hard rock", 9.0), (1, "A", "soft rock", 9.0)]
    hist = tk.run_term_kmeans(df, seeds, 10)
    last = hist[-1]
    assign = {t: c for t, c in df.select("term", tk.assign_cluster(term_words("term"), last.centres).alias("c")).collect()}
    assert assign["soft rock"] == 1 and assign["soft pop"] == 1
    assert assign["hard rock"] == 0 and assign["jazz"] == 0 and assign["rock"] == 0
    assert last.centres == {0: [], 1: ["soft"]}


def test_term_clustering_matches_plain_run(spark, sf001):
    seeds_df = terms.term_seeds(spark, sf001).collect()
    seeds = [(r["cluster"], r["term"]) for r in seeds_df]
    rows = duckdb.sql(f"SELECT artist_id, term FROM '{sf001}/artist_term.parquet' WHERE term IS NOT NULL").fetchall()
    assign, cent = brute.term_kmeans([t for _, t in rows], seeds)
    want = sorted((c, a, t) for (a, t), c in zip(rows, assign))
    got = sorted(tuple(r) for r in terms.kmeans_commonality(spark, sf001).collect())
    assert got == want
    summary = {r["cluster"]: r["words"] for r in terms.term_cluster_summary(spark, sf001).collect()}
    assert all(summary[c] == sorted(cent[c]) for c in summary)


def test_seeds_assignment_and_centres_of_each_round(spark, sf0001):
    popularity = {r["artist_id"]: r["popularity"] for r in artists.artist_popularity(spark, sf0001).collect()}
    rows = duckdb.sql(f"SELECT artist_id, term FROM '{sf0001}/artist_term.parquet' WHERE term IS NOT NULL").fetchall()
    first = sorted((-popularity[a], a, t) for a, t in rows if popularity.get(a) is not None)[:30]
    seeds = [(k, t) for k, (_, _, t) in enumerate(first)]
    found = sorted((r["cluster"], r["artist_id"], r["term"], r["popularity"], r["words"]) for r in terms.term_seeds(spark, sf0001).collect())
    assert found == [(k, a, t, pytest.approx(-p), sorted(brute.words(t))) for k, (p, a, t) in enumerate(first)]

    assigned, _ = brute.term_kmeans([t for _, t in rows], seeds, 1)
    expected = Counter((c, a, t, brute.overlap(brute.words(t), brute.words(seeds[c][1]))) for c, (a, t) in zip(assigned, rows))
    assert Counter(map(tuple, terms.assign_terms(spark, sf0001).collect())) == expected

    trace = {(r["round"], r["cluster"]): (r["words"], r["members"]) for r in terms.term_kmeans_trace(spark, sf0001).collect()}
    for number in range(1, 11):
        assigned, centres = brute.term_kmeans([t for _, t in rows], seeds, number)
        members = Counter(assigned)
        assert {c: v for (n, c), v in trace.items() if n == number} == {c: (sorted(bag), members[c]) for c, bag in centres.items()}
    updated = {r["cluster"]: (r["words"], r["members"]) for r in terms.update_term_centroids(spark, sf0001).collect()}
    members = Counter(brute.term_kmeans([t for _, t in rows], seeds, 1)[0])
    assert updated == {c: (sorted(bag), members[c]) for c, bag in brute.term_kmeans([t for _, t in rows], seeds, 2)[1].items()}


@pytest.fixture(scope="module")
def shared(sf001):
    """The commonality graph as ``{artist: {artist: shared terms}}``."""
    own, graph_ = {}, {}
    for artist, term in duckdb.sql(f"SELECT artist_id, term FROM '{sf001}/artist_term.parquet' WHERE term IS NOT NULL").fetchall():
        own.setdefault(artist, set()).add(term)
    for a, b in duckdb.sql(f"SELECT artist_id, similar_artist_id FROM '{sf001}/similar_artist.parquet'").fetchall():
        a, b = (a or "").strip(), (b or "").strip()
        if a and b and a != b:
            graph_.setdefault(a, {})[b] = graph_.setdefault(b, {})[a] = len(own.get(a, set()) & own.get(b, set()))
    return graph_
