"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from cadence.llm import similarity_join


def brute_force(rows):
    sets = {}
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {k: k for k in sets}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def result(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.near_duplicates(df).collect()}


def near_copies(rng, count, sizes, most_changes):
    """Texts of random words, each with several copies in which some words are changed, added or dropped."""
    rows = []
    for _ in range(count):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice(sizes))]
        for _ in range(rng.choice((1, 2, 6))):
            own = words[:]
            for _ in range(rng.randrange(most_changes(len(words)) + 1)):
                at = rng.randrange(len(own))
                own[at : at + 1] = rng.choice(([], [f"w{rng.randrange(5000)}"], [own[at], "more"]))
            rows.append(" ".join(own))
    return rows


def test_classes_equal_all_pairs(spark, corpus, docs):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = near_copies(rng, 120, (4, 5, 6, 8, 9, 10, 12, 15, 20, 40, 90, 200, 700), lambda n: max(1, n // 30))
    texts += [passage + " " + " ".join(f"v{rng.randrange(9000)}" for _ in range(rng.choice((5, 12, 14, 16, 40)))) for _ in range(60)]
    texts += texts[:20] + [None, "", " \n", "Same words", "same  WORDS\n", "same words x"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == brute_force(rows)
    assert result(docs) == brute_force([(r[0], r[1]) for r in corpus])


def test_one_document_of_each_class_stays(docs, corpus, no_docs):
    classes = brute_force([(r[0], r[1]) for r in corpus])
    kept = similarity_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in classes.values()})
    assert similarity_join.near_duplicates(no_docs).collect() == []


def test_linked_sets_share_a_block():
    """Pairs at the limit of similarity, over all small sizes."""
    rng = np.random.default_rng(5)
    for size in [*range(4, 60), 100, 333, 1000]:
        for _ in range(20):
            pool = np.unique(rng.integers(0, 2**63, 2 * size + 50, dtype="uint64"))
            rng.shuffle(pool)
            lost = int(rng.integers(0, size * 20 // 100 + 1))
            # The most that can be added while the similarity stays at 0.8.
            added = max(0, (size - lost) * 100 // 80 - size)
            a, b = np.sort(pool[:size]), np.sort(np.concatenate((pool[lost:size], pool[size : size + added])))
            if 100 * (size - lost) >= 80 * (size + added):
                assert np.intersect1d(similarity_join.block_keys(a), similarity_join.block_keys(b)).size


def test_unrelated_short_texts_share_no_blocks():
    """Sets of four shingles often fall into one block; that alone must not bring them together."""
    rng = np.random.default_rng(3)
    sets = np.sort(rng.integers(0, 1 << 63, (20_000, 4), dtype="uint64") * np.uint64(2), axis=1)
    keys = np.concatenate([np.unique(similarity_join.block_keys(s)) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def test_only_texts_to_compare_are_looked_up(spark):
    docs = spark.range(-500, 20_000).selectExpr("id", "cast(id as string) as body")
    wanted = [-500, -1, 0, 63, 64, 7_000, 19_999]
    found = {r["id"] for r in similarity_join._perhaps_in(docs, spark.createDataFrame([(i,) for i in wanted * 2], "id long")).collect()}
    assert found >= set(wanted)
    assert len(found) < 20
    assert similarity_join._perhaps_in(docs, spark.createDataFrame([], "id long")).isEmpty()


def test_a_set_gives_few_keys():
    rng = np.random.default_rng(8)
    counts = [len(similarity_join.block_keys(np.unique(rng.integers(0, 1 << 63, n, dtype="uint64") * np.uint64(2)))) / n for n in range(200, 2000, 7)]
    assert max(counts) < 0.51
    assert sum(counts) / len(counts) < 0.42


def test_long_near_copies_are_linked(spark):
    rows = list(enumerate(near_copies(random.Random(9), 12, (801, 1000, 2500), lambda n: n // 30)))
    assert result(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)
