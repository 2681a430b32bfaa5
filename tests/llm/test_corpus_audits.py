"""Filter audit, language identification and source divergence against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cadence.llm import filter_audit, language_id, source_divergence

FILTERS = ["short", "repetitive", "shouting", "symbols", "copy"]
LANGS = ["en", "de", None, "", "fr"]


@pytest.fixture(scope="module")
def rows(corpus):
    """The corpus as (doc_id, text, lang, source), with one id repeated and an id missing."""
    found = [(k, t, LANGS[k % 5], s) for k, (_, t, s, *_) in enumerate(corpus)]
    return found + [(3, "another text, SAME ID", "en", "host1"), (3, found[3][1], "en", "host1"), (None, found[3][1], "en", "host1"), (None, None, "fr", "only blank")]


@pytest.fixture(scope="module")
def table(spark, rows):
    wide = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    # Named like columns that the operators use themselves.
    return wide.selectExpr("*", "1 as part", "2 as id", "3 as body", "4 as term", "5 as digest", "6 as n", "7 as first")


def failed(rows):
    """What each row fails, by the definition of each filter."""
    first = {}
    for k, text, *_ in rows:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    for k, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {name for name, fails in zip(FILTERS, (
            len(words) < 200, 2 * len(set(words)) < len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search(r"[#$%&*|]", text), k is not None and first[text] != k,
        )) if fails}


def brute_orders(rows, good, toxic):
    fails, out = list(failed(rows)), {}
    for part in {r[2] or "" for r in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        shapley = Counter()
        for order in permutations(FILTERS):
            left = set(own)
            for step, name in enumerate(order, 1):
                removed = {k for k in left if name in fails[k]}
                left -= removed
                shapley[name] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), sum(name in fails[k] for k in own) - len(removed), sum(fails[k] == {name} for k in own),
                    sum(rows[k][0] in good for k in removed), sum(rows[k][0] in toxic for k in removed),
                ]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return out


def test_filters_in_all_orders(spark, rows, table):
    labels = spark.createDataFrame([(k, k % 3 % 2, k % 7 == 0) for k in range(0, 90, 2)] + [(4, 1, None), (None, 1, True)], "doc_id long, quality int, toxic boolean")
    labels = labels.withColumn("toxic", F.col("toxic").cast("int"))
    flags = filter_audit.filter_flags(table).withColumns({"good": F.lit("x"), "labelled_id": F.lit("y")})
    flags = filter_audit.labelled(flags, labels)
    found = filter_audit.filter_interactions(flags, FILTERS, ["good", "toxic"]).collect()
    good = {k for k in range(0, 90, 2) if k % 3 % 2} | {4}
    expected = brute_orders(rows, good, {k for k in range(0, 90, 2) if k % 7 == 0})
    assert {(r[0], tuple(r[1]), r[2]): list(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_sorted_lists():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (sorted(rng.sample(range(60), rng.choice((0, 1, 5, 40)))) for _ in range(2))
        x, y = np.array(a, "int64"), np.array(b, "int64")
        assert filter_audit.without(x, y).tolist() == sorted(set(a) - set(b))
        assert filter_audit.union(x, y).tolist() == sorted(set(a) | set(b))


def test_no_documents(no_docs):
    empty = no_docs.withColumn("lang", F.lit("en"))
    flags = filter_audit.filter_flags(empty)
    assert filter_audit.filter_interactions(flags, FILTERS[:4]).count() == 0
    assert source_divergence.source_divergence(empty).count() == 0
    assert language_id.identify_languages(empty, F.lit(False)).count() == 0


def plain_ngrams(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return Counter(f" {w} "[at : at + n] for w in words for n in (1, 2, 3) for at in range(len(w) + 3 - n) if f" {w} "[at : at + n] != " ")


def test_ngram_counts_and_distance(monkeypatch):
    text = "Été! l'île x_1 日本 ÎLE é\n\n" * 3
    packed = lambda gram: sum(ord(c) << 21 * k for k, c in enumerate(reversed(gram)))
    expected = {packed(g): n for g, n in plain_ngrams(text).items()}
    assert dict(zip(*(x.tolist() for x in language_id.count_ngrams(text)))) == expected
    monkeypatch.setattr(language_id, "STEP", 7)
    assert dict(zip(*(x.tolist() for x in language_id.count_ngrams(text)))) == expected

    import pandas as pd

    rank = lambda t, size: [g for _, g in sorted((-n, packed(g)) for g, n in plain_ngrams(t).items())][:size]
    known = {"a": rank("the stone of the river", 20), "b": rank("der Stein des Flusses", 20)}
    model = language_id.Profiles(pd.DataFrame([(lang, g, k) for lang, grams in known.items() for k, g in enumerate(grams)], columns=["lang", "ngram", "place"]), 20)
    own = rank("the river is deep", 20)
    for lang, distance in zip("ab", model.distances("the river is deep")):
        grams = known[lang]
        assert distance == sum(abs(k - grams.index(g)) if g in grams else 20 for k, g in enumerate(own)) / (20 * len(own))


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, held_out).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, all_ = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert all_ > 200 and right / all_ > 0.98


def test_languages_of_odd_texts(spark):
    texts = [(1, "the river and the stone", "en"), (2, "der Fluss und der Stein", "de"), (2, "der Fluss und der Stein", "de"), (3, None, "de"), (4, " 12 ++ ", None), (5, "", "en"), (6, "und der", None)]
    found = language_id.identify_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"), F.col("doc_id") == 6).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found) == [(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de")]
    assert all(0 <= r["score"] <= 1 and r["held_out"] == (r["doc_id"] == 6) for r in found)


def brute_divergence(rows, top, min_docs=3):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for lang in {r[2] or "" for r in rows}:
        own = [(r[3] or "", Counter(terms(r[1]))) for r in rows if (r[2] or "") == lang]
        docs = Counter(t for _, c in own for t in c)
        kept = [t for t, n in docs.items() if n >= min_docs]

        def shares(counters):
            total = sum(c[t] for c in counters for t in kept)
            return {t: 1 + 10**9 * (sum(c[t] for c in counters) + 1) // (total + len(kept)) for t in kept}

        whole, groups = shares([c for _, c in own]), {s: shares([c for x, c in own if x == s]) for s, _ in own}
        excess = lambda p, q: (p - q) ** 2 // q
        for source, p in groups.items():
            used = {t for s, c in own if s == source for t in c}
            parts = {
                "pair": [(-sum(excess(p[t], q[t]) for t in kept), other.encode()) for other, q in groups.items() if other != source],
                "term": [(-excess(p[t], whole[t]), t.encode()) for t in kept if t in used and p[t] > whole[t]],
            }
            for part, found in parts.items():
                found.sort()
                out += [(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1) if part == "pair" or k <= top]
    return out


@pytest.mark.parametrize("cells", [100_000, 10])
def test_source_divergence(rows, table, cells, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", cells)
    found = source_divergence.source_divergence(table, top=5).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == sorted(brute_divergence(rows, 5))


def test_sorted_words():
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abé", k=rng.choice((1, 2, 8, 9, 16, 17, 30)))) for _ in range(rng.choice((0, 1, 30)))) for _ in range(40)] + ["", "a" * 40, "a" * 40 + "b", "a" * 16]
    terms, groups, n, docs = source_divergence.count_shard(pa.array(texts), np.arange(len(texts)) // 10)
    assert list(zip(terms.to_pylist(), groups.tolist())) == sorted({(w, k // 10) for k, t in enumerate(texts) for w in t.split()}, key=lambda x: (x[0].encode(), x[1]))
    for term, group, count, held in zip(terms.to_pylist(), groups, n, docs):
        own = [t.split().count(term) for t in texts[group * 10 : group * 10 + 10]]
        assert (sum(own), sum(map(bool, own))) == (count, held)
