"""The Pitman-Yor model against word counts, held-out texts and enumerated seatings."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import pitman_yor


def held_out(df):
    return F.crc32(df["doc_id"].cast("string")) % 7 == 2


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")), "\0end"]


def check_counts(rows, out):
    learnt = Counter(t for k, text, *_ in rows if zlib.crc32(str(k).encode()) % 7 != 2 for t in tokens(text))
    total = sum(learnt.values())
    assert len(out) == len(rows)
    for k, text, *_ in rows:
        own, r = tokens(text), out[k]
        base = sum(math.log10((learnt[t] + 1) / (total + len(learnt) + 1)) for t in own)
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (zlib.crc32(str(k).encode()) % 7 == 2, len(own), sum(t in learnt for t in own), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-5, abs=1e-5) and r["score"] < 0


def test_counts_and_base_scores(docs, corpus, no_docs):
    check_counts(corpus, {r["doc_id"]: r for r in pitman_yor.score_texts(docs, held_out(docs)).collect()})
    assert pitman_yor.score_texts(no_docs, held_out(no_docs)).collect() == []


def test_context_helps_on_held_out_texts(spark, monkeypatch):
    """Texts in which each word depends on the one before, in several buckets."""
    monkeypatch.setattr(pitman_yor, "BUCKET_BYTES", 20_000)
    rng, rows = random.Random(2), []
    for k in range(700):
        word, text = rng.randrange(300), []
        for _ in range(60):
            text.append(f"w{word}")
            word = (word * 7 + rng.choice((1, 1, 1, 5))) % 300
        rows.append((k, " ".join(text)))
    invented = next(k for k in range(700, 800) if zlib.crc32(str(k).encode()) % 7 == 2)
    rows.append((invented, " ".join(f"zq{k}" for k in range(60))))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = {r["doc_id"]: r for r in pitman_yor.score_texts(df, held_out(df)).collect()}
    check_counts(rows, out)
    test = [r for k, r in out.items() if r["held_out"] and k != invented]
    # Each text has 61 tokens.
    assert out[invented]["score"] < min(r["score"] for r in test)
    # The source has 0.24 digits a word (log10 of its perplexity); word frequencies alone cost 2.5.
    assert sum(r["score"] for r in test) / sum(r["n_tokens"] for r in test) > -0.45
    assert out[3]["score"] == {r["doc_id"]: r for r in pitman_yor.score_texts(df, held_out(df)).collect()}[3]["score"]


def test_root_probabilities_add_up_to_one():
    tables = np.array([5, 1, 1, 9, 0])
    model = pitman_yor.Model(np.ones(4, "int64"), np.zeros(0), 4, (0.5, 0.3), pitman_yor.Totals(np.array([16]), np.zeros(0)))
    assert model.root(tables, model.totals[0]).sum() == pytest.approx(1)


def test_tables_follow_their_distribution():
    """Four customers eat one dish; all their seatings are enumerated."""
    discount, others, parent = 0.6, 7, 0.2

    def seatings(sizes, left):
        if not left:
            chance = 1.0
            for k, n in enumerate(sizes):
                chance *= (pitman_yor.CONCENTRATION + discount * (others + k)) * parent * math.prod(i - discount for i in range(1, n))
            yield len(sizes), chance
            return
        for k in range(len(sizes)):
            yield from seatings(sizes[:k] + [sizes[k] + 1] + sizes[k + 1 :], left - 1)
        yield from seatings([*sizes, 1], left - 1)

    exact = np.zeros(5)
    for n, chance in seatings([], 4):
        exact[n] += chance
    many = np.full(200_000, 4)
    drawn = pitman_yor._seat(many, np.ones_like(many), np.full(len(many), others), np.full(len(many), parent), discount, pitman_yor._stirling(discount), np.random.default_rng(1))
    assert np.bincount(drawn, minlength=5) / len(many) == pytest.approx(exact / exact.sum(), abs=0.005)
