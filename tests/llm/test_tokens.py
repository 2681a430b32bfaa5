"""Token counts and packing against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from cadence.llm import packing, token_counts
from cadence.llm.token_cache import load_tokenizer

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = [
    "a  b  c \n\n", "<|endoftext|> x<|endoftext|><|endoftext|>Y  <|endoftext|>", "x!!<|endoftext|>", "é ́x", "don't we'll they've 'rex 'l x'  　y",
    "\x1c\x1d a\x1cb", "\x85 z ", " ", "ÅÅ ﬁ 12 34 ------------------- \t\t\t    x😀😀 日本語です", "wORD, it.s, a.b. x.. ,. 's, I'LL, été, É. ŉ ſ ǅ, K, İ", "   bar",
]


def test_counts_at_every_prefix():
    path = packing.tokenizer_file("byte_bpe_50k.json")
    counter, tokenizer = token_counts.PrefixCounter(path), load_tokenizer(path)
    for text, steps in zip(ODD, counter.all_steps(ODD)):
        assert np.cumsum(np.frombuffer(steps, "int8"), dtype="int64").tolist() == [len(tokenizer.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]


def test_counts_do_not_depend_on_what_was_forgotten(monkeypatch):
    path = packing.tokenizer_file("byte_bpe_50k.json")
    expected = list(token_counts.PrefixCounter(path).all_steps(ODD * 2))
    monkeypatch.setattr(token_counts, "CACHE_BYTES", 0)
    counter = token_counts.PrefixCounter(path)
    assert [s for text in ODD * 2 for s in counter.all_steps([text])] == expected


def test_counts_of_a_table(docs, corpus, no_docs):
    path = packing.tokenizer_file("byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    counted = token_counts.count_prefixes(docs, path, budget=7)
    rows = counted.select("*", token_counts.tokens_at(counted["prefix_steps"], 20).alias("at"), token_counts.chars_within(counted["prefix_steps"], 7).alias("within")).collect()
    texts = {k: t or "" for k, t, *_ in corpus}
    size = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    assert len(rows) == len(corpus)
    for r in rows:
        text = texts[r["doc_id"]]
        assert (r["n_bytes"], r["n_tokens"], r["at"]) == (len(text.encode()), size(text), size(text[:20]))
        assert r["chars_in_budget"] == r["within"]
        assert size(text[: r["within"]]) <= 7 and (r["within"] == len(text) or size(text[: r["within"] + 1]) > 7)
    assert token_counts.count_prefixes(no_docs, path).collect() == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_pieces_hold_every_token_once(spark, docs, corpus, no_docs, name):
    path = packing.tokenizer_file(name)
    tokenizer = load_tokenizer(path)
    rows = corpus + [(1000 + k, t, None, 1, None, None) for k, t in enumerate(ODD)]
    df = spark.createDataFrame(rows, docs.schema).repartition(3)
    pieces = packing.pack(df, path, end_id=2, capacity=256).collect()
    of, sequences = {}, {}
    for p in pieces:
        of.setdefault(p["doc_id"], []).append(p)
        sequences.setdefault(p["sequence_id"], []).append(p)
    for k, text, *_ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for p in sorted(of[k], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids) and p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(p["length"] for p in pieces) / 256 + 1
    assert packing.pack(no_docs, path, end_id=2).collect() == []


def test_balanced_windows_are_nearly_equal():
    lengths = sorted((int(x) for x in np.random.default_rng(1).exponential(300, 500) + 1), reverse=True)
    windows = packing.balanced_windows(lengths, 40)
    sums = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(500)) and len(windows) == 40
    assert max(sums) - min(sums) <= 0.01 * max(sums)
