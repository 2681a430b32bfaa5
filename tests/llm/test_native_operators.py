"""Deduplication, quality rules, license scan and mixing against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cadence.llm import content_dedup, license_scan, line_filter, mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_copies(docs, corpus, keep):
    groups = defaultdict(list)
    for k, text, *_ in corpus:
        groups[text or ""].append(k)
    out = by_id(content_dedup.exact_copies(docs, keep=keep))
    assert len(out) == len(corpus)
    for text, ids in groups.items():
        best = min(ids) if keep == "min" else max(ids)
        for k in ids:
            assert out[k][1:] == (best, len(ids), k == best, hashlib.sha256(text.encode()).hexdigest())
    kept = content_dedup.without_copies(docs, keep=keep)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted((min if keep == "min" else max)(ids) for ids in groups.values())


def test_copies_of_rare_and_frequent_texts(spark):
    rows = [(k, "same" if k % 3 == 0 else f"text {k // 2}") for k in range(5000)] + [(1, "text 0")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    out = content_dedup.exact_copies(df).collect()
    assert len(out) == 5001 and {r["keep_id"] for r in out if r["group_size"] > 1000} == {0}
    kept = content_dedup.without_copies(df).collect()
    assert len(kept) == len({t for _, t in rows})
    smallest = {}
    for k, t in rows:
        smallest[t] = min(k, smallest.get(t, k))
    assert {r["text"]: r["doc_id"] for r in kept} == smallest


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + n for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for n in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed


def test_text_measures(docs, corpus):
    out = by_id(line_filter.quality_rules(docs))
    for k, text, *_ in corpus:
        assert tuple(out[k][1:7]) == measures(text), text[:80] if text else text


def test_boilerplate_lines_are_removed_and_copies_left_alone(spark):
    """Texts made up for the test: a notice on many pages, one document copied with small changes, clean documents."""
    own = [" ".join(f"w{k}n{i}" for i in range(30)) for k in range(40)]
    rows = [(k, f"{own[k]}\nSubscribe to our  newsletter", "a") for k in range(40)]
    rows += [(100 + k, f"first line of it k{k}\n" + "\n".join(f"shared line number {i} of the story" for i in range(6)), "a") for k in range(20)]
    rows += [(200, "subscribe to our newsletter\n" * 3 + "only two words more here", "a"), (201, own[0] + "\nSubscribe to our newsletter", "b")]
    out = by_id(line_filter.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_docs=10))
    assert all(out[k]["removed_words"] == 4 and out[k]["kept"] for k in range(40))
    assert all(out[k]["removed_words"] == 0 for k in range(100, 120))
    assert out[200]["removed_words"] == 12 and out[201]["removed_words"] == 0
    depleted = [(k, f"{'menu home about contact login help ' * 1}\nx{k} y{k}", "a") for k in range(3)]
    more = [(10 + k, f"menu home about contact login help\n{own[k]}", "a") for k in range(30)]
    out = by_id(line_filter.quality_rules(spark.createDataFrame(depleted + more, "doc_id long, text string, source string"), max_docs=10))
    assert not any(out[k]["kept"] for k in range(3)) and all(out[10 + k]["kept"] for k in range(30))


def test_stubs_are_rejected_where_they_are_the_majority(spark):
    """Pages made up for the test: most hold little but the menu and footer; one story is copied under the same menu."""
    menu, footer = "menu home about contact login help search news", "all our pages are made with care since 1999"
    rows = [(k, f"{menu}\nx{k} y{k}\n{footer}", "a") for k in range(90)]
    rows += [(100 + k, f"{menu}\n{' '.join(f'w{k}n{i}' for i in range(300))}\n{footer}", "a") for k in range(30)]
    rows += [(200 + k, f"{menu}\nseen by k{k}\n" + "\n".join(f"shared line number {i} of the long story" for i in range(9) if i != k % 9), "a") for k in range(20)]
    out = by_id(line_filter.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_docs=10))
    assert not any(out[k]["kept"] for k in range(90)) and all(out[100 + k]["kept"] for k in range(30))
    assert all(out[200 + k]["removed_words"] == 8 for k in range(20))


def test_host_of_stubs_only_and_removed_lines(spark):
    """Pages made up for the test: one host has nothing but a menu, a footer and two words; the other has texts under them."""
    menu, footer = "Menu home about contact login help search news", "all our pages are made with care since 1999"
    stubs = [(k, f"{menu}\nx{k} y{k}\n{footer}", "stubs") for k in range(60)]
    own = [" ".join(f"w{k}n{i}" for i in range(30)) for k in range(30)]
    pages = [(100 + k, f"{menu}\n\n{own[k]}\n{footer}\n{menu.upper()}", "pages") for k in range(30)]
    other = [(100, "another text of the same id " + own[0], "pages"), (None, f"{menu}\n{own[1]} and more", "pages"), (None, "too short", "pages")]
    df = spark.createDataFrame(stubs + pages + pages[:3] + other, "doc_id long, text string, source string").withColumn("body", F.lit(1)).withColumn("removed_lines", F.lit("x"))
    out = line_filter.quality_rules(df, max_docs=10).collect()
    assert len(out) == 96 and all(r["kept"] == (r["n_words"] > 20) for r in out)
    assert {r["removed_words"] for r in out if r["n_words"] == 55} == {25}
    kept = line_filter.kept_documents(df, max_docs=10)
    assert kept.columns == df.columns
    texts = sorted(r["text"] for r in kept.collect())
    assert texts == sorted(["\n" + t for t in own + own[:3]] + [other[0][1], own[1] + " and more"])


def test_license_places_and_notices(spark, docs, corpus):
    texts = [
        "Free. Licensed under the Apache License, Version 2.0.\nmore apache LICENSE here",
        "gnu general  public-license and GNU General Public License",
        "cc by\nmit license CC BY-NC 4.0",
        "This program is free software you can redistribute it and or modify it under terms of the GNU General Public License",
        "apache; no license", "", None, "mit", "license apache",
    ]
    out = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = sorted((i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        r = out[k]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        # Every line compared with every template.
        notices = set()
        for line in (text or "").split("\n"):
            held = set(license_scan._template_words(line))
            notices |= {label for label, t in license_scan.TEMPLATES if len(held & set(license_scan._template_words(t))) >= 0.8 * len(license_scan._template_words(t)) - 1e-9}
        assert r["labels"] == ",".join(sorted({x for _, x in places} | notices))
    assert "gpl-notice" in out[3]["labels"] and "apache-2.0" in out[0]["labels"]
    assert len(by_id(license_scan.scan_licenses(docs))) == len(corpus)


def test_wrapped_notices_are_found(spark):
    texts = {
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software",
        "bsd-notice": " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions\n * are met:",
        "gpl,gpl-notice": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by",
    }
    rows = [(k, "some words before it\n" * 30 + t + "\nand after" * 30) for k, t in enumerate(texts.values())]
    out = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [out[k]["labels"] for k in range(len(texts))] == list(texts)


def test_similar_licenses_are_told_apart(spark):
    texts = {
        "Released under the BSD License.": "", "Licensed under CC BY 4.0.": "cc-by", "Released under the terms of the MIT License.": "mit,mit-notice",
        "This work is licensed under the GNU General Public License, version 2.": "gpl",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "It was released " + "long ago " * 20 + "under the old rules " + "of mit " * 20 + "with a license": "",
    }
    out = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [out[k]["labels"] for k in range(len(texts))] == list(texts.values())
    assert out[0]["score"] == out[5]["score"] == 0


def test_mix_reaches_targets(spark, docs, corpus):
    rows = [(k, "w " * (k % 50), None if k % 10 == 9 else f"s{min(k % 10, 5)}", "size") for k in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    out = mixing.mix_sources(df).collect()
    size = Counter()
    for k, t, s, _ in rows:
        size[s] += k % 50
    names = sorted(x for x in size if x is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    budget, open_, target = 1.5 * sum(size.values()), set(names), {}
    while True:
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * size[s]}
        if not over:
            break
        target |= {s: 2 * size[s] for s in over}
        open_ -= over
    target |= {s: level * weight[s] for s in open_}
    taken = Counter()
    for r in out:
        assert r["size"] == r["doc_id"] % 50 and r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["target"] == pytest.approx(target[r["source"]]) and r["source_size"] == size[r["source"]]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 25 for s in names)
    assert sorted(out) == sorted(mixing.mix_sources(df.repartition(3)).collect())
    assert len(by_id(mixing.mix_sources(docs))) == len(corpus)


def test_empty_tables(no_docs):
    assert content_dedup.exact_copies(no_docs).collect() == content_dedup.without_copies(no_docs).collect() == []
    assert line_filter.quality_rules(no_docs).collect() == license_scan.scan_licenses(no_docs).collect() == mixing.mix_sources(no_docs).collect() == []
