"""License scanning by an exact set-similarity join with notice templates.

A notice may be wrapped over several lines, so a text's blocks are its word
windows of a little more than a template's length. Words are ordered by their
frequency in the corpus, rarest first. A window that holds the required share
of a template's words must hold one of the template's few rarest words (prefix
filter), and around it enough of the words that follow in this order (length
and positional filter). The windows around the places that pass are compared
in full, so no match is missed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import let, stored

# Everything but ASCII letters and digits and non-ASCII characters separates words.
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Parts of well-known license notices, with the label that each supports.
TEMPLATES = (
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-notice", "you may not use this file except in compliance with the License"),
    ("mit-notice", "Released under the MIT License."),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0."),
    ("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("all-rights-reserved", "All rights reserved."),
)

# Phrases that tell a notice from those of other licenses or versions; a block must hold them all.
TELLING = {
    "gpl-3.0": ("gnu general public license", "version 3"),
    "gpl-notice": ("gnu general public license",),
    "apache-2.0": ("apache", "2 0"),
    "mit-notice": ("mit",),
    "cc-by-4.0": ("creative commons attribution 4 0",),
    "cc-by-nc-4.0": ("by nc 4 0",),
    "all-rights-reserved": ("all rights reserved",),
}


def _words(text: Column) -> Column:
    """Lower-case words. Lower-casing beyond A-Z changes no border and no word of a phrase or template."""
    return F.filter(F.split(F.lower(text), f"[{BETWEEN}]+"), lambda w: w != "")


def _template_words(text: str) -> list[str]:
    return sorted(set("".join(c if c.isalnum() else " " for c in text.lower()).split()))


def _span(text: str) -> int:
    """Words of a block that is compared with a template: its own length and some room for inserted words."""
    n = len("".join(c if c.isalnum() else " " for c in text).split())
    return n + 3 + n // 4


def template_blocks(docs: DataFrame, templates=TEMPLATES, threshold: float = 0.8, id_col: str = "id", words_col: str = "words") -> DataFrame:
    """The (document, template) matches of blocks that hold at least ``threshold`` of the template's words; a match may repeat."""
    spark = docs.sparkSession
    named = [(label, _template_words(text), _span(text)) for label, text in templates]
    vocabulary = sorted({w for _, ws, _ in named for w in ws})
    # Corpus frequency of the templates' own words; only these few are counted.
    counted = docs.select(F.explode(F.array_intersect(words_col, F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count()
    frequency = dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counted.collect()}
    index = []
    for label, ws, span in named:
        ws = sorted(ws, key=lambda w: (frequency[w], w))
        need = math.ceil(threshold * len(ws) - 1e-9)
        index += [(w, label, ws, ws[at:], need, span, [f" {p} " for p in TELLING.get(label, ())]) for at, w in enumerate(ws[: len(ws) - need + 1])]
    prefixes = spark.createDataFrame(index, "word string, label string, own array<string>, after array<string>, need int, span int, telling array<string>")
    rare = F.array(*[F.lit(w) for w in sorted({i[0] for i in index})])
    reach = max(span for *_, span in named) - 1

    def surroundings(words: Column) -> Column:
        at = F.filter(F.transform(words, lambda w, k: F.when(F.array_contains(rare, w), k)), lambda k: k.isNotNull())
        return F.transform(at, lambda k: F.struct(F.get(words, k).alias("word"), F.least(k, F.lit(reach)).alias("at"), F.slice(words, F.greatest(k - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near")))

    places = docs.where(F.arrays_overlap(words_col, rare)).select(id_col, F.explode(let(F.col(words_col), surroundings)).alias("p")).select(id_col, "p.*")
    # The templates are a fixed list in the program, which bounds what is broadcast.
    near = places.join(F.broadcast(prefixes), "word").where(F.size(F.array_intersect("near", "after")) >= F.col("need"))

    def held(start: Column) -> Column:
        """How many of the template's words the block from this place on holds; 0 without those that tell it from others."""
        block = F.slice("near", start + 1, F.col("span"))
        told = let(F.concat(F.lit(" "), F.concat_ws(" ", block), F.lit(" ")), lambda text: F.forall("telling", lambda p: F.contains(text, p)))
        return F.when(told, F.size(F.array_intersect(block, "own"))).otherwise(0)

    starts = F.sequence(F.greatest(F.col("at") - F.col("span") + 1, F.lit(0)), F.col("at"))
    best = near.select(id_col, "label", "need", F.size("own").alias("size"), F.array_max(F.transform(starts, held)).alias("common"))
    return best.where("common >= need").select(id_col, "label", (F.col("common") / F.col("size")).alias("containment"))


def _follows(words: Column, n: int, word: str):
    """Whether the given word stands n words after a place."""
    return lambda k: F.get(words, k + n) == word


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates=TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """One row per document with the license phrases and notices found in it.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the places
    of the phrases (null without any); ``base_labels`` and ``labels`` (the
    notices' too), comma-joined; ``score``, the largest share of a notice
    found in a block, or 1 with a phrase. A null text is empty. Ids are
    unique; other columns are ignored.
    """
    body = F.coalesce(docs[text_col], F.lit(""))
    docs = docs.select(docs[id_col].alias("id"), _words(body).alias("words"))

    def starts(words: Column, phrase: str, label: str) -> Column:
        first, *rest = phrase.split(" ")
        at = F.filter(F.transform(words, lambda w, k: F.when(w == first, k)), lambda k: k.isNotNull())
        for n, word in enumerate(rest, 1):
            at = F.filter(at, _follows(words, n, word))
        return F.transform(at, lambda k: F.struct(k.cast("long").alias("at"), F.lit(label).alias("label")))

    def places(words: Column) -> Column:
        return F.concat(*[starts(words, phrase, label) for phrase, label in PHRASES.items()])

    # The first words of the phrases are rare, so few documents are searched for places.
    openers = F.array(*[F.lit(p.split(" ")[0]) for p in PHRASES])
    none = F.array().cast("array<struct<at:bigint,label:string>>")
    base = docs.select("id", let(F.col("words"), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.when(F.arrays_overlap(w, openers), places(w)).otherwise(none).alias("found"))).alias("b")).select("id", "b.*")
    blocks = stored(template_blocks(docs, templates, threshold).groupBy("id").agg(F.collect_set("label").alias("notices"), F.max("containment").alias("containment")), "license-blocks")
    own = F.transform("found", lambda f: f.label)
    return base.join(blocks, "id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.size("found").cast("long").alias("n_base"),
        F.array_min(F.transform("found", lambda f: f.at)).alias("first_word"),
        F.array_max(F.transform("found", lambda f: f.at)).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(own))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.concat(own, F.coalesce("notices", F.array().cast("array<string>")))))).alias("labels"),
        F.greatest(F.coalesce("containment", F.lit(0.0)), F.when(F.size("found") > 0, 1.0).otherwise(0.0)).alias("score"),
    )
