"""K-means of artist terms by shared words.

A term is a bag of words; a centre is a bag too. Each round gives every term
the centre its bag overlaps most (multiset intersection size), ties and
zero overlaps going to the lowest cluster id, and then replaces each centre
by the multiset intersection of its members' bags, which may be empty.

The rounds run on the distinct terms, which are far fewer than term rows and
free of the skew of very common terms. An index from words to the centres that
hold them is one constant, so assignment is a narrow projection that looks only
at centres sharing a word with the term; the centre update is two small
aggregations whose result is bounded by the shortest member bag.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.words import python_words, term_words


@dataclass
class TermRound:
    round: int
    centres: dict[int, list[str]]  # bags used to assign in this round
    members: dict[int, int] = field(default_factory=dict)  # term rows received


def term_rows(terms_raw: DataFrame) -> DataFrame:
    """``(artist_id, term)`` rows with a non-null term; repeated rows kept."""
    return terms_raw.select("artist_id", "term").filter(F.col("term").isNotNull())


def term_seeds(pop: DataFrame, rows: DataFrame, k: int = 30) -> list[tuple[int, str, str, float]]:
    """The first k term rows of artists with popularity, by popularity desc, artist, term.

    The ordered limit runs as a per-partition top-k; k rows reach the driver.
    """
    joined = rows.join(pop.select("artist_id", "popularity"), "artist_id", "inner")
    top = joined.orderBy(F.desc("popularity"), F.asc("artist_id"), F.asc("term")).limit(k).collect()
    top = sorted(top, key=lambda r: (-r["popularity"], r["artist_id"], r["term"]))
    return [(i, r["artist_id"], r["term"], float(r["popularity"])) for i, r in enumerate(top)]


def word_index(centres: dict[int, list[str]]) -> Column:
    """Constant map from each word to the centres ``c`` that hold it, ``n`` times each."""
    index: dict[str, list[dict[str, int]]] = {}
    for cid, bag in centres.items():
        for word, n in Counter(bag).items():
            index.setdefault(word, []).append({"c": int(cid), "n": n})
    return F.from_json(F.lit(json.dumps(index)), "map<string, array<struct<c: int, n: int>>>")


def overlap_choice(words: Column, centres: dict[int, list[str]]) -> Column:
    """``struct(k, c)`` with c the centre of greatest overlap (lowest id on ties) and k = -overlap."""
    index = word_index(centres)

    def shared(word: Column) -> Column:
        own = F.size(F.filter(words, lambda w: w == word))
        return F.transform(index[word], lambda h: F.struct(h["c"].alias("c"), F.least(h["n"], own).alias("n")))

    def best(hits: Column) -> Column:
        def overlap(c: Column) -> Column:
            return F.aggregate(hits, F.lit(0), lambda sum_, h: sum_ + F.when(h["c"] == c, h["n"]).otherwise(0))

        found = F.transform(F.array_distinct(hits["c"]), lambda c: F.struct((-overlap(c)).alias("k"), c.alias("c")))
        # Terms that share no word go to the lowest centre.
        return F.array_min(F.concat(found, F.array(F.struct(F.lit(0).alias("k"), F.lit(int(min(centres))).alias("c")))))

    found = F.filter(F.array_distinct(words), lambda w: F.map_contains_key(index, w))
    return F.transform(F.array(F.flatten(F.transform(found, shared))), best)[0]


def assign_cluster(words: Column, centres: dict[int, list[str]]) -> Column:
    return overlap_choice(words, centres)["c"]


def update_centres(assigned: DataFrame) -> tuple[dict[int, list[str]], dict[int, int]]:
    """Multiset intersection of the bags of each cluster's member terms.

    ``assigned`` has ``term``, ``words``, ``rows`` and ``cluster`` with each term once.
    Returns the new bags and the number of member rows per cluster.
    """
    members = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), F.sum("rows").alias("rows")).collect()
    if not members:
        return {}, {}
    terms = F.from_json(F.lit(json.dumps({r["cluster"]: r["m"] for r in members})), "map<string, long>")
    per_word = (
        assigned.select("cluster", "term", F.explode("words").alias("word"))
        .groupBy("cluster", "term", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .groupBy("cluster", "word")
        .agg(F.count(F.lit(1)).alias("n_with"), F.min("cnt").alias("least"))
    )
    common = per_word.filter(F.col("n_with") == terms[F.col("cluster").cast("string")])
    counts = {int(r["cluster"]): int(r["rows"]) for r in members}
    bags: dict[int, list[str]] = {c: [] for c in counts}
    for r in common.select("cluster", "word", "least").collect():
        bags[int(r["cluster"])].extend([r["word"]] * int(r["least"]))
    for c in bags:
        bags[c].sort()
    return bags, counts


def distinct_term_bags(rows: DataFrame) -> DataFrame:
    """``(term, words, rows)``: each distinct term once, with its bag and row count."""
    return rows.groupBy("term").agg(F.count(F.lit(1)).alias("rows")).withColumn("words", term_words("term"))


def run_term_kmeans(rows: DataFrame, seeds: Sequence[tuple[int, str, str, float]], rounds: int = 10) -> list[TermRound]:
    """Round history: the centres each round assigned with and their member counts."""
    bags = distinct_term_bags(rows).cache()
    try:
        centres = {cid: sorted(python_words(term)) for cid, _, term, _ in seeds}
        history: list[TermRound] = []
        for r in range(1, rounds + 1):
            if not centres:
                break
            assigned = bags.select("term", "words", "rows", assign_cluster(F.col("words"), centres).alias("cluster")).cache()
            state = TermRound(r, dict(centres))
            new_centres, counts = update_centres(assigned)
            assigned.unpersist()
            state.members = counts
            history.append(state)
            if r < rounds:
                centres = new_centres
    finally:
        bags.unpersist()
    return history
