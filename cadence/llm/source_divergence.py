"""How far the sources of a language differ in their words.

Words are counted by sorting pointers to their starts. Each task takes shards
of whole texts as Arrow buffers, and sorts the pointers of a shard by the
words' bytes, eight at a time, looking further only into words that are equal
so far. Equal words then stand together, and one walk over the runs gives how
often each source uses a word and in how many documents. Only these counts
are shuffled. Sources are compared by smoothed relative frequencies in whole
numbers, so results are exact and the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import stored
from cadence.llm.words import slices

# Lower-cases A-Z, keeps a-z and all bytes of other alphabets, and turns the rest into zeros.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256))
# Keeps the first 0 to 8 bytes of a big-endian number.
FIRST_BYTES = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], "uint64")
# Relative frequencies are counted in billionths.
UNIT = 1_000_000_000
# Words times sources that are compared at once.
BLOCK_CELLS = 100_000


def word_pointers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word in ``data``, in which other bytes are zero; no word goes on over the start of a text."""
    first, last = data != 0, data != 0
    joined = first[1:] & first[:-1]
    joined[starts[(starts > 0) & (starts < len(data))] - 1] = False
    first[1:] &= ~joined
    last[:-1] &= ~joined
    at = np.flatnonzero(first)
    return at, np.flatnonzero(last) + 1 - at


def sort_pointers(data: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words by their bytes, and where in it a new word begins. Equal words keep their order."""
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate((data, np.zeros(8, "uint8"))), 8)

    def keys(words: np.ndarray, depth: int) -> np.ndarray:
        numbers = eights[np.minimum(at[words] + depth, len(data))].view(">u8").ravel().astype("uint64")
        return numbers & FIRST_BYTES[np.clip(lengths[words] - depth, 0, 8)]

    found = keys(np.arange(len(at)), 0)
    order = np.argsort(found, kind="stable")
    new = np.ones(len(at), bool)
    new[1:] = np.diff(found[order]) != 0
    tied, depth = np.arange(len(at)), 8
    while True:
        # Runs of several words of which one goes on.
        run = np.cumsum(new[tied]) - 1
        longer = lengths[order[tied]] > depth
        going_on = ((np.bincount(run) > 1) & (np.bincount(run, longer) > 0))[run]
        tied, run = tied[going_on], run[going_on]
        if not len(tied):
            return order, new
        found = keys(order[tied], depth)
        within = np.lexsort((found, run))
        order[tied] = order[tied][within]
        new[tied[1:]] |= np.diff(found[within]) != 0
        depth += 8


def count_shard(texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for each its group, occurrences and documents there; texts lie in ascending order of group."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], "int64")[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2][int(offsets[0]) : int(offsets[-1])].to_pybytes().translate(TERM_BYTES) if offsets[-1] > offsets[0] else b"\0"
    data, starts = np.frombuffer(raw, "uint8"), offsets[:-1] - offsets[0]
    at, lengths = word_pointers(data, starts)
    order, new_word = sort_pointers(data, at, lengths)
    doc = np.searchsorted(starts, at[order], "right") - 1
    new_doc = new_word.copy()
    new_doc[1:] |= np.diff(doc) != 0
    new_cell = new_word.copy()
    new_cell[1:] |= np.diff(groups[doc]) != 0
    cells, words = np.flatnonzero(new_cell), order[new_word]
    terms = pa.array([raw[a:b] for a, b in zip(at[words].tolist(), (at + lengths)[words].tolist())], pa.binary()).cast(pa.string())
    documents = np.diff(np.append(np.cumsum(new_doc)[cells], new_doc.sum() + 1))
    return terms.take(pa.array(np.cumsum(new_word)[cells] - 1)), groups[doc[cells]], np.diff(np.append(cells, len(order))), documents


def count_words(rows: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``docs`` from ``lang``, ``source`` and ``body`` without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end in slices(batch["body"]):
                part = batch.slice(at, end - at).sort_by([("lang", "ascending"), ("source", "ascending")])
                codes = [part[c].dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
                first = np.concatenate(([True], np.any(np.diff(codes) != 0, axis=0)))
                terms, group, n, docs = count_shard(part["body"], np.cumsum(first) - 1)
                keys = part.select(["lang", "source"]).take(pa.array(np.flatnonzero(first)[group]))
                yield pa.RecordBatch.from_arrays([*keys.columns, terms, pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])

    found = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a word in billionths; decimals hold counts of any corpus."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({count} + 1 as decimal(20, 0))) div cast({total} + {terms} as decimal(20, 0))")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare_sources(key: tuple, words: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of all pairs of a language's sources over one block of its words."""
    names = np.sort(sources["source"].to_numpy(object))
    term, terms = pd.factorize(words["term"])
    shares = np.repeat(sources.set_index("source")["unused"].loc[names].to_numpy("int64")[:, None], len(terms), axis=1)
    shares[np.searchsorted(names, words["source"].to_numpy(object)), term] = words["p"]
    sums = [((shares - q) ** 2 // q).sum(axis=1) for q in shares]
    return pd.DataFrame({"lang": key[0], "source": np.tile(names, len(names)), "item": np.repeat(names, len(names)), "value": np.concatenate(sums)})


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source of a language apart.

    A language's vocabulary are the words in at least ``min_docs`` of its
    documents. In part ``pair``, ``item`` is another source of the language
    and ``value`` the chi-squared-like divergence from it over the whole
    vocabulary. In part ``term``, ``item`` is a word that the source uses more
    than the language does, with its excess; the ``top`` highest are listed.
    Ranks start at 1, ties in the order of the UTF-8 bytes.

    A word is a run of letters a-z, in either case, and characters outside
    ASCII. Null texts, languages and sources count as empty strings; every row
    counts as a document. A source without words takes part in the pairs. The pairs of a
    language grow with the square of its sources, as the result lists them.
    """
    rows = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "body"))))
    everywhere = Window.partitionBy("lang", "term")
    counted = count_words(rows).withColumns({"in_docs": F.sum("docs").over(everywhere), "lang_n": F.sum("n").over(everywhere)})
    used = stored(counted.where(F.col("in_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n"), "source-words")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    found = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    terms = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    langs = found.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("sources")).join(terms, "lang", "left").fillna(0, ["terms"])
    blocks = F.ceil(F.col("sources") * F.col("terms") / BLOCK_CELLS)
    groups = stored(found.join(langs.withColumn("blocks", F.greatest(F.lit(1), blocks)), "lang"), "source-totals")

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"), F.pmod(F.xxhash64("term"), "blocks").alias("block")
    )
    own = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _excess("p", "q").alias("value"))

    unused = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(1)
    everyone = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "source", unused.alias("unused"))
    compared = shares.select("lang", "block", "source", "term", "p").groupBy("lang", "block").cogroup(everyone.groupBy("lang", "block"))
    pairs = compared.applyInPandas(_compare_sources, "lang string, source string, item string, value long").where("source <> item")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return own.withColumn("rank", place).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", place))
