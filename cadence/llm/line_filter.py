"""Quality rules with cross-document line frequency.

Lines are normalised and hashed, and the documents that hold each line are
counted per host. Lines in more documents than a limit are boilerplate and
are removed; documents of which little remains are rejected. Only the lines of
one copied document stay, as copies are for deduplication to settle: their
holders consist mostly of common lines, share them all, and hold more of them
than a menu and a footer. So pages with little else are rejected, even where
a host has no other pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import HAS_WORD, WHITE, let, stored, word_count, words

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A line in more documents of a host than this is boilerplate.
MAX_DOCS = 100
# A line belongs to a copied document if at least this share of its holders are copies.
COPIES_SHARE = 0.99
# A copied document has at least so many words in common lines.
COPIED_WORDS = 40
# A document is depleted when fewer words, or a smaller share of its words, remain.
LEAST_WORDS = 5
LEAST_SHARE = 0.2


def _repeat_words(tokens: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text."""

    def covered(places: Column) -> Column:
        # Each window adds its words up to the start of the next one.
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twice = let(ordered, lambda s: F.filter(s, lambda e, k: (e.h == F.get(s, k + 1).h) | ((k > 0) & (e.h == F.get(s, F.greatest(k - 1, F.lit(0))).h))))
        return let(F.sort_array(F.transform(twice, lambda e: e.k)), covered)

    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    windows = let(hashed, lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + n) for n in range(WINDOW)])))
    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(repeated(w)))
    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(count)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", also: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``."""
    body = F.coalesce(docs[text_col], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(HAS_WORD))
    measured = docs.select(
        docs[id_col].alias(id_col),
        *[docs[c].alias(c) for c in also],
        let(words(body), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(body, f"[{WHITE}]++", "")).cast("long").alias("word_chars"),
        (F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]++", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("w.n_words") < MIN_WORDS) | (F.col("w.n_repeat_words") * 100 > F.col("w.n_words") * MAX_REPEAT_PERCENT)
    return measured.select(id_col, *also, "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", failed.alias("base_failed"))


def _line_hash(line: Column) -> Column:
    """Equal for lines that differ in case or white space only."""
    return F.xxhash64(F.lower(F.btrim(F.regexp_replace(line, f"[{WHITE}]++", " "))))


def _text_hash(docs: DataFrame, text_col: str, host_col: str) -> Column:
    """Tells the texts of one id apart, and equal texts of different hosts."""
    return F.xxhash64(docs[host_col].isNull(), docs[host_col], F.coalesce(docs[text_col], F.lit("")))


def boilerplate_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_docs: int = MAX_DOCS) -> DataFrame:
    """Per text that has any: its words in lines to remove (``removed_words``) and their hashes (``removed_lines``).

    Texts are named by ``id_col`` and ``body``, a hash of text and host.
    """
    body = F.coalesce(docs[text_col], F.lit(""))
    lines = (
        docs.select(docs[id_col].alias("id"), docs[host_col].alias("host"), word_count(body).alias("doc_words"), _text_hash(docs, text_col, host_col).alias("body"), F.posexplode(F.split(body, "\n")).alias("place", "line"))
        .where(F.col("line").rlike(HAS_WORD))
        .select("id", "host", "doc_words", "body", "place", _line_hash(F.col("line")).alias("hash"), word_count(F.col("line")).alias("words"))
    )
    # Copies of a text are one row here, so that counting rows counts documents.
    counted = lines.select("host", "hash", "body").distinct().groupBy("host", "hash").agg(F.count("*").alias("docs")).where(F.col("docs") > max_docs)
    common = stored(counted.select(F.col("host").alias("in_host"), F.col("hash").alias("in_hash"), "docs"), "common-lines")
    # A repeated row repeats its places too, and counts once.
    once = (F.sum("words") * F.size(F.collect_set("place")) / F.count("*")).cast("long")
    held = lines.join(common, F.col("host").eqNullSafe(F.col("in_host")) & (F.col("hash") == F.col("in_hash"))).groupBy("id", "host", "body", "hash").agg(once.alias("words"), F.max("doc_words").alias("doc_words"), F.max("docs").alias("docs"))
    held = stored(held, "held-lines")
    holders = held.groupBy("id", "body").agg(F.sum("words").alias("common_words"), (F.sum("words") / F.max("doc_words")).alias("share"), F.min("docs").alias("rarest"))
    # Copies have the same common lines, small changes aside; a common line in few of a line's holders shows that they are different documents.
    is_copy = (F.col("common_words") >= COPIED_WORDS) & (F.col("share") >= 0.5) & (F.col("rarest") * 2 >= F.col("docs"))
    boilerplate = held.join(holders, ["id", "body"]).groupBy("host", "hash").agg(F.avg(is_copy.cast("int")).alias("copies")).where(F.col("copies") < COPIES_SHARE).select(F.col("host").alias("in_host"), F.col("hash").alias("in_hash"))
    return (
        held.join(boilerplate, F.col("host").eqNullSafe(F.col("in_host")) & (F.col("hash") == F.col("in_hash")))
        .groupBy("id", "body")
        .agg(F.sum("words").alias("removed_words"), F.array_sort(F.collect_set("hash")).alias("removed_lines"))
        .withColumnRenamed("id", id_col)
    )


def _judged(docs: DataFrame, id_col: str, text_col: str, host_col: str, max_docs: int) -> DataFrame:
    """The measures with ``body``, ``removed_words``, ``removed_lines`` and ``kept``."""
    marked = docs.select(docs[id_col].alias(id_col), docs[text_col].alias("text"), _text_hash(docs, text_col, host_col).alias("body"))
    measures = text_measures(marked, id_col, "text", also=("body",))
    removed = boilerplate_words(docs, id_col, text_col, host_col, max_docs)
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    depleted = F.col("removed_words").isNotNull() & ((left < LEAST_WORDS) | (left < LEAST_SHARE * F.col("n_words")))
    out = measures.join(removed, measures[id_col].eqNullSafe(removed[id_col]) & (measures["body"] == removed["body"]), "left")
    return out.select(*[measures[c] for c in measures.columns], F.coalesce("removed_words", F.lit(0)).cast("long").alias("removed_words"), "removed_lines", (~F.col("base_failed") & ~depleted).alias("kept"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_docs: int = MAX_DOCS) -> DataFrame:
    """One row per document: its measures, ``removed_words`` and ``kept``.

    ``kept`` is false for a document that fails the measures or is depleted
    by the removal of boilerplate lines. Copies of one text count as one
    document of their host. A null text is empty and fails; a null host is a
    host of its own; repeated rows give the same result each; other columns
    are ignored.
    """
    return _judged(docs, id_col, text_col, host_col, max_docs).drop("body", "removed_lines")


def kept_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_docs: int = MAX_DOCS) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, without their boilerplate lines; other columns are unchanged."""
    judged = _judged(docs, id_col, text_col, host_col, max_docs).where(~F.col("kept") | F.col("removed_lines").isNotNull())
    changes = judged.select(F.col(id_col).alias("id"), "body", "kept", "removed_lines").dropDuplicates(["id", "body"])
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), _text_hash(docs, text_col, host_col).alias("body"))
    found = row.join(changes, row["id"].eqNullSafe(changes["id"]) & (row["body"] == changes["body"]), "left").where(F.coalesce("kept", F.lit(True)))
    text = F.col("row")[text_col]
    cleaned = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("removed_lines", _line_hash(line)) | ~line.rlike(HAS_WORD)), "\n")
    return found.select(*[(F.when(F.col("removed_lines").isNull(), text).otherwise(cleaned) if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
