"""Near-duplicate classes by a parity-sketch join on word shingles.

The shingles of a text are dealt into blocks by their hash, and each block
keeps the XOR of its shingles. Sketches of two texts differ in at most as
many blocks as the texts differ in shingles. Texts of similarity 0.8 or more
differ in at most a ninth of their joint size, so with more blocks than that
(per band of text sizes) at least one block is equal: texts are joined on
equal blocks. Of its blocks a set needs only as many as can differ and one
more, the first in an order that all sets share. The pairs found are thinned by the Hamming distance of short
bit sketches, a lower bound of the difference too, and the rest is compared
in full.

Equal shingle sets are one node. A node is first compared with one
partner, the best connected of those that share its blocks; pairs within the classes that this gives
need no comparison, so a group of many near copies costs about one each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import stored
from cadence.llm.words import hashed_words, mixed, slices
from cadence.operators.components import connected_components

SHINGLE = 5
# Similarity PERCENT / 100 or more links two texts.
PERCENT = 80
# Longs of the bit sketch.
SKETCH = 8
# Sets over this size fill that sketch, so they have a wider one too, which is compared before their texts move.
LARGE = 800
WIDE_SKETCH = 64
# Longs of the marks that tell which texts a comparison needs.
MARKS = 1 << 19


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one for the whole text if it is shorter than a shingle."""
    for start, end in slices(texts):
        words, counts = hashed_words(texts.slice(start, end - start))
        rolled = mixed(words)
        for _ in range(SHINGLE - 1):
            # After k steps, position i covers k + 1 words from i on.
            rolled = mixed(rolled[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[len(words) - len(rolled) + 1 :]) if len(rolled) > 1 else rolled[:0]
        at = 0
        for n in counts.tolist():
            if n >= SHINGLE:
                yield np.unique(rolled[at : at + n - SHINGLE + 1])
            elif n:
                # The length keeps a short text apart from a shingle.
                own = np.uint64(n)
                for w in words[at : at + n]:
                    own = mixed(np.array([own]))[0] ^ w
                yield mixed(np.array([own]))
            else:
                yield np.empty(0, "uint64")
            at += n


def _fingerprint(shingles: np.ndarray) -> int:
    """Names a set; equal sets have equal names."""
    return int(mixed(np.array([mixed(shingles).sum(dtype="uint64") + np.uint64(len(shingles))])).view("int64")[0])


def _bands(size: int) -> Iterator[tuple[int, int]]:
    """Bands in which a set can meet a partner, with their largest size: its own, and the next if a larger partner can lie there."""
    # A band is as wide as two steps from a set to its largest partner, so that half of the sets need the next one.
    top, band = SHINGLE, 0
    while top < size:
        top, band = top * 100**2 // PERCENT**2, band + 1
    yield band, top
    if (top + 1) * PERCENT <= size * 100:
        yield band + 1, top * 100**2 // PERCENT**2


def _most_apart(size: int, other: int) -> int:
    """Shingles in which linked sets of these sizes can differ."""
    return (size + other) * (100 - PERCENT) // (100 + PERCENT)


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the set's sketch blocks in each of its bands: the least ones, one more than can differ from those of a linked set."""
    size, out = len(shingles), []
    for band, top in _bands(size):
        apart = _most_apart(top, top)
        blocks = apart + 4 + apart // 40
        # In sorted order, so a block is a range.
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
        held = block[starts]
        name = np.uint64((band << 40) + 1)
        keys = mixed(np.bitwise_xor.reduceat(shingles, starts) ^ mixed(held + name))
        differ = _most_apart(size, min(top, size * 100 // PERCENT))
        out.append(np.sort(keys)[: differ + 1])
        if len(starts) <= differ:
            # Equal blocks may all be empty in such sets, which are small. A pair can only be missed if that holds for both.
            # Linked sets have a shingle in common among the smallest of each, so these join on them.
            out.append(mixed(shingles[: size + size * -PERCENT // 100 + 1] ^ mixed(np.array([name]))))
    return np.concatenate(out)


def bit_sketch(shingles: np.ndarray, longs: int = SKETCH) -> np.ndarray:
    """Parities of the number of shingles per bit."""
    bits = np.bincount((shingles & np.uint64(64 * longs - 1)).astype("int64"), minlength=64 * longs) & 1
    return np.packbits(bits.astype("uint8")).view("int64")


def _sets(docs: DataFrame) -> DataFrame:
    """Per document: its set's name, size and sketches."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, wide = [], []
            for s in shingle_sets(batch.column(1)):
                sets.append((_fingerprint(s), len(s), *bit_sketch(s).tolist()))
                wide.append(bit_sketch(s, WIDE_SKETCH) if len(s) > LARGE else None)
            columns = [pa.array(c, pa.int64()) for c in zip(*sets)] if sets else [pa.array([], pa.int64())] * (2 + SKETCH)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(wide, pa.list_(pa.int64()))], names=["id", "node", "size", *_sketch(), "wide"])

    return docs.mapInArrow(describe, "id long, node long, size long, " + ", ".join(f"{c} long" for c in _sketch()) + ", wide array<long>")


def _sketch() -> list[str]:
    return [f"s{k}" for k in range(SKETCH)]


def _keys(docs: DataFrame) -> DataFrame:
    """(key, node) for every sketch block; equal sets of a task give theirs once."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, nodes, waiting = [], [], 0
            for shingles in shingle_sets(batch.column(1)):
                node = _fingerprint(shingles)
                if len(shingles) and node not in seen:
                    seen.add(node)
                    keys.append(np.unique(block_keys(shingles).view("int64")))
                    nodes.append(np.full(len(keys[-1]), node))
                    waiting += len(keys[-1])
                if waiting > 500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["key", "node"])
                    keys, nodes, waiting = [], [], 0
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(nodes))], names=["key", "node"])

    return docs.mapInArrow(emit, "key long, node long")


def _linked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose texts are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                for x, y in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3))):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Texts are looked up by document, so that they move once for each end of a pair.
    both = pairs
    for end in ("a", "b"):
        both = both.join(nodes.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("doc", "size", "wide")]), end)
    apart = F.aggregate(F.zip_with("wide_a", "wide_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    both = both.where(F.coalesce(_allowed(apart, F.col("size_a"), F.col("size_b")), F.lit(True)))
    both = stored(both.select("a", "b", "doc_a", "doc_b"), "pairs-to-compare")
    for end in ("a", "b"):
        texts = _perhaps_in(docs, both.select(F.col(f"doc_{end}").alias("id")))
        both = both.join(texts.select(F.col("id").alias(f"doc_{end}"), F.col("body").alias(f"text_{end}")), f"doc_{end}")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _perhaps_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids`` and few others, found where they are, so that no other text moves.

    Ids are marked in a bit field of fixed size; ids that share a bit are let through.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(64 * MARKS))
    at, bit = F.floor(spot / 64).alias("at"), (spot % 64).cast("int").alias("bit")
    marks = ids.select(at, bit).groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    return docs.select("*", at, bit).join(F.broadcast(marks), "at").where(F.getbit("bits", "bit") == 1).select(*docs.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest id reachable
    over links. A text of fewer words is one shingle; a null or blank text has
    none and is linked with nothing. Other columns are ignored.
    """
    docs = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("body"))
    sets = stored(_sets(docs), "shingle-sets")
    nodes = stored(sets.where("size > 0").groupBy("node").agg(F.min("id").alias("doc"), *[F.first(c).alias(c) for c in ("size", *_sketch())], F.first("wide").alias("wide")), "shingle-nodes")

    # Keys that two different nodes hold; the rest, nearly all, end here.
    by_key = Window.partitionBy("key")
    shared = _keys(docs).withColumns({"low": F.min("node").over(by_key), "high": F.max("node").over(by_key), "holders": F.count("*").over(by_key)}).where("low != high")
    shared = stored(shared.select("key", "node", "holders").distinct(), "shared-blocks")

    # Copies are alike the text they were made from, more than each other. That text shares its blocks with the most others, so it leads its keys.
    reach = stored(shared.groupBy("node").agg(F.sum("holders").alias("reach")), "reach")
    led = shared.select("key", "node").join(reach, "node")
    leaders = led.groupBy("key").agg(F.max_by("node", F.struct("reach", "node")).alias("leader"))
    votes = led.join(leaders, "key").where("node != leader").groupBy("node", "leader").count()
    partner = votes.groupBy("node").agg(F.max_by("leader", F.struct("count", "leader")).alias("b")).select(F.col("node").alias("a"), "b")
    near = stored(_linked(_close(partner, nodes), nodes, docs), "first-links")
    classes = stored(connected_components(nodes.select("node"), near), "first-classes")

    # Blocks that still join different classes.
    held = shared.join(classes, "node").select("key", "node", "comp")
    open_keys = held.groupBy("key").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).where("low != high").select("key")
    held = stored(held.join(open_keys, "key").join(nodes.drop("wide"), "node"), "open-blocks")
    a, b = held.alias("a"), held.alias("b")
    across = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.comp") < F.col("b.comp")) & _may_link()).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    far = stored(_linked(across, nodes, docs), "other-links")
    classes = connected_components(nodes.select("node"), near.unionByName(far))

    # The smallest document of each class names it.
    named = classes.join(nodes.select("node", "doc"), "node")
    names = named.join(named.groupBy("comp").agg(F.min("doc").alias("component_id")), "comp").select("node", "component_id")
    single = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    return sets.join(names, "node", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), single.alias("component_id"))


def _may_link():
    """Whether the sizes and bit sketches of rows ``a`` and ``b`` allow a link."""
    size_a, size_b = F.col("a.size"), F.col("b.size")
    apart = sum((F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in _sketch()), F.lit(0))
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * PERCENT) & _allowed(apart, size_a, size_b)


def _allowed(apart, size_a, size_b):
    """Whether linked sets of these sizes can be so many shingles apart."""
    return apart * (100 + PERCENT) <= (size_a + size_b) * (100 - PERCENT)


def _close(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose sizes and sketches allow a link."""
    p, a, b = pairs.alias("p"), nodes.alias("a"), nodes.alias("b")
    return p.join(a, F.col("p.a") == F.col("a.node")).join(b, (F.col("p.b") == F.col("b.node")) & _may_link()).select("p.a", "p.b")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their class, with their columns unchanged."""
    classes = near_duplicates(docs, id_col, text_col)
    dropped = classes.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, docs[id_col] == dropped[id_col], "left_anti")
