"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context (the word before, hashed to one of 65,536 classes) is a
restaurant whose customers are the words that follow it. Each table it opens
for a word sends one customer to the root restaurant, which all contexts
share as their parent; a new table there is a word never seen. The number of
tables per (context, word) is sampled by Gibbs, and the predictive
probabilities of several samples are averaged.

Words are dealt over buckets by hash, so that all contexts of a word, and
with them its root counts, meet in one bucket; the few very frequent words
are dealt by word and context. A bucket depends on the others only through
the tables per context and the root counts of the frequent words. These
totals have a fixed size and are exchanged after each sweep.

A slice of texts sends each bucket the distinct pairs of context and word that
it holds, and gets one probability for each. Which text holds which pair stays
with the slice, so what moves is in proportion to the pairs, however many
buckets there are and however many texts repeat a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import stored
from cadence.llm.words import hashed_words, mixed, slices

CONTEXTS = 1 << 16
BURN_IN, SAMPLES = 1, 3
CONCENTRATION = 5.0
# Text bytes per bucket, which bounds a task's memory.
BUCKET_BYTES = 6_000_000
# Words with a larger share of all words than this are dealt by context too. They are found in a sample of about so many bytes, which only decides where they are counted.
FREQUENT, SAMPLE_BYTES = 1 / 2000, 30_000_000
# Up to so many customers, a word's tables are drawn from their exact distribution; further customers sit down in growing parties.
EXACT = 48

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
LOW = np.uint64(16)

Arrays = dict[str, np.ndarray]


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpacked(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context class and text number of every token; each text ends with END."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts + 1)
    tokens = np.empty(int(ends[-1]), "uint64")
    is_end = np.zeros(len(tokens), bool)
    is_end[ends - 1] = True
    tokens[is_end], tokens[~is_end] = END, words
    before = np.concatenate(([START], tokens[:-1]))
    before[ends - counts - 1] = START
    return tokens >> LOW, mixed(before) >> np.uint64(48), np.repeat(np.arange(len(counts)), counts + 1)


def _frequent_words(docs: DataFrame, total_bytes: int) -> np.ndarray:
    """Sorted hashes of the words that a sample shows to be very frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column(1)):
                words, times = np.unique(_tokens(batch.column(1).slice(start, end - start))[0], return_counts=True)
                many = times > FREQUENT / 4 * times.sum()
                yield pa.RecordBatch.from_arrays([pa.array([0, *words[many].astype("int64")]), pa.array([int(times.sum()), *times[many]])], names=["word", "times"])

    part = min(1.0, SAMPLE_BYTES / max(1, total_bytes))
    found = {r["word"]: r["times"] for r in docs.sample(part, seed=1).mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")).where(F.col("times") > 20).collect()}
    total = found.pop(0, 0)
    return np.array(sorted(w for w, n in found.items() if n > FREQUENT * total), "uint64")


# Rows numbered from here on hold what a slice keeps: ids, training flags and token counts of its texts, and the texts of each pair.
SLICES = 1 << 60

REQUEST = "bucket long, slice long, words binary, contexts_per_word binary, contexts binary, learnt binary, texts binary, times binary"


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the keys starts."""
    changes = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(sorted_keys[0])), bool), changes)))


def _requests(docs: DataFrame, buckets: int, frequent: np.ndarray) -> DataFrame:
    """Each slice of texts asks each bucket for the pairs it holds; one more row keeps what belongs to the slice."""

    def grouped(keys: np.ndarray, texts: np.ndarray, held_out: np.ndarray, bucket_of) -> tuple[list[tuple], list[np.ndarray]]:
        """Messages to the buckets, and texts per pair, texts and times in the order of the messages."""
        if not len(keys):
            return [], [np.zeros(0, "uint32")] * 3
        order = np.argsort(keys, kind="stable")
        keys, texts = keys[order], texts[order]
        first = _starts(keys, texts)
        times = np.diff(np.append(first, len(keys)))
        keys, texts = keys[first], texts[first]
        cell = _starts(keys)
        learnt = np.add.reduceat(times * (1 - held_out[texts]), cell)
        kept = [np.diff(np.append(cell, len(keys))), texts, times]
        keys = keys[cell]
        of, messages = bucket_of(keys), []
        edges = np.append(_starts(of), len(of))
        for a, b in zip(edges[:-1], edges[1:]):
            words = keys[a:b] >> LOW
            word = _starts(words)
            contexts = (keys[a:b] & np.uint64(CONTEXTS - 1)).astype("uint16")
            messages.append((int(of[a]), _packed(words[word]), _packed(np.diff(np.append(word, b - a)).astype("uint32")), _packed(contexts), _packed(learnt[a:b].astype("uint32")), b"", b""))
        return messages, kept

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("slice", pa.int64()), *((c.split()[0], pa.binary()) for c in REQUEST.split(", ")[2:])])
        number = TaskContext.get().partitionId() << 32
        n = np.uint64(buckets)
        for whole in batches:
            for part in (whole.slice(at, 60_000) for at in range(0, len(whole), 60_000)):
                for start, end in slices(part.column(1)):
                    number += 1
                    batch = part.slice(start, end - start)
                    words, contexts, texts = _tokens(batch.column(1))
                    held_out = batch.column(2).to_numpy(zero_copy_only=False).astype("int64")
                    place = np.searchsorted(frequent, words)
                    often = np.isin(words, frequent)
                    rare, kept = grouped((words[~often] << LOW) | contexts[~often], texts[~often], held_out, lambda k: ((k >> np.uint64(32)) * n) >> np.uint64(32))
                    # Frequent words go by their number, into buckets of their own by context.
                    own = (contexts[often] * n) >> LOW
                    common, kept_too = grouped((own << np.uint64(40)) | (place[often].astype("uint64") << LOW) | contexts[often], texts[often], held_out, lambda k: k >> np.uint64(40))
                    per_pair, holders, times = (np.concatenate(both) for both in zip(kept, kept_too))
                    rows = [(b, number, *rest) for b, *rest in rare] + [(-1 - b, number, *rest) for b, *rest in common]
                    size = np.bincount(texts, minlength=len(batch))
                    rows.append((SLICES + number, number, _packed(batch.column(0).to_numpy()), _packed(held_out), _packed(size), _packed(per_pair.astype("uint32")), _packed(holders.astype("uint16")), _packed(times.astype("uint32"))))
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.mapInArrow(ask, REQUEST)


def _cells(row: dict, column: str, dtype: str) -> np.ndarray:
    return np.concatenate([_unpacked(part, dtype) for part in row[column]])


def _expand(row: dict) -> tuple[np.ndarray, Arrays]:
    """A bucket's requests as one list: the cell of each pair asked for, and the training counts of all cells."""
    words = np.repeat(_cells(row, "words", "uint64"), _cells(row, "contexts_per_word", "uint32")) & np.uint64((1 << 48) - 1)
    if row["bucket"] < 0:
        words &= np.uint64((1 << 24) - 1)
    keys, cell = np.unique((words << LOW) | _cells(row, "contexts", "uint16"), return_inverse=True)
    return cell, {"key": keys, "count": np.bincount(cell, _cells(row, "learnt", "uint32"), len(keys)).astype("int64")}


def _stirling(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers up to EXACT customers."""
    s = np.full((EXACT + 1, EXACT + 1), -np.inf)
    s[0, 0] = 0.0
    for n in range(EXACT):
        tables = np.arange(1, EXACT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            stay = np.where(n > tables * discount, np.log(np.maximum(n - tables * discount, 1e-300)), -np.inf)
            s[n + 1, 1:] = np.logaddexp(s[n, :-1], s[n, 1:] + stay)
    return s


def _seat(count: np.ndarray, tables: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float, stirling: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draws the tables of each (context, word) anew, given all other tables of its context (``others``)."""
    new = tables.copy()
    low = np.minimum(count, EXACT)
    for n in np.unique(low):
        for at in np.array_split(np.flatnonzero(low == n), 1 + int((low == n).sum()) * int(n) // 400_000):
            k = np.arange(n)
            weight = np.cumsum(np.log((CONCENTRATION + discount * (others[at, None] + k)) * parent[at, None]), axis=1) + stirling[n, 1 : n + 1]
            weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            new[at] = 1 + (weight < rng.random(len(at))[:, None] * weight[:, -1:]).sum(axis=1)
    at, seated = np.flatnonzero(count > EXACT), EXACT
    while len(at):
        party = np.minimum(count[at] - seated, seated // 4)
        open_ = (CONCENTRATION + discount * (others[at] + new[at])) * parent[at]
        new[at] += rng.binomial(party, open_ / (seated - discount * new[at] + open_))
        seated += seated // 4
        at = at[count[at] > seated]
    return new


class Totals:
    """What all buckets share after a sweep: tables per context, all tables, and the frequent words' tables."""

    def __init__(self, contexts: np.ndarray, frequent: np.ndarray):
        self.contexts, self.frequent, self.tables = contexts, frequent, int(contexts.sum())


class Model:
    """Counts and discounts, fixed before the first sweep, and the totals after each."""

    def __init__(self, customers: np.ndarray, frequent: np.ndarray, types: int, discounts: tuple[float, float], first: Totals):
        self.customers, self.frequent, self.types, (self.discount, self.root_discount), self.totals = customers, frequent, types, discounts, [first]
        self.tokens = int(customers.sum())

    def root(self, tables: np.ndarray, totals: Totals) -> np.ndarray:
        """The parent's probability of words with so many tables; of any unseen word for none."""
        unseen = 1.0 + self.root_discount * self.types
        return np.where(tables > 0, tables - self.root_discount, unseen) / (1.0 + totals.tables)

    def replay(self, bucket: int, key: np.ndarray, count: np.ndarray, alone: np.ndarray) -> Iterator[np.ndarray]:
        """Tables per cell after each sweep so far and the next; the same numbers each time.

        Only cells of several customers are given, as a single one always has one table; ``alone`` is how many such tables the cell's word has.
        """
        context = (key & np.uint64(CONTEXTS - 1)).astype("int64")
        names, word = np.unique(key >> LOW, return_inverse=True)
        tables, stirling = np.ones(len(key), "int64"), _stirling(self.discount)
        for sweep, totals in enumerate(self.totals):
            of_word = totals.frequent[names.astype("int64")][word] if bucket < 0 else alone + np.bincount(word, tables, len(names))[word]
            others = np.maximum(totals.contexts[context] - tables, 0)
            tables = _seat(count, tables, others, self.root(of_word, totals), self.discount, stirling, np.random.default_rng((sweep, abs(bucket), bucket < 0)))
            yield tables


def _sum_by_number(state: DataFrame, work) -> dict[int, int]:
    """Adds up (number, value) pairs that ``work`` makes of each bucket; there is a fixed number of numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                for base, values in work(row):
                    sums[base] = sums.get(base, 0) + np.asarray(values, "int64")
        for base, values in sums.items():
            some = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(some + base), pa.array(values[some])], names=["number", "value"])

    return {r["number"]: r["total"] for r in state.mapInArrow(add, "number long, value long").groupBy("number").agg(F.sum("value").alias("total")).collect()}


def _dense(sums: dict[int, int], base: int, size: int) -> np.ndarray:
    out = np.zeros(size, "int64")
    for k, v in sums.items():
        if base <= k < base + size:
            out[k - base] = v
    return out


# Where the shared sums lie among the numbers: by context, then words, then the frequent words.
CUSTOMERS, TABLES, COUNTS, WORDS, WORD_TABLES = 0, CONTEXTS, 2 * CONTEXTS, 3 * CONTEXTS, 4 * CONTEXTS
# What a bucket keeps for the sweeps: its cells of several customers, and sums over all its cells.
STATE = ("key", "count", "alone", "customers", "singles", "counts", "word_counts", "word_singles")


def _by_context(key: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount((key & np.uint64(CONTEXTS - 1)).astype("int64"), values, CONTEXTS).astype("int64")


def _by_frequent_word(key: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount((key >> LOW).astype("int64"), values, size).astype("int64")


def _summary(bucket: int, cells: Arrays, frequent: int) -> dict[str, bytes]:
    """STATE of a bucket, from the training counts of all its cells."""
    key, count = cells["key"][cells["count"] > 0], cells["count"][cells["count"] > 0]
    one, several = (count == 1).astype("int64"), count > 1
    names, word, tables = np.unique(key >> LOW, return_inverse=True, return_counts=True)
    root = [0, 0, 0] if bucket < 0 else [(tables == 1).sum(), (tables == 2).sum(), len(names)]
    state = {"key": key[several], "count": count[several], "alone": np.bincount(word, one, len(names))[word][several], "customers": _by_context(key, count), "singles": _by_context(key, one)}
    state |= {"counts": np.array([one.sum(), (count == 2).sum(), *root]), "word_counts": np.zeros(0), "word_singles": np.zeros(0)}
    if bucket < 0:
        state |= {"word_counts": _by_frequent_word(key, count, frequent), "word_singles": _by_frequent_word(key, one, frequent)}
    return {c: _packed(v.astype("uint64" if c == "key" else "uint32")) for c, v in state.items()}


def _learn(state: DataFrame, frequent: int) -> Model:
    """Runs the sweeps over the buckets' training counts."""

    def read(row: dict) -> Arrays:
        return {c: _unpacked(row[c], "uint64") if c == "key" else _unpacked(row[c], "uint32").astype("int64") for c in STATE if c in row}

    def first(row: dict) -> Iterator[tuple[int, np.ndarray]]:
        own = read(row)
        yield CUSTOMERS, own["customers"]
        yield TABLES, own["singles"]
        yield COUNTS, own["counts"]
        if row["bucket"] < 0:
            yield WORDS, own["word_counts"]
            yield WORD_TABLES, own["word_singles"]

    def added(row: dict, tables: np.ndarray, key: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        yield TABLES, _by_context(key, tables)
        if row["bucket"] < 0:
            yield WORD_TABLES, _by_frequent_word(key, tables, frequent)

    def start(row: dict) -> Iterator[tuple[int, np.ndarray]]:
        key = read(row)["key"]
        return added(row, np.ones(len(key)), key)

    def sweep(row: dict) -> Iterator[tuple[int, np.ndarray]]:
        own = read(row)
        *_, tables = model.replay(row["bucket"], own["key"], own["count"], own["alone"])
        return added(row, tables, own["key"])

    sums = _sum_by_number(state.drop("key", "count", "alone"), first)
    n, words = _dense(sums, COUNTS, 5), _dense(sums, WORDS, frequent)
    singles, word_singles = _dense(sums, TABLES, CONTEXTS), _dense(sums, WORD_TABLES, frequent)
    cells = state.select("bucket", "key", "count", "alone")

    def totals(work) -> Totals:
        sums = _sum_by_number(cells, work)
        return Totals(singles + _dense(sums, TABLES, CONTEXTS), word_singles + _dense(sums, WORD_TABLES, frequent))

    discounts = tuple(min(0.95, max(0.05, one / max(1, one + 2 * two))) for one, two in ((n[0], n[1]), (n[2], n[3])))
    model = Model(_dense(sums, CUSTOMERS, CONTEXTS), words, int(n[4] + (words > 0).sum()), discounts, totals(start))
    for _ in range(BURN_IN + SAMPLES):
        model.totals.append(totals(sweep))
    return model


def _answers(row: dict, model: Model) -> Iterator[tuple]:
    """For each slice that asked a bucket: the log10 probability and the word's training count for each of its pairs."""
    cell, cells = _expand(row)
    key, count = cells["key"], cells["count"]
    context = (key & np.uint64(CONTEXTS - 1)).astype("int64")
    names, word = np.unique(key >> LOW, return_inverse=True)
    often = row["bucket"] < 0
    seen = model.frequent[names.astype("int64")][word] if often else np.bincount(word, count, len(names))[word]
    tables, several = np.minimum(count, 1), np.flatnonzero(count > 1)
    alone = np.bincount(word, count == 1, len(names))[word][several].astype("int64")
    chance = np.zeros(len(seen))
    for k, drawn in enumerate(islice(model.replay(row["bucket"], key[several], count[several], alone), BURN_IN + SAMPLES)):
        if k >= BURN_IN:
            totals = model.totals[k + 1]
            tables[several] = drawn
            of_word = totals.frequent[names.astype("int64")][word] if often else np.bincount(word, tables, len(names))[word]
            back = (CONCENTRATION + model.discount * totals.contexts[context]) * model.root(of_word, totals)
            chance += (count - model.discount * tables + back) / (CONCENTRATION + model.customers[context]) / SAMPLES
    # The chance of any new word, shared among as many new words as known ones: one of them is not likelier than rare known words.
    chance[seen == 0] /= model.types + 1
    score, at = np.log10(chance).astype("float32"), 0
    for number, asked in zip(row["slice"], row["contexts"]):
        part = cell[at : (at := at + len(_unpacked(asked, "uint16")))]
        yield number, row["bucket"], _packed(score[part]), _packed(seen[part].astype("uint32"))


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its score under a model learnt from those not held out.

    ``held_out`` is a boolean column of ``docs``. Tokens are the lower-cased
    (A-Z) words and one end per text. Returns ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one word frequencies) and ``score``, both log10 of the text's
    probability. Words never seen share the chance of a new word, as many of
    them as are known, so texts of invented words score low. A null or
    blank text is its end alone. Repeated rows count each; other columns are
    ignored.
    """
    docs = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("body"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    frequent = _frequent_words(docs, size)
    asked = [c.split()[0] for c in REQUEST.split(", ")[2:]]

    def gather(table: pa.Table) -> pa.Table:
        """All requests to a bucket in one row, with its training counts beside them."""
        table = table.combine_chunks().sort_by("slice")
        row = {c: table.column(c).to_pylist() for c in ("slice", *asked)} | {"bucket": table.column("bucket")[0].as_py(), **dict.fromkeys(STATE)}
        if row["bucket"] < SLICES:
            row |= _summary(row["bucket"], _expand(row)[1], len(frequent))
        return pa.Table.from_pylist([row], schema=pa.schema([("bucket", pa.int64()), ("slice", pa.list_(pa.int64())), *((c, pa.list_(pa.binary())) for c in asked), *((c, pa.binary()) for c in STATE)]))

    requests = _requests(docs, 1 + size // BUCKET_BYTES, frequent)
    state = stored(requests.groupBy("bucket").applyInArrow(gather, "bucket long, slice array<long>, " + ", ".join(f"{c} array<binary>" for c in asked) + "".join(f", {c} binary" for c in STATE)), "word-buckets", compression="none")
    buckets = state.where(F.col("bucket") < SLICES)
    model = _learn(buckets.select("bucket", *STATE), len(frequent))

    tokens, types = model.tokens, model.types

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                columns = zip(*_answers(batch.slice(at, 1).to_pylist()[0], model))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k > 1 else pa.int64()) for k, c in enumerate(columns)], names=["slice", "bucket", "scores", "seen"])

    def add_up(table: pa.Table) -> pa.Table:
        """Puts the buckets' answers in the order in which the slice asked, and adds them up for each text."""
        rows = sorted(table.to_pylist(), key=lambda r: (r["bucket"] >= SLICES, r["bucket"] < 0, abs(r["bucket"])))
        own = rows.pop()
        ids, held, size = (_unpacked(own[c], "int64") for c in asked[:3])
        per_pair, texts, times = (_unpacked(own[c], kind) for c, kind in zip(asked[3:], ("uint32", "uint16", "uint32")))
        score, seen = (np.repeat(np.concatenate([_unpacked(r[c], kind) for r in rows]), per_pair) for c, kind in (("scores", "float32"), ("seen", "uint32")))
        base = np.log10((seen + 1.0) / (tokens + types + 1))
        known, base, score = (np.bincount(texts, times * v, len(ids)) for v in (seen > 0, base, score.astype("float64")))
        return pa.table({"id": ids, "held_out": held.astype(bool), "n_tokens": size, "n_known": known.astype("int64"), "train_tokens": np.full(len(ids), tokens), "base_score": base, "score": score})

    answers = buckets.drop(*STATE).mapInArrow(answer, "slice long, bucket long, scores binary, seen binary")
    own = state.where(F.col("bucket") >= SLICES).select(F.col("slice")[0].alias("slice"), "bucket", *[F.col(c)[0].alias(c) for c in asked])
    scored = answers.unionByName(own, allowMissingColumns=True).groupBy("slice").applyInArrow(add_up, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
