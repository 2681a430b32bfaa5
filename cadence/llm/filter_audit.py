"""How filters of a corpus overlap, and what each removes in any order.

Each filter has a posting list per part of the corpus: the sorted ids of the
documents that fail it. What a filter removes after others is the difference
between its list and the union of theirs, whatever the order among those, so
n filters need 2**n unions instead of n! runs. Documents are dealt by part
and ranges of ids; the lists of each range are merged on their own and only
sizes are summed, so a part of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import let, stored, words


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Ids of a sorted list that are not in another one; the shorter list leaps through the longer."""
    if len(ids) <= len(others):
        at = np.searchsorted(others, ids)
        return ids[others[np.minimum(at, len(others) - 1)] != ids] if len(others) else ids
    at = np.searchsorted(ids, others)
    found = at[ids[np.minimum(at, len(ids) - 1)] == others]
    return np.delete(ids, found)


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Both sorted lists as one, without repeats."""
    short, long = sorted((a, b), key=len)
    new = without(short, long)
    return np.insert(long, np.searchsorted(long, new), new)


def overlaps(failing: list[np.ndarray], watched: Sequence[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """For each filter and each set of earlier ones (as bits): sizes of its list, their union, and the difference.

    The size of the difference is followed by how many of it each boolean
    array in ``watched`` marks.
    """
    unions = [np.zeros(0, "int64")]
    for earlier in range(1, 1 << len(failing)):
        last = earlier.bit_length() - 1
        unions.append(union(unions[earlier ^ (1 << last)], failing[last]))
    for k, own in enumerate(failing):
        for earlier, dropped in enumerate(unions):
            if not earlier >> k & 1:
                removed = without(own, dropped)
                yield k, earlier, len(own), len(dropped), len(removed), *(int(w[removed].sum()) for w in watched)


def filter_interactions(docs: DataFrame, filters: Sequence[str], watched: Sequence[str] = (), id_col: str = "doc_id", part_col: str = "lang") -> DataFrame:
    """What every filter removes at every place of every order of ``filters``, for each part of ``docs``.

    ``filters`` names boolean columns that are true where a document fails;
    ``watched`` names boolean columns whose removals are counted too. One row
    per part, order and step:

    * ``part``, ``filter_order`` (array of filter names), ``step`` from 1;
    * ``kept`` after the step, ``removed`` in it, ``redundant``: failing, but removed earlier;
    * ``unique_fails``: failing this filter only;
    * ``lost_<name>`` for each watched column: those removed in this step;
    * ``shapley``: the filter's removals summed over all orders.

    Every row counts as a document, also repeated ones; a null flag is false
    and a null part is the empty string. An empty table gives no rows. The
    number of orders is the factorial of the number of filters.
    """
    n, lost = len(filters), [f"lost_{w}" for w in watched]
    names = ["filter", "earlier", "failing", "dropped", "removed", *lost]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, parts = batch["bits"].to_numpy(), batch["part"].dictionary_encode()
            codes, rows = parts.indices.to_numpy(), []
            for code, part in enumerate(parts.dictionary.to_pylist()):
                # Documents are known by their place in the sorted range, so repeated ids stay apart.
                own = bits[codes == code]
                flags = [own >> k & 1 for k in range(n + len(lost))]
                rows += [(part, len(own), *row) for row in overlaps([np.flatnonzero(f) for f in flags[:n]], flags[n:])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "documents", *names])

    bits = F.lit(0).cast("long")
    for k, name in enumerate([*filters, *watched]):
        bits += F.when(docs[name], 1 << k).otherwise(0)
    rows = docs.select(F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"), docs[id_col].alias("id"), bits.alias("bits"))
    # The last key splits an id that many rows share.
    ranges = rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("part", "id", "row").sortWithinPartitions("part", "id")
    sizes = ranges.select("part", "bits").mapInArrow(measure, f"part string, documents long, {', '.join(f'{c} long' for c in names)}")
    sums = sizes.groupBy("part", "filter", "earlier").agg(*(F.sum(c).alias(c) for c in ["documents", *names[2:]]))

    # Orders in which a filter comes right after a given set of others.
    before = F.bit_count("earlier")
    orders = F.element_at(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), before + 1)
    whole = Window.partitionBy("part", "filter")
    measured = sums.select(
        "*",
        F.sum(orders * F.col("removed")).over(whole).alias("shapley"),
        F.sum(F.when(before == n - 1, F.col("removed"))).over(whole).alias("unique_fails"),
    )
    steps = [([filters[k] for k in order], step + 1, f, sum(1 << k for k in order[:step])) for order in permutations(range(n)) for step, f in enumerate(order)]
    places = docs.sparkSession.createDataFrame(steps, "filter_order array<string>, step int, filter long, earlier long")
    return measured.join(places, ["filter", "earlier"]).select(
        "part", "filter_order", "step",
        (F.col("documents") - F.col("dropped") - F.col("removed")).alias("kept"),
        "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *lost, "shapley",
    )


def text_filters(text: Column) -> Column:
    """Struct of the text filters, true where a text fails; null counts as empty.

    ``short``: under 200 words. ``repetitive``: under half of the words are
    distinct. ``shouting``: over 3% of the characters are A-Z. ``symbols``:
    holds any of ``#$%&*|``.
    """
    body = F.coalesce(text, F.lit(""))
    counts = let(words(body), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    return let(counts, lambda c: F.struct(
        (c["all"] < 200).alias("short"),
        (100 * c["distinct"] < 50 * c["all"]).alias("repetitive"),
        (100 * F.regexp_count(body, F.lit("[A-Z]")) > 3 * F.length(body)).alias("shouting"),
        body.rlike(r"[#$%&*|]").alias("symbols"),
    ))


def filter_flags(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id_col``, ``part_col`` and what each document fails: ``text_filters`` and ``copy``.

    A document is a ``copy`` if a smaller id has the same text, anywhere in
    the table; rows without id are none. Null texts are equal to empty ones.
    """
    body = F.coalesce(docs[text_col], F.lit(""))
    flags = stored(docs.select(docs[id_col].alias("id"), docs[part_col].alias("part"), text_filters(docs[text_col]).alias("fails"), F.unhex(F.sha2(body, 256)).alias("digest")), "filter-flags")
    # Joined on text and id together, so that a text with many copies is no hot key.
    first = flags.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return flags.join(first, ["digest", "id"], "left").select(
        F.col("id").alias(id_col), F.col("part").alias(part_col), "fails.*", (F.col("first").isNull() & F.col("id").isNotNull()).alias("copy")
    )


def labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Adds ``good`` and ``toxic`` from labels of quality 1 and toxic 1; of several labels any counts, and none means false.

    Columns of these names in ``docs`` are replaced.
    """
    flags = ("good", "toxic")
    known = labels.groupBy(labels[id_col].alias("labelled_id")).agg(F.max(labels["quality"] == 1).alias("good"), F.max(labels["toxic"] == 1).alias("toxic"))
    kept = [docs[c] for c in docs.columns if c not in flags]
    return docs.join(known, docs[id_col] == known["labelled_id"], "left").select(*kept, *(F.coalesce(known[c], F.lit(False)).alias(c) for c in flags))
