"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed hash. A source's budget becomes a threshold on
that hash: documents below it are taken. The threshold is found from sums
of words per source and hash bucket; only the bucket that the budget ends
in is summed again in finer buckets. Nothing is sorted, and thresholds for
growing budgets are nested, so a larger mix contains the smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import stored, word_count

# A hash has LEVELS * BITS bits; each level splits the boundary bucket into 2**BITS buckets.
BITS = 12
LEVELS = 5
WEIGHTS = (5, 2, 1)


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` of all words; none gets over ``most`` times its size, and
    what that leaves over is shared again by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = stored(totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")), "source-weights")
    size = F.col("source_size")
    level, above = None, F.lit(False)
    budget = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        # Sources known to be capped stay capped, as the level only rises.
        capped = above if level is None else above | (level * F.col("weight") >= most * size)
        fixed, free = weighed.agg(F.sum(F.when(capped, most * size)), F.sum(F.when(~capped, F.col("weight")))).first()
        new = (budget - (fixed or 0)) / free if free else None
        if new is None or (level is not None and new <= level):
            break
        level = new
    target = most * size if new is None else F.least(most * size, F.lit(level or 0.0) * F.col("weight"))
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def _bucket(h: Column, level: int) -> Column:
    return F.shiftright(h, BITS * (LEVELS - level)).cast("long")


def _thresholds(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source, the hash below which the documents hold ``rest`` words as nearly as documents allow."""
    open_, done = wanted.select("source", "rest", F.lit(0).cast("long").alias("prefix")), None
    for level in range(1, LEVELS + 1):
        in_prefix = F.lit(True) if level == 1 else _bucket(F.col("h"), level - 1) == F.col("prefix")
        s, o = sizes.alias("s"), open_.alias("o")
        sums = (
            s.join(o, F.col("s.source").eqNullSafe(F.col("o.source")) & in_prefix)
            .groupBy(F.col("s.source").alias("source"), _bucket(F.col("h"), level).alias("bucket"), "rest")
            .agg(F.sum("size").alias("words"), F.count_distinct("h").alias("hashes") if level > 1 else F.lit(2).alias("hashes"))
        )
        order = Window.partitionBy("source").orderBy("bucket")
        so_far = sums.withColumn("upto", F.sum("words").over(order))
        # The first bucket at which the sum passes the budget; a source whose budget takes all has none.
        first = F.row_number().over(order) == 1
        edge = stored(so_far.where("upto > rest").withColumn("first", first).where("first").select("source", "bucket", "words", "hashes", (F.col("rest") - F.col("upto") + F.col("words")).alias("rest")), "mix-edge")
        last = F.lit(level == LEVELS) | (F.col("hashes") == 1)
        # A single hash left: it goes in if that comes nearer to the budget than leaving it out.
        end = F.shiftleft(F.col("bucket") + F.when(F.col("rest") * 2 > F.col("words"), 1).otherwise(0), BITS * (LEVELS - level))
        ended = edge.where(last).select("source", end.alias("threshold"))
        done = ended if done is None else done.unionByName(ended)
        open_ = edge.where(~last).select("source", "rest", F.col("bucket").alias("prefix"))
        if not open_.take(1):
            break
    return done


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: ``id_col``, source, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    A source whose target is at least its size is taken whole ``copies``
    times; the rest of the target is taken by hash. ``taken`` is copies times
    size. Rows with the same id share one decision. A null or blank text has
    size 0; a null source is a source of its own.
    """
    h = F.shiftrightunsigned(F.xxhash64(docs[id_col], F.lit("mix")), 64 - BITS * LEVELS)
    sizes = stored(docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"), h.alias("h")), "mix-sizes")
    targets = stored(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    ends = _thresholds(sizes, budgets)
    t = budgets.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left").select("b.*", "threshold")
    copies = (F.col("whole") + F.when(F.col("h") < F.col("threshold"), 1).otherwise(0)).cast("int")
    return (
        sizes.alias("s")
        .join(t.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select(F.col("id").alias(id_col), F.col("s.source").alias(source_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged."""
    copies = mix_sources(docs, id_col, text_col, source_col, weights, share, most).where("copies > 0").select(F.col(id_col).alias("__id"), F.col("copies").alias("__copies")).distinct()
    return docs.join(copies, docs[id_col] == F.col("__id")).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[docs[c] for c in docs.columns])
