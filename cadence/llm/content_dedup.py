"""Exact deduplication by sorting the texts themselves.

Texts are range-partitioned with sampled splitters and sorted inside each
partition, which places equal texts next to each other; runs of equal
neighbours, compared in full, form the groups. A text that holds more than
a thousandth of all rows is dealt over several runs, which are joined
again by the text's SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import stored

# A text with more than 1 / HOT_SHARE of all rows is split over RUNS runs; so at most HOT_SHARE texts are.
HOT_SHARE = 1000
RUNS = 64


# What rows are range-partitioned by. The splitters are sampled from the start of the texts, so that the sample stays small;
# the hash parts texts that start alike, and the run parts the copies of a hot text.
PLACE = ("start", "hash", "run")


def _dealt(rows: DataFrame) -> DataFrame:
    """Adds the columns of PLACE; ``run`` is -1, or for a row of a hot text one of RUNS numbers drawn from its id."""
    rows = rows.withColumns({"start": F.substring("body", 1, 32), "hash": F.xxhash64("body")})
    counts = rows.groupBy(F.col("hash").alias("hot_hash")).count()
    total = rows.agg(F.count("*").alias("total"))
    hot = counts.join(F.broadcast(total), F.col("count") * HOT_SHARE > F.col("total")).select("hot_hash")
    run = F.when(F.col("hot_hash").isNull(), F.lit(-1)).otherwise(F.pmod(F.xxhash64("id"), F.lit(RUNS))).cast("int")
    return rows.join(F.broadcast(hot), F.col("hash") == F.col("hot_hash"), "left").withColumn("run", run).drop("hot_hash")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min", normalise=None) -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    ``keep`` says whether the smallest or the largest id of each group stays;
    ``normalise`` maps the text column before comparison (default: unchanged).
    A null text is an empty text. Of rows that repeat the kept id with the
    same text, all carry ``kept``. Other columns are ignored; an empty table
    gives an empty result.
    """
    if keep not in ("min", "max"):
        raise ValueError("keep is 'min' or 'max'")
    best = F.min if keep == "min" else F.max
    body: Column = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), (normalise(body) if normalise else body).alias("body"))
    # The range partitioning already holds each run together, so the window adds a sort but no shuffle.
    run = Window.partitionBy(*PLACE, "body")
    runs = _dealt(rows).repartitionByRange(*PLACE).select(
        "id", (F.col("run") >= 0).alias("split"), F.sha2("body", 256).alias("sha"), best("id").over(run).alias("run_keep"), F.count("*").over(run).alias("run_size")
    )
    runs = stored(runs, "content-runs")
    joined = runs.where("split").groupBy("sha").agg(best("run_keep").alias("all_keep"), F.count("*").alias("all_size"))
    out = runs.join(F.broadcast(joined), "sha", "left")
    keep_id = F.coalesce("all_keep", "run_keep")
    return out.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("all_size", "run_size").alias("group_size"), F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("sha").alias("text_sha256")
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """One whole row of ``docs`` for each different text, columns unchanged; null counts as an empty text.

    The row with the smallest (or largest) id stays, one of them if that id is repeated.
    """
    rows = _dealt(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("body")))
    order = F.col("id").asc_nulls_last() if keep == "min" else F.col("id").desc_nulls_last()

    def first(df: DataFrame, *by: str) -> DataFrame:
        return df.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy(order))).where("place = 1").drop("place")

    plain = first(rows.where("run < 0").repartitionByRange(*PLACE), *PLACE, "body")
    split = first(first(rows.where("run >= 0").repartitionByRange(*PLACE), *PLACE, "body"), "body")
    return plain.unionByName(split).select("row.*")
