"""Column expressions and table helpers that the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import work_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = r"\x20\x09-\x0D"
WHITE_CHARS = " \t\n\x0b\x0c\r"
HAS_WORD = f"[^{WHITE}]"


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null counts as empty."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_CHARS))
    return F.length(F.regexp_replace(trimmed, f"[{WHITE}]*+[^{WHITE}]++", "x")).cast("long")


def words(text: Column) -> Column:
    """The white-space separated words in order; empty for null or blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITE}]+"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Writes a table into the shared work folder and reads it back.

    Later steps then start from files that every executor can reach, instead
    of repeating the work behind ``df`` or losing it with an executor.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/table"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
