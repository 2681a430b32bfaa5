"""Corpus jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import (
    content_dedup, filter_audit, language_id, license_scan, line_filter, mixing, packing,
    pitman_yor, similarity_join, source_divergence, surrogates, token_counts,
)
from cadence.llm.text import read_documents, read_labels


def prefix_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, whether it is over 512 tokens, and how many characters fit 512."""
    counted = token_counts.count_prefixes(read_documents(spark, tables_dir), packing.tokenizer_file("byte_bpe_50k.json"), budget=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), F.col("chars_in_budget").alias("chars_in_limit"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept after boilerplate lines are removed."""
    return line_filter.quality_rules(read_documents(spark, tables_dir))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_documents(spark, tables_dir))


def content_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts; the row with the largest id stays."""
    return content_dedup.exact_copies(read_documents(spark, tables_dir), keep="max")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_sources(read_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4096 tokens."""
    return packing.pack(read_documents(spark, tables_dir), packing.tokenizer_file("word_bpe_49k.json"), end_id=2)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from six sevenths of them."""
    docs = read_documents(spark, tables_dir)
    return pitman_yor.score_texts(docs, F.crc32(docs["doc_id"].cast("string")) % 7 == 2)


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that are linked by similar five-word shingles."""
    return similarity_join.near_duplicates(read_documents(spark, tables_dir))


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in ``cadence.surrogates.key``."""
    key = spark.conf.get("cadence.surrogates.key", "change me").encode()
    return surrogates.replace_personal_data(read_documents(spark, tables_dir), key)


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language at every place of every order of them."""
    flags = filter_audit.labelled(filter_audit.filter_flags(read_documents(spark, tables_dir)), read_labels(spark, tables_dir))
    filters = {"short": "A", "repetitive": "B", "shouting": "C", "symbols": "D", "copy": "E"}
    steps = filter_audit.filter_interactions(flags.withColumnsRenamed(filters), list(filters.values()), ["good", "toxic"])
    order = F.array_join("filter_order", "").alias("filter_order")
    return steps.select("part", order, "step", "kept", "removed", "redundant", "unique_fails", F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with profiles learnt from three quarters of them."""
    docs = read_documents(spark, tables_dir)
    return language_id.identify_languages(docs, F.crc32(docs["doc_id"].cast("string")) % 4 == 2)


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return source_divergence.source_divergence(read_documents(spark, tables_dir))
