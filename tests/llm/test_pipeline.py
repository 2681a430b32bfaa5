"""The whole pipeline over a small table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_clean_documents(spark, docs, corpus, no_docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    texts = dict(r[:2] for r in corpus)
    assert packed and all(len((texts[k] or "").split()) >= 10 for k in packed)
    assert len({texts[k] for k in packed}) == len(packed)
    empty = no_docs
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
    assert empty.collect() == []
