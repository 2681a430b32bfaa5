"""Small document tables, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, size int, id string, words string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with repeats, copies, odd characters, nulls, blanks, one very long text and columns named like internal ones."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "and", "stone", "river", "Éclair", "don't", "we'll", "x_1", "42", "***", "naïve,", "end.", "THE"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice((3, 12, 40, 160)))) for _ in range(60)]
    texts += [t.replace(" ", "\n", 2) for t in texts[:10]] + texts[:15] + [texts[3]] * 12
    texts += [None, "", " ", "\n\n", "\t a  b  c \n", "one two three four five six " * 4, "long words " * 6000, "日本語 です 😀 é Å"]
    return [(k, t, f"host{k % 4}" if k % 11 else None, 1, "x", None) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
