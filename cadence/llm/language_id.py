"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three
letters. A text's own most frequent n-grams are compared with each profile:
the out-of-place distance sums how far every n-gram's rank is from its rank
there, and n-grams that the profile lacks count as the length of a profile.
The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 1000
BLANK = 32
# Characters counted at once, which bounds the memory for long texts.
STEP = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters as code points, with one blank around and between words; only a blank if there are none."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "uint32")
    codes = np.concatenate(([BLANK], np.where(_letters()[codes], codes, BLANK), [BLANK])).astype("int64")
    return codes[np.concatenate(([True], (codes[1:] != BLANK) | (codes[:-1] != BLANK)))]


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text in ascending order, packed into 21 bits a character, and their counts."""
    codes, found = letters_of(text), []
    for at in range(0, len(codes), STEP):
        a = codes[at : at + STEP]
        b, c = codes[at + 1 : at + 1 + len(a)], codes[at + 2 : at + 2 + len(a)]
        pairs, triples = a[: len(b)] << 21 | b, a[: len(c)] << 42 | b[: len(c)] << 21 | c
        # An n-gram lies in one word and its two borders.
        found.append(np.unique(np.concatenate((a[a != BLANK], pairs, triples[b[: len(c)] != BLANK])), return_counts=True))
    if len(found) == 1:
        return found[0]
    ngrams, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return ngrams, np.bincount(place, np.concatenate([f[1] for f in found]), len(ngrams)).astype("int64")


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> DataFrame:
    """``lang``, ``ngram`` and ``place`` (from 0) of the ``size`` most frequent n-grams of each language.

    Ties go to the smaller n-gram. Rows without text or language are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["body"]:
                ngrams, n = count_ngrams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "ngram": ngrams, "n": n})

    rows = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("body")).dropna()
    sums = rows.mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    return sums.withColumn("place", place).where(F.col("place") <= size).select("lang", "ngram", (F.col("place") - 1).alias("place"))


class Profiles:
    """Ranks of all profile n-grams by language, for comparison with texts."""

    def __init__(self, profiles: pd.DataFrame, size: int):
        self.size, self.langs = size, sorted(profiles["lang"].unique())
        self.ngrams, at = np.unique(profiles["ngram"].to_numpy("int64"), return_inverse=True)
        # The last row is for n-grams that no profile has.
        self.places = np.full((len(self.ngrams) + 1, len(self.langs)), -1, "int32")
        self.places[at, np.searchsorted(self.langs, profiles["lang"])] = profiles["place"]

    def distances(self, text: str) -> np.ndarray | None:
        """Out-of-place distance to each language as a share of the largest possible; None for a text without letters."""
        ngrams, n = count_ngrams(text)
        if not len(n) or not self.langs:
            return None
        top = ngrams[np.lexsort((ngrams, -n))[: self.size]]
        at = np.searchsorted(self.ngrams, top)
        at[self.ngrams[np.minimum(at, len(self.ngrams) - 1)] != top] = len(self.ngrams)
        places = self.places[at]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))[:, None]))
        return apart.sum(axis=0) / (self.size * len(top))


def identify_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", size: int = PROFILE) -> DataFrame:
    """``id_col``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Profiles are learnt from the documents that are not ``held_out`` and have
    a language; the prediction itself sees the text only. ``lang_pred`` is
    ``und``, with score 0, where a text is null or has no letter, or nothing was learnt.
    The driver holds ``size`` n-grams per language.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model = Profiles(learn_profiles(docs.where(~held_out), text_col, lang_col, size).toPandas(), size)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(None if text is None else model.distances(text)) for text in batch["body"]]
            best = [None if d is None else int(d.argmin()) for d in found]
            batch["lang_pred"] = ["und" if b is None else model.langs[b] for b in best]
            batch["score"] = [0.0 if b is None else float(1 - d[b]) for d, b in zip(found, best)]
            yield batch.drop(columns="body")

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), held_out.alias("held_out"), docs[text_col].alias("body"))
    return rows.mapInPandas(predict, f"id {id_type}, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col)
