"""Word bags of artist terms.

A term's words are its pieces between spaces, with empty pieces dropped and
case kept. Two bags overlap by the size of their multiset intersection: each
distinct word counts the lesser of its two numbers of occurrences, so
``la la land`` and ``la la`` share two words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_words(term) -> Column:
    """The words of a term, in their order, empty pieces dropped."""
    t = F.col(term) if isinstance(term, str) else term
    return F.filter(F.split(t, " "), lambda w: w != F.lit(""))


def word_count(words: Column, word: str) -> Column:
    """How often ``word`` occurs in an array of words."""
    return F.size(F.filter(words, lambda w: w == F.lit(word)))


def bag_intersection_size(words: Column, bag: Iterable[str]) -> Column:
    """Multiset overlap of a word array with a fixed bag of words."""
    counts = Counter(bag)
    if not counts:
        return F.lit(0)
    parts = [F.least(word_count(words, w), F.lit(n)) for w, n in sorted(counts.items())]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def python_words(term: str | None) -> list[str]:
    """The same split, for small driver-side values such as seeds."""
    if term is None:
        return []
    return [w for w in term.split(" ") if w != ""]


def python_bag_intersection(a: Iterable[str], b: Iterable[str]) -> list[str]:
    """Multiset intersection of two bags, sorted."""
    ca, cb = Counter(a), Counter(b)
    out: list[str] = []
    for w in sorted(ca.keys() & cb.keys()):
        out.extend([w] * min(ca[w], cb[w]))
    return out
