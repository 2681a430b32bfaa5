"""Column expressions shared by the jobs; all are built-in Spark functions."""

from cadence.functions.parsing import (
    MEASURES,
    is_blank,
    is_valid_key,
    is_valid_measure,
    parse_key,
    parse_measure,
)
from cadence.functions.words import bag_intersection_size, term_words

__all__ = [
    "MEASURES",
    "bag_intersection_size",
    "is_blank",
    "is_valid_key",
    "is_valid_measure",
    "parse_key",
    "parse_measure",
    "term_words",
]
