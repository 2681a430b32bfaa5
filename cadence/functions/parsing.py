"""Parsing of raw song tokens.

Song records arrive as text tokens. A measure is a decimal number with
optional sign and exponent, surrounded by optional white space; anything else
(null, blank, ``NA``, ``nan``, ``inf``, ``1e400``, ``12,5`` ...) becomes 0.0,
and so does a number too large for a double. A key is an optional sign and
digits with no blanks; anything else becomes -1. Defaulted values are kept and
clustered like real ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven numeric song measures, in record order.
MEASURES = (
    "duration",
    "loudness",
    "tempo",
    "key_confidence",
    "artist_familiarity",
    "artist_hotness",
    "song_hotness",
)

# A plain decimal number: sign, digits with an optional point, optional exponent.
DECIMAL_TOKEN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer key: optional sign and digits, no blanks.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
BLANK_TOKEN = r"^\s*$"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_or_null(token) -> Column:
    """The finite double a token spells, or null."""
    t = _col(token)
    v = F.when(t.rlike(DECIMAL_TOKEN), t.try_cast("double"))
    return F.when((v > -_INF) & (v < _INF), v)


def parse_measure(token) -> Column:
    """The token as a finite double, or 0.0 when it is not one."""
    return F.coalesce(parsed_or_null(token), F.lit(0.0))


def is_valid_measure(token) -> Column:
    """True when the token spells a finite double."""
    return parsed_or_null(token).isNotNull()


def parse_key(token) -> Column:
    """The token as an int when it is a sign and digits, else -1."""
    t = _col(token)
    return F.coalesce(F.when(t.rlike(INTEGER_TOKEN), t.try_cast("int")), F.lit(-1))


def is_valid_key(token) -> Column:
    t = _col(token)
    return F.when(t.rlike(INTEGER_TOKEN), t.try_cast("int")).isNotNull()


def is_blank(token) -> Column:
    """True for an empty token or one of white space only."""
    return _col(token).rlike(BLANK_TOKEN)
