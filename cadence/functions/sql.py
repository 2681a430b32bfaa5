"""SQL text of the token rules, for reference queries run by DuckDB."""


def measure_sql(col: str) -> str:
    """DuckDB expression: the token as a finite double, else 0.0 (same rule as ``parse_measure``)."""
    stripped = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    parsed = (
        f"CASE WHEN regexp_full_match({col}, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        f"THEN TRY_CAST({stripped} AS DOUBLE) END"
    )
    return f"coalesce(CASE WHEN isfinite({parsed}) THEN {parsed} END, 0.0)"


def key_sql(col: str) -> str:
    """DuckDB expression: the token as an int when it is a sign and digits, else -1."""
    return f"coalesce(CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS INTEGER) END, -1)"


def trimmed_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
