"""Range bucketing by a sorted list of boundaries.

The bucket of a value is the number of boundaries below it. The expression
is a balanced tree of comparisons, so it costs log2(#boundaries) comparisons
per row and stays inside generated code. It is built as SQL text and parsed
once, which keeps large trees cheap to construct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(v: float) -> str:
    """A Spark SQL double literal for a finite float."""
    return f"CAST('{float(v)!r}' AS DOUBLE)"


def range_bucket_sql(column: str, boundaries: Sequence[float]) -> str:
    bounds = sorted(set(float(b) for b in boundaries))
    ref = f"`{column}`"

    def build(lo: int, hi: int) -> str:
        # buckets lo..hi remain; boundaries lo..hi-1 separate them
        if lo == hi:
            return str(lo)
        mid = (lo + hi) // 2
        return f"CASE WHEN {ref} <= {double_literal(bounds[mid])} THEN {build(lo, mid)} ELSE {build(mid + 1, hi)} END"

    return build(0, len(bounds))


def range_bucket(column: str, boundaries: Sequence[float]) -> Column:
    """Bucket index 0..len(boundaries) of a column: values <= b[0] fall in 0, > b[-1] in the last."""
    return F.expr(range_bucket_sql(column, boundaries))
