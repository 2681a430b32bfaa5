"""Connected components.

Every component with an edge to a component of smaller id hooks onto the
smallest such neighbour (hooks only go downwards, so they form a forest),
and pointer jumping flattens every tree onto its root. Each step is written
to a table, which keeps the plans flat (a self-join otherwise doubles the
plan every step) and lets a lost executor cost one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import stored


def flatten(parents: DataFrame) -> DataFrame:
    """Pointers ``(c, p)`` of all but the roots to ``(c, p)`` with p the root."""
    while True:
        # Three steps up before each write: a table costs more than a join.
        up, nxt = parents.select(F.col("c").alias("from"), F.col("p").alias("to")), parents
        for _ in range(3):
            nxt = nxt.join(up, F.col("p") == F.col("from"), "left").select("c", F.coalesce("to", "p").alias("p"), F.col("to").isNotNull().alias("moved"))
        nxt = stored(nxt, "pointers")
        parents = nxt.select("c", "p")
        if nxt.filter("moved").isEmpty():
            return parents


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, comp)`` with comp the least node id of the node's component.

    ``nodes``: column ``node``, with every node of an edge. ``edges``: columns ``a`` and ``b`` (node ids).
    """
    labels = nodes.select("node", F.col("node").alias("comp")).distinct()
    # Edges between components; those within one are dropped as components merge.
    a, b = F.col("a"), F.col("b")
    cross = stored(edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while not cross.isEmpty():
        roots = flatten(stored(cross.groupBy(a.alias("c")).agg(F.min("b").alias("p")), "pointers"))
        for end in ("a", "b"):
            cross = cross.join(roots.withColumnRenamed("c", end), end, "left").withColumn(end, F.coalesce("p", end)).drop("p")
        cross = stored(cross.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
        labels = stored(labels.join(roots.withColumnRenamed("c", "comp"), "comp", "left").select("node", F.coalesce("p", "comp").alias("comp")), "labels")
    return labels
