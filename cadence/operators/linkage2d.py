"""Exact two-dimensional single linkage.

Mostly few boxes of points tell the clusters apart (``box_tree``). The rest of
this module is for points spread so evenly that they do not; it works on grids
of occupied cells by joins alone, so that nothing has to fit on one machine.

Single linkage to k clusters is the Euclidean minimum spanning tree of the
distinct points less its k-1 longest edges, so short edges never matter.
Points are put in square cells, and cells that touch are joined. With the
widest cells that still leave k groups, every cut edge is at least a side
long; cells of a quarter of that side therefore join only points that no cut
separates. This looks at occupied cells alone, however many points they hold.

Few groups are left. Borůvka rounds find the tree edges between them: each
group, except the largest, finds its shortest edge to another one. Pairs of
cells bound the distance of their points from both sides; pairs that cannot
hold the shortest edge are dropped and the others split into smaller cells,
until few points are left to compare. Edges are ordered by (squared length,
lower node, higher node), which makes the tree unique and every tie exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.operators.box_tree import SAME, cut_tree
from cadence.operators.components import connected_components, flatten
from cadence.session import stored

# Cells per search radius.
FINE = 8
# Comparisons for each point that are cheaper than splitting cells again.
COMPARISONS = 100
# Keeps pairs of cells whose bounds differ by rounding only.
SLACK = 1 + 1e-9


def _cell(value, side: float) -> Column:
    """Cell number as a double, which holds any number of cells; exact, as sides are powers of two."""
    scaled = F.col(value) / F.lit(side)
    near = F.rint(scaled)
    return near - F.when(near > scaled, 1.0).otherwise(0.0)


def _cells(df: DataFrame, side: float) -> DataFrame:
    return df.withColumns({"cx": _cell("x", side), "cy": _cell("y", side)})


def _shifted(offsets: list[tuple[int, int]]) -> Column:
    return F.inline(F.array(*[F.struct((F.col("cx") + dx).alias("tx"), (F.col("cy") + dy).alias("ty")) for dx, dy in offsets]))


AROUND = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def touching_cells(points: DataFrame, side: float) -> DataFrame:
    """``(cx, cy, comp)``: occupied cells, with one ``comp`` for those linked by touching cells."""
    cells = stored(_cells(points, side).select("cx", "cy").distinct(), "cells")
    ahead = cells.select("cx", "cy", _shifted([o for o in AROUND if o > (0, 0)]))
    links = ahead.join(cells.select(F.col("cx").alias("tx"), F.col("cy").alias("ty")), ["tx", "ty"], "left_semi")
    links = links.select(F.struct("cx", "cy").alias("a"), F.struct(F.col("tx").alias("cx"), F.col("ty").alias("cy")).alias("b"))
    groups = connected_components(cells.select(F.struct("cx", "cy").alias("node")), links)
    return groups.select("node.cx", "node.cy", F.col("comp").cast("string").alias("comp"))


def _bounded(pairs: DataFrame, side: float, radius: float) -> DataFrame:
    """Pairs of cells that can hold the shortest edge of their searching component."""
    dx, dy = F.abs(F.col("ax") - F.col("bx")), F.abs(F.col("ay") - F.col("by"))
    none = F.lit(0.0)
    pairs = pairs.withColumns({"least": F.hypot(F.greatest(dx - 1, none), F.greatest(dy - 1, none)) * side, "most": F.hypot(dx + 1, dy + 1) * side})
    reach = pairs.groupBy("comp").agg(F.least(F.min("most"), F.lit(radius)).alias("reach"))
    return stored(pairs.join(reach, "comp").filter(F.col("least") <= F.col("reach") * SLACK).select("comp", "other", "ax", "ay", "an", "bx", "by", "bn"), "cell-pairs")


def _ends(df: DataFrame, side: float, end: str, comp: str, *columns: Column) -> DataFrame:
    """Points or cells keyed as one end of a pair of cells of this side."""
    return df.select(F.col("comp").alias(comp), _cell("x", side).alias(f"{end}x"), _cell("y", side).alias(f"{end}y"), *columns)


def nearest_foreign(labels: DataFrame, searching: DataFrame, radius: float, targets: DataFrame | None = None) -> DataFrame:
    """Shortest edge of length <= radius from each searching component to another component.

    ``labels``: ``(node, x, y, comp)``; ``searching``: ``(comp)``; ``targets``
    optionally limits the far end to some components; ``radius`` is a power of
    two. Returns ``(comp, other, d2, a, b)`` for the components that found
    one, ``a < b`` being the nodes.
    """
    # Only neighbourhoods of several components matter.
    wide = _cells(labels, radius).groupBy("cx", "cy").agg(F.min("comp").alias("low"), F.max("comp").alias("high"))
    mixed = wide.select("low", "high", _shifted(AROUND)).groupBy("tx", "ty").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low != high")
    side = radius / FINE
    fine = labels.groupBy("comp", _cell("x", side).alias("x"), _cell("y", side).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    fine = stored(_cells(fine, FINE).join(mixed.select(F.col("tx").alias("cx"), F.col("ty").alias("cy")), ["cx", "cy"], "left_semi"), "cells")
    left = fine.join(searching, "comp", "left_semi").select("comp", F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("n").alias("an"), _shifted(AROUND))
    right = fine if targets is None else fine.join(targets, "comp", "left_semi")
    right = right.select(F.col("comp").alias("other"), F.col("x").alias("bx"), F.col("y").alias("by"), F.col("n").alias("bn"), F.col("cx").alias("tx"), F.col("cy").alias("ty"))
    pairs = _bounded(left.join(right, ["tx", "ty"]).filter("comp != other"), side, radius)

    # Smaller cells, as long as they save comparisons and each point has many left.
    enough, before = COMPARISONS * labels.count(), math.inf
    while enough < (work := pairs.agg(F.sum(F.col("an") * F.col("bn"))).first()[0] or 0) < before:
        before, half = work, side / 2
        cells = labels.groupBy("comp", _cell("x", half).alias("x"), _cell("y", half).alias("y")).agg(F.count(F.lit(1)).alias("n"))
        for end, comp in (("a", "comp"), ("b", "other")):
            smaller = _ends(cells, 2.0, end, comp, F.col("x").alias(f"{end}x2"), F.col("y").alias(f"{end}y2"), F.col("n").alias(f"{end}n"))
            pairs = pairs.drop(f"{end}n").join(smaller, [comp, f"{end}x", f"{end}y"])
        pairs = _bounded(pairs.select("comp", "other", "an", "bn", *[F.col(f"{c}2").alias(c) for c in ("ax", "ay", "bx", "by")]), half, radius)
        side = half

    for end, comp in (("a", "comp"), ("b", "other")):
        points = _ends(labels, side, end, comp, *[F.col(c).alias(f"{end}_{c}") for c in ("node", "x", "y")])
        pairs = pairs.join(points, [comp, f"{end}x", f"{end}y"])
    dx, dy = F.col("a_x") - F.col("b_x"), F.col("a_y") - F.col("b_y")
    edges = pairs.select("comp", "other", (dx * dx + dy * dy).alias("d2"), F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))
    best = edges.filter(F.col("d2") <= radius**2).groupBy("comp").agg(F.min(F.struct("d2", "a", "b", "other")).alias("m"))
    return best.select("comp", "m.other", "m.d2", "m.a", "m.b")


def power_of_two(length: float) -> float:
    """The least power of two that is no shorter than ``length``."""
    return 2.0 ** math.ceil(math.log2(length))


def shortest_edges(labels: DataFrame, searching: DataFrame, radius: float, targets: DataFrame | None = None) -> DataFrame:
    """Shortest foreign edge of every searching component, with a wider radius for those still missing."""
    found, radius = None, power_of_two(radius)
    while True:
        got = stored(nearest_foreign(labels, searching, radius, targets), "edges")
        found = got if found is None else found.unionByName(got)
        searching = stored(searching.join(got.select("comp"), "comp", "left_anti"), "searching")
        if searching.isEmpty():
            return found
        radius *= 8.0


def distinct_points(points: DataFrame) -> DataFrame:
    """``(node, x, y, w)``: each distinct point once, named by its least id, with its row count."""
    return points.groupBy("x", "y").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("w"))


def spanning_tree(dp: DataFrame, k: int = 1):
    """Longest edges of the Euclidean minimum spanning tree of ``(node, x, y)``.

    Returns ``(labels, edges)``: ``labels`` ``(node, x, y, comp)`` puts points
    that none of the ``k - 1`` longest tree edges separates into groups, and
    ``edges`` ``(a, b, d2)`` are the tree edges between those groups, the
    ``k - 1`` longest among them.
    """
    spark = dp.sparkSession
    dp = dp.select("node", "x", "y")
    n, left, right, low, high = dp.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    empty = spark.createDataFrame([], "a string, b string, d2 double")
    if n <= 1:
        return dp.withColumn("comp", F.col("node")), empty
    side = power_of_two(max(right - left, high - low))
    if n <= k:
        labels = stored(dp.withColumn("comp", F.col("node")), "groups")
    else:
        while True:
            side /= 4.0
            if _cells(dp, side).select("cx", "cy").distinct().limit(k).count() == k and touching_cells(dp, side).select("comp").distinct().limit(k).count() == k:
                break
        # Points of touching cells are at most 2 * sqrt(2) sides apart, less than the side found.
        labels = stored(_cells(dp, side / 4).join(touching_cells(dp, side / 4), ["cx", "cy"]).select("node", "x", "y", "comp"), "groups")
    initial, rounds = labels, []
    while True:
        sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
        top = sizes.orderBy(F.desc("size"), F.asc("comp")).limit(2).collect()
        if len(top) < 2:
            break
        searching = sizes.filter(F.col("comp") != F.lit(top[0]["comp"])).select("comp")
        chosen = shortest_edges(labels, searching, 4 * side)
        rounds.append(chosen.select("a", "b", "d2"))
        # Each searching component points to its nearest one. Only two that share their edge point to each other; the lesser is the root.
        nearest = chosen.select(F.col("comp").alias("c"), F.col("other").alias("p"))
        mutual = nearest.select(F.col("p").alias("c"), F.col("c").alias("p")).filter("c < p")
        merged = flatten(stored(nearest.join(mutual, ["c", "p"], "left_anti"), "pointers"))
        labels = stored(labels.join(merged.withColumnRenamed("c", "comp"), "comp", "left").select("node", "x", "y", F.coalesce("p", "comp").alias("comp")), "groups")
    edges = empty
    for e in rounds:
        edges = edges.unionByName(e)
    return initial, edges.distinct()


def cut_edges(points: DataFrame, k: int) -> list[tuple[str, str, float, int]]:
    """The ``k - 1`` longest spanning-tree edges of ``points`` ``(id, x, y)``: both ends, length, and tree edges of that length."""
    dp = stored(distinct_points(points), "points")
    if found := cut_tree(dp, k):
        edges = [(a, b, math.sqrt(d2)) for a, b, d2 in found.edges]
        return [(*e, sum(abs(length - e[2]) <= SAME * e[2] for *_, length in edges)) for e in edges[: k - 1]]
    tree = stored(spanning_tree(dp, k)[1].select("a", "b", F.sqrt("d2").alias("distance")), "tree")
    longest = tree.orderBy(F.desc("distance"), "a", "b").limit(k - 1).collect()
    return [(*r, tree.filter(F.abs(F.col("distance") - r["distance"]) <= SAME * r["distance"]).count()) for r in longest]


def single_linkage_2d(points: DataFrame, k: int = 3):
    """Clusters of ``points`` ``(id, x, y)`` by single linkage.

    Returns ``(membership, pairs)``: ``points + cluster`` (named by least
    member id) and rows ``(cluster_a, cluster_b, size_a, size_b, distance)``.
    """
    spark = points.sparkSession
    dp = stored(distinct_points(points), "points")
    if found := cut_tree(dp, k):
        size = dict(found.clusters)
        return found.members(points), [(a, b, size[a], size[b], distance) for a, b, distance in found.pairs]
    initial, tree = spanning_tree(dp.select("node", "x", "y"), k)
    cut = tree.orderBy(F.desc("d2"), F.desc("a"), F.desc("b")).limit(max(k - 1, 0)).collect() if k > 1 else []
    cut_keys = spark.createDataFrame([(r["a"], r["b"]) for r in cut], "a string, b string")
    kept = tree.join(cut_keys, ["a", "b"], "left_anti")
    # tree edges join components of the threshold graph; lift them to component pairs
    comp_a = initial.select(F.col("node").alias("a"), F.col("comp").alias("ca"))
    comp_b = initial.select(F.col("node").alias("b"), F.col("comp").alias("cb"))
    lifted = kept.join(comp_a, "a").join(comp_b, "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
    groups = connected_components(initial.select(F.col("comp").alias("node")).distinct(), lifted)
    labelled = (
        dp.join(initial.select("node", F.col("comp").alias("c0")), "node")
        .join(groups.select(F.col("node").alias("c0"), "comp"), "c0")
        .select("node", "x", "y", "w", "comp")
    )
    summary = labelled.groupBy("comp").agg(F.sum("w").alias("size"), F.min("node").alias("name")).collect()
    size = {r["comp"]: int(r["size"]) for r in summary}
    name_of = {r["comp"]: r["name"] for r in summary}
    ends = sorted({nd for r in cut for nd in (r["a"], r["b"])})
    comp_of_node = {r["node"]: r["comp"] for r in labelled.filter(F.col("node").isin(ends)).select("node", "comp").collect()} if ends else {}
    adjacent = {}
    for r in cut:
        key = tuple(sorted((comp_of_node[r["a"]], comp_of_node[r["b"]])))
        adjacent[key] = math.sqrt(r["d2"])
    comps = sorted(size, key=lambda c: name_of[c])
    pairs = []
    for i in range(len(comps)):
        for j in range(i + 1, len(comps)):
            a, b = comps[i], comps[j]
            key = tuple(sorted((a, b)))
            dist = adjacent[key] if key in adjacent else _cluster_distance(labelled, a, b, size, math.sqrt(cut[0]["d2"]))
            pairs.append((name_of[a], name_of[b], size[a], size[b], dist))
    names = spark.createDataFrame(list(name_of.items()), "comp string, cluster string")
    mapping = labelled.select("x", "y", "comp").join(F.broadcast(names), "comp").select("x", "y", "cluster")
    membership = points.join(mapping, ["x", "y"])
    return membership, pairs


def _cluster_distance(labelled: DataFrame, a: str, b: str, size: dict, longest_cut: float) -> float:
    """Least distance between members of two clusters, searched from the smaller one.

    Clusters that no cut edge joins are mostly further apart than the longest cut edge.
    """
    spark = labelled.sparkSession
    small, big = (a, b) if size[a] <= size[b] else (b, a)
    two = stored(labelled.filter(F.col("comp").isin([a, b])).select("node", "x", "y", "comp"), "two-clusters")
    found = shortest_edges(two, spark.createDataFrame([(small,)], "comp string"), longest_cut, spark.createDataFrame([(big,)], "comp string"))
    return math.sqrt(found.first()["d2"])
