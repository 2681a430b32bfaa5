"""Two-dimensional single linkage on a quadtree of tight boxes.

Single linkage to k clusters cuts the k-1 longest edges of the Euclidean
minimum spanning tree. Those edges lie where points are sparse, so the dense
rest can stay summed up in boxes. Boxes, each with the exact bounds of its
points, bound every distance from both sides. A spanning tree over their
least distances shows which boxes still matter: those too wide to rule out a
cut inside, and those at the ends of an edge whose length is not yet exact.
Only these are split, each time by one pass over the points, until the cut
edges join single points. The result is exact, ties included.

The driver holds at most ``MOST_BOXES`` boxes. Where points are so evenly
spread that more are needed, ``cut_tree`` returns None, and the caller works
on the points with joins instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BOXES = 12_000
# Boxes with so few points are split into their points.
FEW_POINTS = 64
# Lengths this near are the same, whatever the order of additions that gave them.
SAME = 1e-9

BOX = [("side", "f8"), ("cx", "f8"), ("cy", "f8"), ("x0", "f8"), ("x1", "f8"), ("y0", "f8"), ("y1", "f8"), ("points", "i8"), ("rows", "i8"), ("name", "O")]


def cell(value: str, side: Column) -> Column:
    """Number of the cell that holds a value; exact, as sides are powers of two. Side 0 gives the value itself."""
    scaled = F.col(value) / side
    near = F.rint(scaled)
    return F.when(side == 0, F.col(value)).otherwise(near - F.when(near > scaled, 1.0).otherwise(0.0))


def _bounds(points: DataFrame) -> np.ndarray:
    """Boxes of points that carry ``side``, ``cx`` and ``cy``, one more than allowed at most."""
    sums = [F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1)), F.sum("w"), F.min("node")]
    found = points.groupBy("side", "cx", "cy").agg(*sums).limit(MOST_BOXES + 1).collect()
    return np.array(sorted(map(tuple, found)), BOX)


def _split(points: DataFrame, boxes: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The boxes inside ``boxes`` with the given new sides."""
    spark, parts = points.sparkSession, []
    for side in np.unique(boxes["side"]):
        own = boxes["side"] == side
        rows = [(float(b["cx"]), float(b["cy"]), float(s)) for b, s in zip(boxes[own], sides[own])]
        cells = spark.createDataFrame(rows, "px double, py double, side double")
        inside = points.withColumns({"px": cell("x", F.lit(float(side))), "py": cell("y", F.lit(float(side)))}).join(F.broadcast(cells), ["px", "py"])
        parts.append(inside.select("node", "x", "y", "w", "side", cell("x", F.col("side")).alias("cx"), cell("y", F.col("side")).alias("cy")))
    return _bounds(reduce(DataFrame.unionByName, parts))


def _gaps(boxes: np.ndarray | dict[str, np.ndarray], box: np.void) -> np.ndarray:
    """Squared least distances from one box to each."""
    dx = np.maximum(np.maximum(boxes["x0"] - box["x1"], box["x0"] - boxes["x1"]), 0)
    dy = np.maximum(np.maximum(boxes["y0"] - box["y1"], box["y0"] - boxes["y1"]), 0)
    return dx * dx + dy * dy


def _spans(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Greatest distances between points of paired boxes; for a box and itself, its diameter."""
    return np.hypot(np.maximum(a["x1"], b["x1"]) - np.minimum(a["x0"], b["x0"]), np.maximum(a["y1"], b["y1"]) - np.minimum(a["y0"], b["y0"]))


def _tree(boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree over the least distances: both ends and the squared length of each edge."""
    n, at = len(boxes), 0
    best, near, open_, ends = np.full(n, np.inf), np.zeros(n, int), np.ones(n, bool), []
    bounds = {c: np.ascontiguousarray(boxes[c]) for c in ("x0", "x1", "y0", "y1")}
    for _ in range(n - 1):
        open_[at], best[at] = False, np.inf
        gaps = _gaps(bounds, boxes[at])
        nearer = open_ & (gaps < best)
        best[nearer], near[nearer] = gaps[nearer], at
        at = int(best.argmin())
        ends.append((near[at], at, best[at]))
    a, b, d2 = np.array(ends, "f8").reshape(-1, 3).T
    return a.astype(int), b.astype(int), d2


@dataclass
class CutTree:
    """``clusters``: name (least node) and rows of each; ``pairs``: (name, name, distance) of every two clusters;
    ``edges``: cut edges first, then others of the same length, as (node, node, squared length)."""

    clusters: list[tuple[str, int]]
    pairs: list[tuple[str, str, float]]
    edges: list[tuple[str, str, float]]
    boxes: np.ndarray
    cluster_of_box: list[str]

    def members(self, points: DataFrame) -> DataFrame:
        """``points`` with the name of their ``cluster``; all but the largest cluster are found by their boxes."""
        spark, largest = points.sparkSession, max(self.clusters, key=lambda c: c[1], default=("", 0))[0]
        found, names = points, []
        minor = np.array([c != largest for c in self.cluster_of_box], bool)
        for k, side in enumerate(np.unique(self.boxes["side"][minor])):
            rows = [(float(b["cx"]), float(b["cy"]), c) for b, c, m in zip(self.boxes, self.cluster_of_box, minor) if m and b["side"] == side]
            px, py, name = f"__x{k}", f"__y{k}", f"__cluster{k}"
            cells = spark.createDataFrame(rows, f"{px} double, {py} double, {name} string")
            found = found.withColumns({px: cell("x", F.lit(float(side))), py: cell("y", F.lit(float(side)))}).join(F.broadcast(cells), [px, py], "left")
            names.append(F.col(name))
        return found.select(*[found[c] for c in points.columns], F.coalesce(*names, F.lit(largest)).alias("cluster"))


def _near_pairs(boxes: np.ndarray, group: np.ndarray) -> tuple[list[tuple[int, int, float]], set[int]]:
    """Least squared distance of every two groups with the groups' numbers, and boxes to split where it is not exact."""
    k, found, inexact = group.max() + 1, [], set()
    for g in range(k):
        for h in range(g + 1, k):
            small, large = sorted((np.flatnonzero(group == g), np.flatnonzero(group == h)), key=len)
            others = boxes[large]
            a = int(small[np.argmin([_gaps(others, boxes[i]).min() for i in small])])
            gaps = _gaps(others, boxes[a])
            b = int(large[gaps.argmin()])
            found.append((g, h, float(gaps.min())))
            inexact |= {c for c in (a, b) if boxes["points"][c] > 1}
    return found, inexact


def cut_tree(points: DataFrame, k: int) -> CutTree | None:
    """Single linkage of distinct points ``(node, x, y, w)`` into k clusters, fewer if there are fewer points.

    ``w`` is the number of rows at a point. Returns None if the points are
    spread so evenly that ``MOST_BOXES`` boxes do not tell the clusters apart.
    """
    boxes = _bounds(points.select("*", F.lit(math.inf).alias("side"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy")))
    if not len(boxes):
        return CutTree([], [], [], boxes, [])
    start = True
    while True:
        a, b, d2 = _tree(boxes)
        order = np.lexsort((b, a, -d2))
        cut = order[: k - 1]
        # No cut is shorter than this.
        least = math.inf if k == 1 else math.sqrt(d2[cut[-1]]) if len(cut) == k - 1 else 0.0
        short = least * (1 - SAME) if k > 1 else least
        single, width = boxes["points"] == 1, _spans(boxes, boxes)
        exact = single[a] & single[b]
        open_edges = ~exact & (_spans(boxes[a], boxes[b]) >= short)
        long = open_edges & (np.sqrt(d2) >= short)
        wide = ~single & (width >= short)
        # The wider end of an edge that may be short; both ends of one that may be cut.
        ends = np.where(width[a] >= width[b], a, b)[open_edges & ~long]
        close = set(a[long]) | set(b[long])
        pairs = []
        if not (wide.any() or open_edges.any()):
            group = _groups(len(boxes), np.delete(a, cut), np.delete(b, cut))
            pairs, close = _near_pairs(boxes, group)
            if not close:
                break
        chosen = np.flatnonzero((wide | np.isin(np.arange(len(boxes)), [*ends, *close])) & ~single)
        # Powers of two below the width: an eighth near a cut, elsewhere what a short edge needs.
        parts = np.where(np.isin(chosen, [*close]) | start, 8.0, np.clip(width[chosen] / (least or 1) * 2, 2, 8))
        sides = 2.0 ** np.floor(np.log2(width[chosen] / parts))
        sides[np.isin(chosen, [*close]) & (boxes["points"][chosen] <= FEW_POINTS)] = 0.0
        boxes = np.concatenate((np.delete(boxes, chosen), _split(points, boxes[chosen], sides)))
        boxes = boxes[np.lexsort((boxes["y0"], boxes["x0"]))]
        start = False
        if len(boxes) > MOST_BOXES:
            return None

    names = [min(boxes["name"][group == g]) for g in range(group.max() + 1)]
    edges = [e for e in order if d2[e] > 0 and (e in cut or np.sqrt(d2[e]) >= short)]
    return CutTree(
        [(names[g], int(boxes["rows"][group == g].sum())) for g in range(len(names))],
        [(*sorted((names[g], names[h])), math.sqrt(gap)) for g, h, gap in pairs],
        [(*sorted((boxes["name"][a[e]], boxes["name"][b[e]])), float(d2[e])) for e in edges],
        boxes, [names[g] for g in group],
    )


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the parts into which the edges join n boxes."""
    joined = list(range(n))

    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = i = joined[joined[i]]
        return i

    for i, j in zip(a.tolist(), b.tolist()):
        joined[root(i)] = root(j)
    return np.unique([root(i) for i in range(n)], return_inverse=True)[1]
