"""Plain-Python versions of the jobs' rules, used as test oracles on small inputs."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter

DECIMAL = re.compile(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")


def parse(token):
    if token is None or not DECIMAL.match(token):
        return 0.0
    try:
        v = float(token.strip())
    except ValueError:
        return 0.0
    return v if math.isfinite(v) else 0.0


def is_number(token):
    return bool(token) and bool(DECIMAL.match(token)) and math.isfinite(float(token))


def kmeans_1d(xs, rounds=10):
    """Round-by-round history of the song k-means rule; returns (assignments, centres per round)."""
    n = len(xs)
    s = sorted(xs)
    cent = {1: s[n // 4], 2: s[n // 2], 3: s[(3 * n) // 4]}
    trace = []
    assign = None
    for r in range(1, rounds + 1):
        order = sorted(cent.items(), key=lambda c: c[0]) if r == 1 else sorted(cent.items(), key=lambda c: (-c[1], c[0]))
        assign = []
        for x in xs:
            best = None
            for cid, c in order:
                d = abs(x - c)
                if best is None or d < best[0]:
                    best = (d, cid)
            assign.append(best[1])
        trace.append(dict(cent))
        if r < rounds:
            groups = {}
            for x, a in zip(xs, assign):
                groups.setdefault(a, []).append(x)
            cent = {cid: sum(v) / len(v) for cid, v in groups.items()}
    return assign, trace


def kmeans_2d(pts, seeds, rounds=10):
    cent = dict(seeds)
    assign = None
    for r in range(1, rounds + 1):
        assign = []
        for x, y in pts:
            best = None
            for cid in sorted(cent):
                cx, cy = cent[cid]
                d = (x - cx) ** 2 + (y - cy) ** 2
                if best is None or d < best[0]:
                    best = (d, cid)
            assign.append(best[1])
        if r < rounds:
            groups = {}
            for p, a in zip(pts, assign):
                groups.setdefault(a, []).append(p)
            cent = {cid: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for cid, v in groups.items()}
    return assign, cent


def gap_clusters(values, k=3):
    """Cluster index of each distinct value after cutting the k-1 widest gaps."""
    d = sorted(set(values))
    gaps = sorted(((d[i + 1] - d[i], d[i], d[i + 1]) for i in range(len(d) - 1)), key=lambda g: (-g[0], g[1]))
    cuts = sorted(g[2] for g in gaps[: k - 1])
    return {v: sum(1 for c in cuts if v >= c) for v in d}


def words(term):
    return [w for w in term.split(" ") if w != ""]


def overlap(a, b):
    ca, cb = Counter(a), Counter(b)
    return sum(min(ca[w], cb[w]) for w in ca)


def term_kmeans(terms, seeds, rounds=10):
    cent = {c: words(t) for c, t in seeds}
    assign = None
    for r in range(1, rounds + 1):
        assign = []
        for t in terms:
            w = words(t)
            best = None
            for cid in sorted(cent):
                o = overlap(w, cent[cid])
                if best is None or o > best[0]:
                    best = (o, cid)
            assign.append(best[1])
        if r < rounds:
            groups = {}
            for t, a in zip(terms, assign):
                groups.setdefault(a, []).append(words(t))
            new = {}
            for cid, bags in groups.items():
                common = Counter(bags[0])
                for b in bags[1:]:
                    common &= Counter(b)
                new[cid] = sorted(common.elements())
            cent = new
    return assign, cent


def spanning_edges(points):
    """Minimum spanning tree of distinct points (tuples of coordinates) as (length, point, point), longest first."""
    first, *rest = sorted(points)
    near, edges = {p: (math.dist(first, p), first) for p in rest}, []
    while near:
        p = min(near, key=near.get)
        edges.append((near[p][0], p, near.pop(p)[1]))
        for q in near:
            near[q] = min(near[q], (math.dist(p, q), p))
    return sorted(edges, reverse=True)


def linkage(ids, k=3):
    """Single linkage of ``{id: point}``: cluster name of each point, and (name, name, distance) of each pair."""
    edges = spanning_edges(set(ids.values()))
    members = {p: {p} for p in ids.values()}
    for _, a, b in edges[k - 1 :]:
        if members[a] is not members[b]:
            members[a] |= members[b]
            for p in members[b]:
                members[p] = members[a]
    least = {}
    for i, p in ids.items():
        least[p] = min(i, least.get(p, i))
    names = {p: min(least[q] for q in own) for p, own in members.items()}
    groups = {name: [p for p in names if names[p] == name] for name in names.values()}
    order = sorted(groups)
    pairs = [(a, b, min(math.dist(p, q) for p in groups[a] for q in groups[b])) for n, a in enumerate(order) for b in order[n + 1 :]]
    return names, pairs


def nearest_centres(graph, centres):
    """Dijkstra from several centres ``{label: node}`` over ``{node: {neighbour: length}}``: (distance, label) of each reached node."""
    queue, done = [(0, label, node) for label, node in centres.items()], {}
    heapq.heapify(queue)
    while queue:
        distance, label, node = heapq.heappop(queue)
        if node not in done:
            done[node] = distance, label
            for other, length in graph.get(node, {}).items():
                if other not in done:
                    heapq.heappush(queue, (distance + length, label, other))
    return done


def graph_kmeans(shared, centres, rounds=10):
    """Graph k-means over ``{node: {neighbour: shared terms}}``; centres and (distance, cluster) of each node per round."""
    lengths = {a: {b: 1_000_000 // (1 + n) for b, n in near.items()} for a, near in shared.items()}
    history = []
    for _ in range(rounds):
        assigned = nearest_centres(lengths, centres)
        history.append((centres, assigned))
        best = {}
        for node, (_, label) in assigned.items():
            total = sum(n for b, n in shared.get(node, {}).items() if assigned[b][1] == label)
            best[label] = min(best.get(label, (1,)), (-total, node != centres[label], node))
        centres = {label: b[2] for label, b in best.items()}
    return history
