"""The paths taken on large inputs, forced on small ones: bucketed gaps and distributed components."""

from __future__ import annotations

import random

from cadence.operators import components, linkage


def test_bucketed_neighbour_gaps_match_sorted_gaps(spark, monkeypatch):
    monkeypatch.setattr(linkage, "ROWS_PER_BUCKET", 40)
    rng = random.Random(9)
    vals = sorted({round(rng.uniform(-50, 50), 3) for _ in range(500)})
    dv = spark.createDataFrame([("t", v, 1, f"id{i}") for i, v in enumerate(vals)], "task string, x double, w long, min_id string")
    got = sorted((r["lo"], r["hi"]) for r in linkage.neighbour_gaps(dv).collect())
    want = sorted(zip(vals, vals[1:]))
    assert got == want


def test_distributed_components_match_union_find(spark):
    rng = random.Random(4)
    nodes = [f"n{i:03d}" for i in range(80)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(60)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    found = {r["node"]: r["comp"] for r in components.connected_components(ndf, edf).collect()}
    joined = {n: {n} for n in nodes}
    for a, b in edges:
        joined[a] |= joined[b]
        for n in joined[a]:
            joined[n] = joined[a]
    assert found == {n: min(own) for n, own in joined.items()}
