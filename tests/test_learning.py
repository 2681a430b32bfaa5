"""Held-out models against their baselines."""

from __future__ import annotations

from cadence.plans import learning


def test_no_tree_is_worse_than_the_majority_class(spark, sf001):
    rows = {r["feature_set"]: r for r in learning.combined_hotness_classifier(spark, sf001, seed=5).collect()}
    assert set(rows) == set(learning.CLASSIFIER_SETS)
    assert all(r["accuracy"] >= r["baseline_accuracy"] - 0.005 for r in rows.values())
    assert rows["song_hotness"]["accuracy"] > rows["song_hotness"]["baseline_accuracy"] + 0.1
