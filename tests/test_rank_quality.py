"""Ranking quality of scores against a count over all pairs."""

from __future__ import annotations

import itertools
import random

from seriesforge.plans.alerts import rank_quality


def test_equals_a_count_over_all_pairs(spark):
    rng = random.Random(5)
    rows = [(k, rng.randrange(12) / 11, float(rng.random() < 0.3)) for k in ("a", None) for _ in range(200)] + [("one class", 0.5, 1.0)]
    got = {r["k"]: r for r in rank_quality(spark.createDataFrame(rows, "k string, score double, tacking double").repartition(5), ["k"]).collect()}
    for k in ("a", None):
        ones, others = ([s for g, s, y in rows if g == k and y == label] for label in (1.0, 0.0))
        won = sum((a > b) + (a == b) / 2 for a, b in itertools.product(ones, others))
        assert (got[k]["n_tacking"], got[k]["n_other"]) == (len(ones), len(others))
        assert abs(got[k]["auc"] - won / len(ones) / len(others)) < 1e-12
    assert got["one class"]["auc"] is None
