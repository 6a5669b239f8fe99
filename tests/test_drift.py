"""Drift of model inputs against shares counted value by value."""

from __future__ import annotations

import datetime as dt
import random

from seriesforge.plans.forecasting import drift


def test_drift_equals_counted_shares(spark):
    rng, start = random.Random(9), dt.datetime(2026, 6, 1, 22)
    rows = [(b, start + dt.timedelta(minutes=30 * r), r, float(rng.randrange(5)), float(r)) for b, n in ((1, 120), (2, 40)) for r in range(n)]
    df = spark.createDataFrame(rows, "boat_id long, minute timestamp_ntz, r long, x double, later double").repartition(5)
    got = {(r["boat_id"], r["day"], r["feature"]): (r["n"], r["drift"]) for r in drift(df, ["x", "later"], 40).collect()}
    old = [r for r in rows if r[0] == 1 and r[2] < 40]
    expected = {}
    for day in {r[1].date() for r in rows if r[0] == 1 and r[2] >= 40}:
        new = [r for r in rows if r[0] == 1 and r[2] >= 40 and r[1].date() == day]
        for i, c in ((3, "x"), (4, "later")):
            share = lambda some, v: sum(r[i] <= v for r in some) / len(some)
            expected[1, day, c] = (len(new), max(abs(share(old, r[i]) - share(new, r[i])) for r in old + new))
    assert got == expected and all(d == 1 for (_, _, c), (_, d) in got.items() if c == "later")
