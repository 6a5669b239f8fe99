"""The random order of training rows: complete, reproducible, and without trace of the old one."""

from __future__ import annotations

import numpy as np

from seriesforge.plans.forecasting import shuffled


def test_order_is_random_and_depends_on_the_seed_only(spark):
    rows = spark.range(4000).selectExpr("id % 4 AS boat_id", "id AS minute")
    places = lambda df, seed: [r["shuffled_pos"] for r in shuffled(df, ["boat_id", "minute"], seed).orderBy("boat_id", "minute").collect()]
    first = places(rows, 0)
    assert sorted(first) == list(range(4000))
    assert places(rows.repartition(7, "minute").sortWithinPartitions("minute"), 0) == first
    assert places(rows, 1) != first
    assert abs(np.corrcoef(first, range(4000))[0, 1]) < 0.1 and abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.1
    assert shuffled(rows.limit(0), ["boat_id", "minute"]).count() == 0
