"""Forecasts at a horizon, and forecasts carried on, against full runs on made-up minutes."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np

from seriesforge.operators import learners
from seriesforge.operators.backtest import RunConfig, run_backtests

RUN = RunConfig(0, "logreg", ("a", "b"), 24, 6, reg_c=1.0)
SCHEMA = "boat_id long, minute timestamp_ntz, pos long, r long, n long, tacking double, a double, b double"


def series(boats: dict[int, int], drop: set[int] = frozenset(), change: dict[int, float] | None = None) -> list[tuple]:
    """Random minutes of each boat; `drop` leaves minutes out, `change` gives some another value of a."""
    out = []
    for boat, size in boats.items():
        rng = random.Random(boat)
        drawn = [(i, float(rng.random() < 0.4), rng.random(), rng.random()) for i in range(size)]
        left = [row for row in drawn if row[0] not in drop]
        out += [(boat, datetime(2026, 6, 1) + timedelta(minutes=i), r, r, len(left), y, (change or {}).get(i, a), b) for r, (i, y, a, b) in enumerate(left)]
    return out


def test_no_fold_learns_from_labels_of_its_future(spark):
    rows = series({1: 60})
    run = replace(RUN, horizon=5)
    found = {(r["fold_id"], r["pos"]): r["prediction"] for r in run_backtests([(run, spark.createDataFrame(rows, SCHEMA))]).collect()}
    x, y = np.array([row[6:8] for row in rows]), np.array([row[5] for row in rows])
    for i in range(6):
        train, valid = slice(6 * i, 6 * i + 20), slice(6 * i + 24, 6 * i + 30)  # 5 ahead of row 19 is the first to forecast
        lo, hi = learners.minmax_fit(x[train])
        model = learners.fit_logistic(learners.minmax_apply(x[train], lo, hi), y[train], 1.0, learners.balanced_weights(y[train]))
        wanted = (model.proba(learners.minmax_apply(x[valid], lo, hi)) >= 0.5).astype(float)
        assert [found[i, p] for p in range(valid.start, valid.stop)] == list(wanted)
