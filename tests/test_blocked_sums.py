"""Contexts, lagged sums and moving windows that span several blocks, against direct counts."""

from __future__ import annotations

import numpy as np
import pytest

from seriesforge.operators import learners, tsa
from seriesforge.operators.episodes import context_rows
from seriesforge.plans.forecasting import window_weights


def test_contexts_of_short_and_long_episodes(spark):
    minutes = spark.range(60_000).selectExpr("1L AS boat_id", "id AS pos", "id % 7 AS x").repartition(6)
    spans = [(1, 0, 3), (2, 70, 71), (3, 100, 140), (4, 5_000, 17_000), (5, 59_990, 60_000)]
    episodes = spark.createDataFrame([(1, i, a, b, b - a) for i, a, b in spans], "boat_id long, episode_id long, start_pos long, end_pos long, duration long")
    got = {r["episode_id"]: r for r in context_rows(minutes, episodes).selectExpr("*", "pos - start_pos = rel_pos AND x = pos % 7 AS ok").groupBy("episode_id").agg(
        {"pos": "min", "rel_pos": "max", "ok": "min", "*": "count"}).collect()}
    for i, a, b in spans:
        low, high = max(0, a - 2 * (b - a)), min(60_000, b + 2 * (b - a))
        assert (got[i]["min(pos)"], got[i]["max(rel_pos)"], got[i]["count(1)"], got[i]["min(ok)"]) == (low, high - 1 - a, high - low, True)


def test_lagged_sums_over_blocks(spark):
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(2, 500))
    rows = [(1, i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [(2, i, 0.1, float(i)) for i in range(4)]
    minutes = spark.createDataFrame(rows, "boat_id long, pos long, x double, y double")
    got = {(r["boat_id"], r["lag"]): r["ccf"] for r in tsa.ccf(minutes, "x", "y", 20, block_size=64).collect()}
    dx, dy = x - x.mean(), y - y.mean()
    assert [got[1, k] for k in range(21)] == pytest.approx([dx[k:] @ dy[: 500 - k] / 500 / x.std() / y.std() for k in range(21)])
    assert [got[2, k] for k in range(4)] == [None] * 4 and len(got) == 25  # boat 2 has four rows, and x never changes
    acf = {r["lag"]: r["acf"] for r in tsa.acf(minutes.where("boat_id = 1"), "x", 20, block_size=64).collect()}
    assert [acf[k] for k in range(21)] == pytest.approx([dx[k:] @ dx[: 500 - k] / (dx @ dx) for k in range(21)])


@pytest.mark.parametrize("w,v", [(50, 7), (20, 30)])
def test_class_weights_of_every_window(spark, w, v):
    label = {1: [float(i % 11 == 0 or 100 < i < 170) for i in range(260)], 2: [0.0] * 70, 3: [1.0] * w}
    rows = [(b, r, len(y), c) for b, y in label.items() for r, c in enumerate(y)]
    got = {tuple(r) for r in window_weights(spark.createDataFrame(rows, "boat_id long, r long, n long, tacking double"), w, v).collect()}
    expected = set()
    for b, y in label.items():
        for i in range(max(0, -(-(len(y) - w) // v))):
            window = y[i * v : i * v + w]
            expected |= {(b, i, c, window.count(c), w / 2 / window.count(c)) for c in set(window)}
    assert got == expected


def test_axes_of_a_moving_window_equal_a_direct_fit():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 12)) * np.linspace(1, 9, 12) + 1000 + np.arange(400)[:, None] / 50
    window = learners.MovingWindow(x)
    for first in range(0, 300, 13):
        window.move(first, first + 100)
        mean, axes = window.principal_axes(5)
        rows = x[first : first + 100]
        direct = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[2][:5].T
        assert mean == pytest.approx(rows.mean(axis=0))
        assert np.abs(np.sum(axes * direct, axis=0)) == pytest.approx(np.ones(5))  # the same up to the sign
