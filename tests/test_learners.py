"""Boosted trees: the splits found against a search of each node; logistic models from a near start."""

from __future__ import annotations

import numpy as np
import pytest

from seriesforge.operators import learners


def best_split(bins, g, h, rows, params):
    """The best (gain, feature, last left bin) of one node, by trying every split."""
    best = (1e-12, None, None)
    score = lambda r: g[r].sum() ** 2 / (h[r].sum() + params.reg_lambda + 1e-12)
    for j in range(bins.shape[1]):
        for t in range(params.n_bins - 1):
            left, right = rows[bins[rows, j] <= t], rows[bins[rows, j] > t]
            if min(left.size, right.size) >= params.min_child_samples and min(h[left].sum(), h[right].sum()) >= params.min_child_weight:
                gain = score(left) + score(right) - score(rows)
                best = (gain, j, t) if gain > best[0] + 1e-9 else best
    return best


@pytest.mark.parametrize("params", [learners.GBT_BALANCED, learners.GBT_WEIGHTED])
def test_splits_of_a_level_equal_those_found_node_by_node(params):
    rng = np.random.default_rng(3)
    n, d, width = 200, 4, params.n_bins
    bins = rng.integers(0, width, (n, d))
    g, h = rng.normal(size=n), rng.uniform(0.1, 1.0, n)
    groups = [np.arange(0, n, 2), np.arange(1, 150, 2), np.array([151, 153])]  # rows of two nodes that can be split and one that can't
    cells = bins + np.arange(d) * width
    nodes = [(i, rows, learners._counts(cells[rows], width), g[rows].sum(), h[rows].sum()) for i, rows in enumerate(groups[: 3 if params.min_child_samples > 1 else 2])]
    room = np.empty_like(cells), np.empty((len(nodes) + 1) * d * width, dtype=complex)
    found = learners._best_splits(cells, room, width, np.repeat((g + 1j * h)[:, None], d, axis=1), nodes, params)
    for (_, rows, *_), got in zip(nodes, found):
        gain, j, t = best_split(bins, g, h, rows, params)
        assert got is None if j is None else got[1:] == (j, t) and np.isclose(got[0], gain)


def test_a_tree_sums_each_row_once_and_then_only_those_of_smaller_children(monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 40, (400, 3)) / 40.0
    x = np.hstack([x, x[:, :1]])  # the last feature splits as well as the first
    s = rng.uniform(0.5, 1.5, 400)
    y = (x[:, 0] + 0.3 * rng.normal(size=400) > 0.7).astype(float)
    params, summed, sums = learners.GBTParams(n_trees=1), [], learners._sums
    monkeypatch.setattr(learners, "_sums", lambda cells, *rest: summed.append(len(cells)) or sums(cells, *rest))
    model = learners.fit_gbt(x, y, s, params)
    assert summed[0] == 400 and sum(summed[1:]) <= 200 * (params.max_depth - 1)
    bins, p = model.bin(x), np.sum(s * y) / np.sum(s)
    feat, thr, left, right, _ = model.trees[0]
    nodes = [(0, np.arange(400))]
    for node, rows in nodes:
        if feat[node] >= 0:
            assert best_split(bins, s * (p - y), s * p * (1 - p), rows, params)[1:] == (feat[node] % 3, thr[node])
            low = bins[rows, feat[node]] <= thr[node]
            nodes += [(left[node], rows[low]), (right[node], rows[~low])]
    assert len(nodes) == len(feat) > 3


def test_a_near_start_saves_steps_and_gives_the_same_model():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(201, 6))
    y = (x[:, 0] + rng.normal(size=201) > 0).astype(float)
    bounds = [learners.minmax_fit(part) for part in (x[:-1], x[1:])]
    scaled = [learners.minmax_apply(part, *b) for part, b in zip((x[:-1], x[1:]), bounds)]
    before = learners.fit_logistic(scaled[0], y[:-1], 1.0)
    start = learners.rescaled(before, *bounds)
    assert np.allclose(scaled[1] @ start[:-1] + start[-1], learners.minmax_apply(x[1:], *bounds[0]) @ before.coef + before.intercept)
    near, far = learners.fit_logistic(scaled[1], y[1:], 1.0, max_iter=2, start=start), learners.fit_logistic(scaled[1], y[1:], 1.0)
    assert np.allclose(near.proba(scaled[1]), far.proba(scaled[1]), atol=1e-6)
    assert not np.allclose(learners.fit_logistic(scaled[1], y[1:], 1.0, max_iter=2).proba(scaled[1]), far.proba(scaled[1]), atol=1e-6)
