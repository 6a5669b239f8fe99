"""Small per-fold model fits that run inside Spark tasks.

A rolling backtest fits one model per fold on a bounded training window
(1080 rows by default); Spark partitions and shuffles the folds, and each task
fits its folds with numpy.  Three learners are provided:

* L2 logistic regression with an unpenalised intercept and per-row weights,
  minimising 0.5*|w|^2 + C * sum(s_i * logloss_i), solved by Newton steps;
* gradient-boosted decision trees on quantile-binned features (binary log
  loss, depth-wise trees, per-row weights, optional early stopping on
  1 - F-beta of rounded training scores), with split-gain importances;
* principal components of the training window, for a projected backtest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


def balanced_weights(y: np.ndarray) -> np.ndarray:
    """n / (2 * n_class) for each row's class."""
    n = y.size
    out = np.ones(n)
    for c in (0.0, 1.0):
        m = y == c
        if m.any():
            out[m] = n / (2.0 * m.sum())
    return out


def minmax_fit(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x.min(axis=0), x.max(axis=0)


def minmax_apply(x: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """(x - lo) / (hi - lo), 0 where hi == lo; not clipped."""
    span = hi - lo
    safe = np.where(span == 0, 1.0, span)
    out = (x - lo) / safe
    out[:, span == 0] = 0.0
    return out


def sliding_minmax(x: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
    """Column-wise min and max over every window x[i:i+w] (van Herk / Gil-Werman, O(n))."""
    n, d = x.shape
    m = n - w + 1
    if m <= 0:
        return np.zeros((0, d)), np.zeros((0, d))
    pad = (-n) % w
    out = []
    for fn, fill in ((np.minimum, np.inf), (np.maximum, -np.inf)):
        xp = np.vstack([x, np.full((pad, d), fill)]) if pad else x
        blocks = xp.reshape(-1, w, d)
        pre = fn.accumulate(blocks, axis=1).reshape(-1, d)
        suf = fn.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1, d)
        out.append(fn(suf[:m], pre[w - 1:w - 1 + m]))
    return out[0], out[1]


# ---------------------------------------------------------------- logistic regression


@dataclass
class LogisticModel:
    coef: np.ndarray
    intercept: float
    constant: float | None = None  # set when the training window holds one class

    def proba(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(x.shape[0], self.constant)
        z = x @ self.coef + self.intercept
        return 1.0 / (1.0 + np.exp(-z))


def fit_logistic(x: np.ndarray, y: np.ndarray, c: float, s: np.ndarray | None = None,
                 tol: float = 1e-10, max_iter: int = 100, start: np.ndarray | None = None) -> LogisticModel:
    """argmin 0.5*|w|^2 + c * sum s_i * (log(1 + e^z_i) - y_i z_i), z = x w + b, by damped Newton.

    The minimum is the same from wherever the search starts; from near it (`start`: w, then b) it takes fewer steps.
    """
    n, d = x.shape
    if s is None:
        s = np.ones(n)
    classes = np.unique(y)
    if classes.size < 2:
        return LogisticModel(np.zeros(d), 0.0, constant=float(classes[0]) if classes.size else 0.0)
    xa = np.hstack([x, np.ones((n, 1))])
    reg = np.ones(d + 1)
    reg[-1] = 0.0
    beta = np.zeros(d + 1)

    def objective(b):
        z = xa @ b
        return 0.5 * np.dot(reg * b, b) + c * np.sum(s * (np.logaddexp(0.0, z) - y * z))

    f = objective(beta)
    if start is not None and (near := objective(start)) < f:
        beta, f = start, near
    for _ in range(max_iter):
        z = xa @ beta
        p = 1.0 / (1.0 + np.exp(-z))
        g = reg * beta + c * (xa.T @ (s * (p - y)))
        if np.max(np.abs(g)) < tol * max(1.0, c * n):
            break
        half = xa * np.sqrt(c * s * p * (1 - p))[:, None]
        h = half.T @ half
        h[np.diag_indices_from(h)] += reg + 1e-12
        step = np.linalg.solve(h, g)
        t = 1.0
        while t > 1e-10:
            nb = beta - t * step
            nf = objective(nb)
            if nf <= f - 1e-4 * t * np.dot(g, step):
                break
            t *= 0.5
        if t <= 1e-10:
            break
        beta, f = nb, nf
    return LogisticModel(beta[:-1], float(beta[-1]))


def rescaled(model: LogisticModel, old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Coefficients and intercept that give the model's forecasts for features scaled by other bounds (lo, hi)."""
    span = old[1] - old[0]
    raw = model.coef / np.where(span == 0, 1.0, span)
    return np.append(raw * (new[1] - new[0]), model.intercept + raw @ (new[0] - old[0]))


# ---------------------------------------------------------------- boosted trees


@dataclass
class GBTParams:
    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    reg_lambda: float = 0.0
    min_child_weight: float = 1e-3
    min_child_samples: int = 20
    n_bins: int = 32
    early_stop: int = 0
    stop_beta: float = 2.0


# Defaults of the two boosted-tree set-ups: leaf-limited trees with a small
# learning rate for the balanced model, deeper trees with a larger rate and
# early stopping for the positive-weighted model.
GBT_BALANCED = GBTParams()
GBT_WEIGHTED = GBTParams(max_depth=6, learning_rate=0.3, reg_lambda=1.0, min_child_weight=1.0,
                         min_child_samples=1, early_stop=30)


@dataclass
class GBTModel:
    base: float
    trees: list = field(default_factory=list)  # each: (feature, threshold_bin, left, right, value) arrays
    edges: list = field(default_factory=list)
    importance: np.ndarray | None = None
    constant: float | None = None

    def margin(self, x: np.ndarray) -> np.ndarray:
        b = self.bin(x)
        out = np.full(x.shape[0], self.base)
        for feat, thr, left, right, value in self.trees:
            node = np.zeros(x.shape[0], dtype=np.int64)
            while True:
                inner = feat[node] >= 0
                if not inner.any():
                    break
                idx = np.nonzero(inner)[0]
                nd = node[idx]
                go_left = b[idx, feat[nd]] <= thr[nd]
                node[idx] = np.where(go_left, left[nd], right[nd])
            out += value[node]
        return out

    def proba(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(x.shape[0], self.constant)
        return 1.0 / (1.0 + np.exp(-self.margin(x)))

    def bin(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)])


def _fbeta_error(y: np.ndarray, pred: np.ndarray, beta: float) -> float:
    tp = float(np.sum((y == 1) & (pred == 1)))
    fp = float(np.sum((y == 0) & (pred == 1)))
    fn = float(np.sum((y == 1) & (pred == 0)))
    b2 = beta * beta
    den = (1 + b2) * tp + b2 * fn + fp
    return 1.0 - ((1 + b2) * tp / den if den else 0.0)


def _counts(cells: np.ndarray, width: int) -> np.ndarray:
    """Number of rows up to each bin of each feature."""
    d = cells.shape[1]
    return np.cumsum(np.bincount(cells.ravel(), minlength=d * width).reshape(d, width), axis=1, dtype=np.int32)


def _best_splits(cells: np.ndarray, room: tuple, width: int, gh: np.ndarray, nodes: list, params: GBTParams) -> list:
    """For each node (number, rows, counts, sum of g, sum of h): gain, feature and last left bin of its best split, or None.

    gh holds g + ih of each row, once for each feature, so that both are summed in one pass over all nodes;
    room has the arrays to do so in, as new ones for each level would take longer to get than to fill.
    """
    n, d = cells.shape
    lam, least, size = params.reg_lambda, params.min_child_samples, d * width
    first = np.full((n, 1), len(nodes) * size)  # rows of no node are summed behind all others
    for i, node in enumerate(nodes):
        first[node[1]] = i * size
    places, sums = room[0], room[1][: (len(nodes) + 1) * size]
    sums.fill(0)
    np.add.at(sums, np.add(cells, first, out=places).ravel(), gh.ravel())
    by_feature = sums.reshape(-1, width)
    np.cumsum(by_feature, axis=1, out=by_feature)
    # Few splits of a small node leave enough rows on both sides; of splits with the same rows, only the first is weighed.
    able = []
    for _, rows, count, _, _ in nodes:
        ok = (count >= least) & (count <= rows.size - least)
        ok[:, 1:] &= count[:, 1:] != count[:, :-1]
        able.append(np.flatnonzero(ok))
    ends = np.cumsum([0, *map(len, able)])
    G, H = (np.repeat([node[i] for node in nodes], np.diff(ends)) for i in (3, 4))
    left = sums[np.concatenate([a + i * size for i, a in enumerate(able)])]
    gl, hl = left.real, left.imag
    gr, hr = G - gl, H - hl
    gain = gl ** 2 / (hl + lam + 1e-12) + gr ** 2 / (hr + lam + 1e-12) - G ** 2 / (H + lam + 1e-12)
    gain[(hl < params.min_child_weight) | (hr < params.min_child_weight)] = -np.inf
    out = []
    for a, lo, hi in zip(able, ends[:-1], ends[1:]):
        best = int(np.argmax(gain[lo:hi])) if hi > lo else -1
        out.append((gain[lo + best], *map(int, divmod(a[best], width))) if best >= 0 and gain[lo + best] > 1e-12 else None)
    return out


def _candidates(count: np.ndarray, n: int, least: int) -> np.ndarray:
    """Cells of a node of n rows after which a split leaves enough rows on both sides; of splits with the same rows, only the first."""
    ok = (count >= least) & (count <= n - least)
    ok[:, 1:] &= count[:, 1:] != count[:, :-1]
    return ok.ravel().nonzero()[0]


def _sums(cells: np.ndarray, gh: np.ndarray, room: np.ndarray, width: int) -> np.ndarray:
    """Sum of gh over the rows up to each bin of each feature."""
    n, d = cells.shape
    room[:n] = gh[:, None]
    sums = np.zeros(d * width, dtype=complex)
    np.add.at(sums, cells.ravel(), room[:n].ravel())
    return np.cumsum(sums.reshape(d, width), axis=1)


#: Scores of splits that differ by less than this part may be equal: sums that were taken from others are rounded otherwise.
CLOSE = 1e-9


def _best_split(cells: np.ndarray, width: int, gh: np.ndarray, node: tuple, sums: np.ndarray, able: np.ndarray, params: GBTParams) -> tuple | None:
    """What _best_splits finds for one node, given the sums of gh up to each cell and the cells after which it can be split.

    Only features with a split that may be the best have their rows summed.
    """
    if not able.size:
        return None
    nd, rows, count, G, H = node
    lam = params.reg_lambda + 1e-12
    left = sums.ravel()[able]
    gl, hl = left.real.copy(), left.imag.copy()
    gr, hr = G - gl, H - hl
    light = np.minimum(hl, hr) < params.min_child_weight
    for sum_g, sum_h in ((gl, hl), (gr, hr)):  # in place: g ** 2 / (h + lam)
        sum_g *= sum_g
        sum_h += lam
        sum_g /= sum_h
    score = gl
    score += gr
    score[light] = -np.inf
    best = int(score.argmax())
    if score[best] == -np.inf:
        return None
    gain, margin = score[best] - G ** 2 / (H + lam), CLOSE * score[best]
    close = able[(score >= score[best] - margin).nonzero()[0]]
    if close.size == 1 and gain > margin:
        return gain, *divmod(int(close[0]), width)
    features = np.unique(close // width)
    own = cells.take(rows, axis=0).take(features, axis=1) + (np.arange(features.size) - features) * width
    room = np.empty_like(own), np.empty(2 * features.size * width, dtype=complex)
    found = _best_splits(own, room, width, np.repeat(gh[rows, None], features.size, axis=1), [(nd, np.arange(rows.size), count[features], G, H)], params)[0]
    return found and (found[0], int(features[found[1]]), found[2])


def fit_gbt(x: np.ndarray, y: np.ndarray, s: np.ndarray, params: GBTParams = GBT_BALANCED) -> GBTModel:
    """Weighted binary-logloss boosting with depth-wise trees on quantile bins."""
    n, d = x.shape
    classes = np.unique(y)
    if classes.size < 2:
        return GBTModel(0.0, constant=float(classes[0]) if classes.size else 0.0, importance=np.zeros(d))
    qs = np.linspace(0, 1, params.n_bins + 1)[1:-1]
    edges = [np.unique(np.quantile(x[:, j], qs)) for j in range(d)]
    model = GBTModel(0.0, edges=edges, importance=np.zeros(d))
    # Each value's cell in a histogram of all features.
    width, least = params.n_bins, params.min_child_samples
    cells = model.bin(x) + np.arange(d) * width
    by_feature = np.ascontiguousarray(cells.T)
    all_rows, all_counts = np.arange(n), _counts(cells, width)
    all_able = _candidates(all_counts, n, least)
    room = np.empty((n, d), dtype=complex)  # new arrays for each node would take longer to get than to fill
    p0 = np.clip(np.sum(s * y) / np.sum(s), 1e-6, 1 - 1e-6)
    model.base = float(np.log(p0 / (1 - p0)))
    f = np.full(n, model.base)
    best_err, best_n, since = np.inf, 0, 0
    lam = params.reg_lambda
    for _ in range(params.n_trees):
        p = 1.0 / (1.0 + np.exp(-f))
        g = s * (p - y)
        h = s * p * (1 - p)
        gh = g + 1j * h
        feat, thr, left, right, value = [], [], [], [], []
        node_of = np.zeros(n, dtype=np.int64)

        def add_node(rows: np.ndarray) -> tuple:
            G, H = g[rows].sum(), h[rows].sum()
            for column, start in ((feat, -1), (thr, 0), (left, -1), (right, -1), (value, -params.learning_rate * G / (H + lam) if H + lam > 0 else 0.0)):
                column.append(start)
            return len(feat) - 1, rows, G, H

        frontier = [(add_node(all_rows), all_counts, _sums(cells, gh, room, width), all_able)] if params.max_depth and n >= 2 * least else []
        for depth in range(1, params.max_depth + 1):
            deeper = []
            for (nd, rows, G, H), count, sums, able in frontier:
                best = _best_split(cells, width, gh, (nd, rows, count, G, H), sums, able, params)
                if best is None:
                    continue
                gain, j, t = best
                model.importance[j] += gain
                go_left = by_feature[j][rows] <= t + j * width
                feat[nd], thr[nd], left[nd], right[nd] = j, t, len(feat), len(feat) + 1
                children = add_node(rows[go_left]), add_node(rows[~go_left])
                for child in children:
                    node_of[child[1]] = child[0]
                few, many = sorted(children, key=lambda c: c[1].size)
                if depth == params.max_depth or many[1].size < 2 * least:
                    continue
                # Only the smaller child's rows are summed; what is left of the sums is the other's.
                own = cells[few[1]]
                few_counts, few_sums = _counts(own, width), _sums(own, gh[few[1]], room, width)
                for child, counted, summed in ((few, few_counts, few_sums), (many, count - few_counts, sums - few_sums)):
                    if child[1].size >= 2 * least:
                        deeper.append((child, counted, summed, _candidates(counted, child[1].size, least)))
            frontier = deeper
        if not feat:
            add_node(all_rows)
        tree = (np.array(feat), np.array(thr), np.array(left), np.array(right), np.array(value))
        # Leaves hold their value; inner nodes route rows onward.
        f = f + tree[4][node_of]
        model.trees.append(tree)
        if params.early_stop:
            err = _fbeta_error(y, np.rint(1.0 / (1.0 + np.exp(-f))), params.stop_beta)
            if err < best_err - 1e-15:
                best_err, best_n, since = err, len(model.trees), 0
            else:
                since += 1
                if since >= params.early_stop:
                    break
    if params.early_stop and best_n:
        model.trees = model.trees[:best_n]
    return model


# ---------------------------------------------------------------- principal components


class MovingWindow:
    """Principal axes of a window that moves along the rows of x.

    Sums over the window are kept: rows are added as it reaches them and
    dropped as it leaves them, never summed anew.
    """

    def __init__(self, x: np.ndarray) -> None:
        self.centre = x.mean(axis=0)  # keeps the sums small, and so exact
        self.x = x - self.centre
        self.first = self.last = 0
        self.sums = np.zeros(x.shape[1])
        self.products = np.zeros((x.shape[1], x.shape[1]))

    def move(self, first: int, last: int) -> None:
        """Cover rows [first, last); neither bound may go back."""
        for rows, sign in ((self.x[self.last : last], 1), (self.x[self.first : first], -1)):
            self.sums += sign * rows.sum(axis=0)
            self.products += sign * (rows.T @ rows)
        self.first, self.last = first, last

    def principal_axes(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Mean and the k leading principal axes (columns) of the rows in the window."""
        n = self.last - self.first
        mean = self.sums / n
        _, axes = np.linalg.eigh(self.products - n * np.outer(mean, mean))
        return mean + self.centre, axes[:, ::-1][:, : min(k, n)]
