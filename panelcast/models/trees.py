"""Gradient-boosted regression trees for squared error (Friedman 2001).

Second-order boosting with an L2 penalty on leaf weights (Chen and Guestrin
2016). Split search uses histograms between all distinct values of a feature,
and each tree level is one pass over the filled bins of all its nodes, for many
models at once. Trees are stored as flat arrays, which makes them cheap to
serialise into the registry.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    n_trees: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42
    base: float = 0.0
    # one row per node over all trees: feature (-1 for a leaf), threshold, left, right, value
    nodes: np.ndarray = field(default_factory=lambda: np.zeros((0, 5)))
    roots: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        return fit_together([self], [(x, y)])[0]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One value per row of ``x``."""
        x = np.atleast_2d(np.asarray(x, dtype=float))
        return self.base + _leaf_values(self.nodes, np.broadcast_to(self.roots, (len(x), len(self.roots))), x).sum(axis=1)

    def params(self) -> dict[str, list[float]]:
        return {"base": [self.base], "roots": self.roots.astype(float).tolist(),
                "nodes": self.nodes.ravel().tolist()}

    @classmethod
    def from_params(cls, p: dict) -> "BoostedTrees":
        m = cls()
        m.base = float(p["base"][0])
        m.roots = np.asarray(p["roots"], dtype=np.int64)
        m.nodes = np.asarray(p["nodes"], dtype=float).reshape(-1, 5)
        return m


def _thresholds(column: np.ndarray) -> np.ndarray:
    """Candidate split points of one feature: the midpoints between its distinct values.

    A value falls in bin ``b`` when exactly ``b`` thresholds lie below it, so
    "bin <= b" is the same test as "value <= threshold[b]".
    """
    distinct = np.unique(column)
    return (distinct[:-1] + distinct[1:]) / 2.0


def _group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each group of neighbours. The zero before each makes it the same to the last bit as its ``sum()``."""
    spaced = np.zeros(len(values) + len(sizes))
    spaced[np.arange(len(values)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = values
    return np.add.reduceat(spaced, np.cumsum(sizes + 1) - sizes - 1)


class _Cells:
    """The cells (one feature of one row) of many models' rows; cell ``feature * rows + row``."""

    def __init__(self, samples: list[tuple[np.ndarray, np.ndarray]]):
        self.sizes = np.array([len(y) for _, y in samples])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.n, self.d = int(self.sizes.sum()), samples[0][0].shape[1]
        self.row = np.tile(np.arange(self.n), self.d)
        bins, above = np.zeros((self.d, self.n), np.int64), np.zeros((self.d, self.n))
        in_order = []
        for first, (x, _) in zip(self.first, samples):
            here = slice(first, first + len(x))
            for j in range(self.d):
                cuts = _thresholds(x[:, j])
                bins[j, here] = np.searchsorted(cuts, x[:, j], side="left")
                above[j, here] = np.append(cuts, np.inf)[bins[j, here]]
            by_bin = np.argsort(bins[:, here], axis=1, kind="stable")
            in_order.append((by_bin + first + np.arange(self.d)[:, None] * self.n).ravel())
        self.bin, self.threshold = bins.ravel(), above.ravel()  # a cell's bin and the threshold that ends it
        self.in_order = np.concatenate(in_order)  # by model, feature, bin and row


def _best_splits(cells: _Cells, live: np.ndarray, sizes: np.ndarray, n_cols: int, grad: np.ndarray, g_sum: np.ndarray,
                 settings: BoostedTrees) -> tuple[np.ndarray, np.ndarray]:
    """The gain of each node's best split and the last cell left of it.

    ``live`` are the nodes' cells by node, feature and bin; a node has ``sizes`` rows. Only bins with rows are looked at.
    """
    lam, least = settings.reg_lambda, max(settings.min_child_weight, 1.0)
    bins = cells.bin[live]
    opens = np.empty(len(live), bool)
    np.not_equal(bins[1:], bins[:-1], out=opens[1:])
    columns = np.repeat(sizes, n_cols)
    column_first = np.cumsum(columns) - columns
    opens[column_first] = True
    place = np.cumsum(opens) - 1
    g_bin = np.bincount(place, weights=grad[cells.row[live]])
    last = np.append(np.flatnonzero(opens)[1:], len(live)) - 1
    starts = place[column_first]
    per_column = np.diff(starts, append=len(last))
    nodes = [*starts[::n_cols].tolist(), len(last)]
    g_cum = np.empty(len(last))
    for a, b in zip(nodes, nodes[1:]):
        np.add.accumulate(g_bin[a:b], out=g_cum[a:b])
    before = g_cum[starts - 1]
    before[::n_cols] = 0.0
    per_node = np.diff(nodes)
    g_left = g_cum - np.repeat(before, per_column)
    h_left = (last + 1 - np.repeat(column_first, per_column)).astype(float)
    g_right = np.repeat(g_sum, per_node) - g_left
    h_right = np.repeat(sizes.astype(float), per_node) - h_left
    gain = g_left ** 2 / (h_left + lam) + g_right ** 2 / (h_right + lam) - np.repeat(g_sum ** 2 / (sizes + lam), per_node)
    gain[(h_left < least) | (h_right < least)] = -np.inf
    best = np.array([a + int(gain[a:b].argmax()) for a, b in zip(nodes, nodes[1:])])
    return gain[best], live[last[best]]


def fit_together(models: list[BoostedTrees], samples: list[tuple[np.ndarray, np.ndarray]]) -> list[BoostedTrees]:
    """Fit models of the same settings, each to its own rows and targets.

    Their trees grow side by side, level by level, so each step is one operation
    for all of them. No number of one model enters another's: a model gets the
    same trees in any company.
    """
    samples = [(np.asarray(x, dtype=float), np.asarray(y, dtype=float)) for x, y in samples]
    settings, cells = models[0], _Cells(samples)
    n, d, n_models = cells.n, cells.d, len(models)
    owner = np.repeat(np.arange(n_models), cells.sizes)
    y = np.concatenate([y for _, y in samples])
    base = np.array([y.mean() for _, y in samples])
    pred = base[owner]
    rngs = [np.random.default_rng(m.seed) for m in models]
    n_rows = [max(1, int(round(settings.subsample * size))) for size in cells.sizes]
    n_cols = max(1, int(round(settings.colsample * d))) if settings.colsample < 1 else d
    ordered_rows = cells.row[cells.in_order]
    ordered_columns = owner[ordered_rows] * d + cells.in_order // n
    capacity = n_models * (2 ** (settings.max_depth + 1) - 1)
    tables, owners, offset = [], [], 0
    for _ in range(settings.n_trees):
        in_rows, in_columns = np.ones(n, bool), np.ones((n_models, d), bool)
        for k, rng in enumerate(rngs):
            if settings.subsample < 1:
                in_rows[cells.first[k]:cells.first[k] + cells.sizes[k]] = False
                in_rows[cells.first[k] + rng.choice(cells.sizes[k], n_rows[k], replace=False)] = True
            if settings.colsample < 1:
                in_columns[k] = False
                in_columns[k, rng.choice(d, n_cols, replace=False)] = True
        grad = pred - y
        live = cells.in_order[in_rows[ordered_rows] & in_columns.ravel()[ordered_columns]]
        rows = np.flatnonzero(in_rows)
        sizes = np.bincount(owner[rows], minlength=n_models)
        feature, split_bin, left = (np.full(capacity, -1) for _ in range(3))
        threshold, value, tree = np.zeros(capacity), np.zeros(capacity), np.zeros(capacity, np.int64)
        value[:n_models] = -settings.learning_rate * _group_sums(grad[rows], sizes) / (sizes + settings.reg_lambda)
        tree[:n_models] = np.arange(n_models)
        at, frontier, count = owner, np.arange(n_models), n_models  # the node of every row, in the sample or not
        for level in range(settings.max_depth):
            # nodes of one row stay leaves
            slot = np.full(capacity, -1, np.int16 if capacity < 2 ** 15 else np.int64)
            frontier, sizes = frontier[sizes > 1], sizes[sizes > 1]
            if not len(frontier):
                break
            slot[frontier] = np.arange(len(frontier))
            rows, live = _by_slot(rows, slot[at[rows]]), _by_slot(live, slot[at[cells.row[live]]]) if level else live[
                slot[at[cells.row[live]]] >= 0]
            g_sum = np.bincount(np.repeat(np.arange(len(frontier)), sizes), weights=grad[rows])
            gain, cell = _best_splits(cells, live, sizes, n_cols, grad, g_sum, settings)
            found = gain > 1e-12
            parents, cell = frontier[found], cell[found]
            if not len(parents):
                break
            feature[parents], split_bin[parents], threshold[parents] = cell // n, cells.bin[cell], cells.threshold[cell]
            left[parents] = count + 2 * np.arange(len(parents))
            frontier = count + np.arange(2 * len(parents))
            tree[frontier] = np.repeat(tree[parents], 2)
            moved = np.flatnonzero(feature[at] >= 0)
            node = at[moved]
            at = at.copy()
            at[moved] = left[node] + (cells.bin[feature[node] * n + moved] > split_bin[node])
            slot[:] = -1
            slot[frontier] = np.arange(len(frontier))
            child = slot[at[rows]]
            rows = _by_slot(rows, child)
            sizes = np.bincount(child[child >= 0], minlength=len(frontier))
            value[frontier] = -settings.learning_rate * _group_sums(grad[rows], sizes) / (sizes + settings.reg_lambda)
            count += len(frontier)
        pred = pred + value[at]
        inner = left[:count] >= 0
        tables.append(np.column_stack([feature[:count], threshold[:count], np.where(inner, left[:count] + offset, -1),
                                       np.where(inner, left[:count] + 1 + offset, -1), value[:count]]))
        owners.append(tree[:count])
        offset += count
    _deal(models, np.concatenate(tables), np.concatenate(owners), np.cumsum([0] + [len(t) for t in tables[:-1]]))
    for m, mean in zip(models, base):
        m.base = float(mean)
    return models


def _by_slot(items: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The items with a slot, by slot and otherwise in the order they had."""
    kept = slots >= 0
    return items[kept][np.argsort(slots[kept], kind="stable")]


def _deal(models: list[BoostedTrees], nodes: np.ndarray, owners: np.ndarray, first: np.ndarray) -> None:
    """Give each model its own nodes, numbered from 0; ``first`` is where each round's roots begin, one per model."""
    order = np.argsort(owners, kind="stable")
    counts = np.bincount(owners, minlength=len(models))
    starts = np.cumsum(counts) - counts
    number = np.empty(len(nodes), np.int64)
    number[order] = np.arange(len(nodes)) - np.repeat(starts, counts)
    inner = nodes[:, 0] >= 0
    nodes[inner, 2:4] = number[nodes[inner, 2:4].astype(np.int64)]
    for k, m in enumerate(models):
        m.nodes, m.roots = nodes[order[starts[k]:starts[k] + counts[k]]], number[first + k]


def _leaf_values(nodes: np.ndarray, at: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf values that row i of ``x`` reaches from the nodes ``at[i]``: one step per tree level for all trees."""
    if at.size == 0:
        return np.zeros(at.shape)
    rows = np.arange(len(x))[:, None]
    while True:
        feature = nodes[at, 0].astype(np.int64)
        inner = feature >= 0
        if not inner.any():
            return nodes[at, 4]
        below = x[rows, np.where(inner, feature, 0)] <= nodes[at, 1]
        at = np.where(inner, np.where(below, nodes[at, 2], nodes[at, 3]).astype(np.int64), at)


class Forest:
    """The trees of many models in one table, all walked at once."""

    def __init__(self, models: list[BoostedTrees]):
        self.base = np.array([m.base for m in models])
        first = np.cumsum([1] + [len(m.nodes) for m in models])
        self.nodes = np.concatenate([[[-1.0, 0.0, -1.0, -1.0, 0.0]]] + [m.nodes for m in models])  # node 0 adds nothing
        self.roots = np.zeros((len(models), max(len(m.roots) for m in models)), np.int64)
        for k, m in enumerate(models):
            self.nodes[first[k]:first[k + 1], 2:4] += first[k]
            self.roots[k, :len(m.roots)] = m.roots + first[k]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """One value per model, for its row of ``x``."""
        return self.base + _leaf_values(self.nodes, self.roots, x).sum(axis=1)
