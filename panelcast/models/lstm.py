"""Two-layer LSTM regressors of many series, trained together with backpropagation and Adam.

Architecture (Hochreiter and Schmidhuber 1997): LSTM(64) returning sequences,
dropout 0.2, LSTM(32), dropout 0.2, dense(1); mean squared error, Adam
(Kingma and Ba 2015) with batch 16, up to 100 epochs, the last 10% of samples
held out for early stopping with patience 10, best weights restored. Gate
order is input, forget, cell, output; forget biases start at 1. Training
runs in float32 (as such networks usually do); ``loss_and_grads`` works in
the dtype of the weights, so gradients can be checked in float64.

Every series has a network of its own. Their arrays are stacked along an
axis, so each step of the recurrence is one operation for the whole block, not
one per series. No number of one series enters another's: a series gets the
same network in any block.
"""

from __future__ import annotations

import numpy as np


def _glorot(rng, fan_in, fan_out):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return np.ascontiguousarray(q if rows >= cols else q.T)


def _lstm_init(rng, n_in, units):
    w = _glorot(rng, n_in, 4 * units)
    u = _orthogonal(rng, units, 4 * units)
    b = np.zeros(4 * units)
    b[units:2 * units] = 1.0
    return w, u, b


def _gates_last(a):
    """Exchanges the last two of four gates along the last axis, so that the three logistic ones lie together."""
    i, f, g, o = np.split(a, 4, axis=2)
    return np.concatenate((i, f, o, g), axis=2)


def _join_layer(w, u, b):
    """One matrix a series, (inputs + 1 + units, 4 * units), for the inputs, a constant one and the last outputs."""
    return _gates_last(np.concatenate((w, b[:, None], u), axis=1))


def _split_layer(a):
    """``w``, ``u`` and ``b`` of a joined matrix."""
    rows, units = _gates_last(a), a.shape[2] // 4
    return rows[:, :-units - 1], rows[:, -units:], rows[:, -units - 1]


def _join(weights):
    """All weights of each series in one row, so that Adam takes them at once."""
    w1, u1, b1, w2, u2, b2, wd, bd = weights
    parts = (_join_layer(w1, u1, b1), _join_layer(w2, u2, b2), wd, bd)
    return np.concatenate([part.reshape(len(bd), -1) for part in parts], axis=1)


def _parts(joined, units):
    """The matrices of both layers, the dense weights and their bias, as views of joined weights."""
    (u1, u2), k = units, len(joined)
    first, second = 4 * u1 * (u1 + 2), 4 * u2 * (u1 + 1 + u2)
    return (joined[:, :first].reshape(k, -1, 4 * u1), joined[:, first:first + second].reshape(k, -1, 4 * u2),
            joined[:, first + second:-1, None], joined[:, -1:])


class _Layer:
    """The arrays of one LSTM layer, which every batch of up to ``series`` networks writes anew.

    What enters a matrix product has the series as its first axis, so that all steps of a series are one matrix
    without being copied. What is only read value by value has steps and gates first, so that it lies together.
    """

    def __init__(self, series, steps, batch, n_in, units, dtype):
        self.n_in, self.units = n_in, units
        # Before each step: its inputs, a one for the biases and the outputs of the step before.
        self.x = np.zeros((series, steps + 1, batch, n_in + 1 + units), dtype)
        self.x[..., n_in] = 1
        self.gates = np.empty((steps, 4, series, batch, units), dtype)
        self.cells = np.zeros((steps + 1, series, batch, units), dtype)
        self.squashed = np.empty((steps, series, batch, units), dtype)
        self.dz = np.empty((series, steps, batch, 4 * units), dtype)

    def forward(self, a):
        """Runs all steps; the outputs are the last columns of ``x`` from its second step on."""
        k, by_gate = len(a), np.ascontiguousarray(_by_gate(a).transpose(1, 0, 2, 3))
        by_gate[:3] *= 0.5  # a logistic gate is half a tanh of half its input, plus a half
        part = np.empty_like(self.cells[0, :k])
        for t in range(len(self.gates)):
            gates, cell, squashed = self.gates[t, :, :k], self.cells[t + 1, :k], self.squashed[t, :k]
            np.matmul(self.x[:k, t], by_gate, out=gates)
            np.tanh(gates, out=gates)
            logistic = gates[:3]
            logistic *= 0.5
            logistic += 0.5
            i, f, o, g = gates
            np.multiply(f, self.cells[t, :k], out=cell)
            np.multiply(i, g, out=part)
            cell += part
            np.tanh(cell, out=squashed)
            np.multiply(o, squashed, out=self.x[:k, t + 1, :, self.n_in + 1:])

    def backward(self, a, grads, dh, douts=None, dins=None):
        """Writes the gradient of ``a`` to ``grads``, from those of the last outputs ``dh`` and of all others, if they count.

        Those of the inputs are written to ``dins`` if it is given.
        """
        k, units, steps = len(a), self.units, len(self.gates)
        back = np.ascontiguousarray(a[:, self.n_in + 1:].transpose(0, 2, 1))
        dh, dc, slope = dh.copy(), np.zeros_like(dh), np.empty_like(dh)
        dz, slopes = np.empty((2, 4, *dh.shape), a.dtype)
        for t in range(steps - 1, -1, -1):
            gates, squashed = self.gates[t, :, :k], self.squashed[t, :k]
            i, f, o, g = gates
            if douts is not None:
                dh += douts[:, t]
            np.multiply(squashed, squashed, out=slope)
            np.subtract(1, slope, out=slope)
            slope *= o
            slope *= dh
            dc += slope
            np.multiply(dc, g, out=dz[0])
            np.multiply(dc, self.cells[t, :k], out=dz[1])
            np.multiply(dh, squashed, out=dz[2])
            np.multiply(dc, i, out=dz[3])
            np.multiply(gates, gates, out=slopes)
            np.subtract(gates[:3], slopes[:3], out=slopes[:3])
            np.subtract(1, slopes[3], out=slopes[3])
            joined = self.dz[:k, t]
            np.multiply(dz, slopes, out=_by_gate(joined).transpose(1, 0, 2, 3))
            if t:
                dc *= f
                np.matmul(joined, back, out=dh)
        all_dz = self.dz[:k].reshape(k, -1, 4 * units)
        if dins is not None:
            np.matmul(all_dz, np.ascontiguousarray(a[:, :self.n_in].transpose(0, 2, 1)), out=dins.reshape(k, -1, self.n_in))
        all_x = self.x[:k, :-1].reshape(k, 1, all_dz.shape[1], -1)
        np.matmul(all_x.transpose(0, 1, 3, 2), _by_gate(all_dz), out=_by_gate(grads))  # a gate's product fits a core's cache


def _by_gate(a):
    """A view of ``a`` (series, rows, 4 * units) with one matrix per gate."""
    return a.reshape(*a.shape[:2], 4, -1).transpose(0, 2, 1, 3)


class _Pass:
    """Both layers and the dense one for batches of one size, over joined weights."""

    def __init__(self, series, steps, batch, units, dtype):
        u1, u2 = self.units = units
        self.one = _Layer(series, steps, batch, 1, u1, dtype)
        self.two = _Layer(series, steps, batch, u1, u2, dtype)
        self.dins = np.empty((series, steps, batch, u1), dtype)

    def forward(self, joined, x, masks=None):
        """One value per sample of ``x`` (series, batch, steps)."""
        k, (u1, u2) = len(joined), self.units
        a1, a2, wd, bd = _parts(joined, self.units)
        self.one.x[:k, :-1, :, 0] = x.transpose(0, 2, 1)
        self.one.forward(a1)
        outputs, inputs = self.one.x[:k, 1:, :, 2:], self.two.x[:k, :-1, :, :u1]
        if masks is None:
            inputs[...] = outputs
        else:
            np.multiply(outputs, masks[0], out=inputs)
        self.two.forward(a2)
        last = self.two.x[:k, -1, :, -u2:]
        self.last = last if masks is None else last * masks[1]
        return (self.last @ wd)[..., 0] + bd

    def gradients(self, joined, dout, masks=None):
        """The gradients of ``joined`` after ``forward``, from those of its values (series, batch)."""
        k = len(joined)
        a1, a2, wd, _ = _parts(joined, self.units)
        out = np.empty_like(joined)
        d1, d2, dwd, dbd = _parts(out, self.units)
        dwd[...] = self.last.transpose(0, 2, 1) @ dout[..., None]
        dbd[:, 0] = dout.sum(axis=1)
        dh, dins = dout[..., None] * wd.transpose(0, 2, 1), self.dins[:k]
        self.two.backward(a2, d2, dh if masks is None else dh * masks[1], dins=dins)
        if masks is not None:
            dins *= masks[0]
        self.one.backward(a1, d1, np.zeros_like(dins[:, 0]), dins)
        return out


class SequenceNetworks:
    """One network per seed. ``weights`` are eight arrays whose first axis is the series."""

    NAMES = ("w1", "u1", "b1", "w2", "u2", "b2", "wd", "bd")

    def __init__(self, seeds, units=(64, 32), dropout=0.2, learning_rate=1e-3, batch_size=16,
                 epochs=100, validation_fraction=0.1, patience=10, dtype=np.float32):
        self.units = units
        self.dropout = dropout
        self.learning_rate = learning_rate
        self.batch_size = batch_size
        self.epochs = epochs
        self.validation_fraction = validation_fraction
        self.patience = patience
        self.seeds = list(seeds)
        self.dtype = dtype
        u1, u2 = units
        each = []
        for seed in self.seeds:
            rng = np.random.default_rng(seed)
            each.append([*_lstm_init(rng, 1, u1), *_lstm_init(rng, u1, u2), _glorot(rng, u2, 1), np.zeros(1)])
        self.weights = [np.stack(parts) for parts in zip(*each)]

    # -- forward and backward ------------------------------------------------
    def _masks(self, rngs, steps, batch, dtype):
        """Dropout masks of both layers' outputs, each series' from its own generator."""
        keep = dtype(1.0 / (1.0 - self.dropout)) if self.dropout < 1 else dtype(0.0)
        one = np.empty((len(rngs), steps, batch, self.units[0]), dtype)
        two = np.empty((len(rngs), batch, self.units[1]), dtype)
        for k, rng in enumerate(rngs):
            one[k] = rng.random(one.shape[1:], np.float32) >= self.dropout
            two[k] = rng.random(two.shape[1:], np.float32) >= self.dropout
        one *= keep
        two *= keep
        return one, two

    def _split(self, joined):
        """The eight arrays of ``weights`` from joined ones."""
        a1, a2, wd, bd = _parts(joined, self.units)
        (w1, u1, b1), (w2, u2, b2) = _split_layer(a1), _split_layer(a2)
        return [w1, u1, b1, w2, u2, b2, wd.copy(), bd.copy()]

    @staticmethod
    def _loss(passes, joined, x, y, present, masks=None):
        """Mean squared error of each series over its ``present`` samples, and the gradients."""
        share = present / present.sum(axis=1, keepdims=True)
        err = passes.forward(joined, x, masks) - y
        return (share * err * err).sum(axis=1), passes.gradients(joined, 2 * share * err, masks)

    def loss_and_grads(self, x, y):
        """Mean squared error of each series and its gradients, for ``x`` (series, batch, lookback) and ``y`` (series, batch)."""
        joined = _join(self.weights)
        passes = _Pass(len(x), x.shape[2], x.shape[1], self.units, joined.dtype)
        loss, grads = self._loss(passes, joined, x, y.astype(joined.dtype), np.ones(y.shape, joined.dtype))
        return loss, self._split(grads)

    def predict(self, x) -> np.ndarray:
        """One value per window of ``x`` (series, windows, lookback)."""
        joined, x = _join(self.weights), np.asarray(x)
        return _Pass(len(x), x.shape[2], x.shape[1], self.units, joined.dtype).forward(joined, x).astype(float)

    # -- training --------------------------------------------------------------
    def fit(self, samples) -> "SequenceNetworks":
        """Train on a list of windows (n, lookback) and targets (n,), one pair for each series."""
        sizes = np.array([len(y) for _, y in samples])
        n_train = np.maximum(1, np.where(sizes > 1, (sizes * (1.0 - self.validation_fraction)).astype(int), sizes))
        # Series with more batches an epoch come first, so those that still have one are always a first part.
        order = np.argsort(-n_train, kind="stable")
        n_all, n_train = sizes[order], n_train[order]
        x = np.zeros((len(order), n_all.max(), len(samples[0][0][0])), self.dtype)
        y = np.zeros(x.shape[:2], self.dtype)
        for row, k in enumerate(order):
            x[row, :n_all[row]], y[row, :n_all[row]] = samples[k]
        # Samples that each epoch is judged by: those held out, or all if there are none.
        first = np.where(n_train < n_all, n_train, 0)
        rngs = [np.random.default_rng(self.seeds[k] + 1) for k in order]
        weights = _join(self.weights)[order].astype(self.dtype)
        best, result, m, v = weights.copy(), np.empty_like(weights), np.zeros_like(weights), np.zeros_like(weights)
        passes = _Pass(len(order), x.shape[2], self.batch_size, self.units, self.dtype)
        lowest, waited, step = np.full(len(order), np.inf), np.zeros(len(order), int), np.zeros(len(order))
        for _ in range(self.epochs):
            turns = np.zeros((len(order), -(-n_train.max() // self.batch_size) * self.batch_size), int)
            for row, rng in enumerate(rngs):
                turns[row, :n_train[row]] = rng.permutation(n_train[row])
            for start in range(0, n_train.max(), self.batch_size):
                k = int((n_train > start).sum())
                ids = turns[:k, start:start + self.batch_size]
                rows = np.arange(k)[:, None]
                present = (start + np.arange(self.batch_size) < n_train[:k, None]).astype(self.dtype)
                masks = self._masks(rngs[:k], x.shape[2], self.batch_size, self.dtype) if self.dropout > 0 else None
                _, grads = self._loss(passes, weights[:k], x[rows, ids], y[rows, ids], present, masks)
                step[:k] += 1
                self._adam(weights, m, v, grads, step[:k])
            loss = self._checked_loss(passes, weights, x, y, first, n_all)
            better = loss < lowest
            best[better] = weights[better]
            lowest, waited = np.where(better, loss, lowest), np.where(better, 0, waited + 1)
            done = (waited >= self.patience) | ~np.isfinite(loss)
            if done.any():
                result[order[done]] = best[done]
                go = ~done
                order, n_train, n_all, first, x, y, lowest, waited, step, weights, best, m, v = (
                    part[go] for part in (order, n_train, n_all, first, x, y, lowest, waited, step, weights, best, m, v))
                rngs = [rng for rng, stays in zip(rngs, go) if stays]
            if not len(order):
                break
        result[order] = best
        self.weights = self._split(result)
        return self

    def _checked_loss(self, passes, weights, x, y, first, end):
        """Mean squared error of each series over its samples from ``first`` to ``end``, a batch at a time."""
        total, rows = np.zeros(len(x)), np.arange(len(x))[:, None]
        for start in range(0, (end - first).max(), self.batch_size):
            ids = first[:, None] + start + np.arange(self.batch_size)
            present, ids = ids < end[:, None], np.minimum(ids, x.shape[1] - 1)
            error = passes.forward(weights, x[rows, ids]).astype(float) - y[rows, ids]
            total += np.where(present, error ** 2, 0).sum(axis=1)
        return total / (end - first)

    def _adam(self, weights, m, v, grads, step):
        beta1, beta2, eps = 0.9, 0.999, 1e-7
        rate = (self.learning_rate * np.sqrt(1 - beta2 ** step) / (1 - beta1 ** step)).astype(self.dtype)
        for p, mean, square, g, r in zip(weights, m, v, grads, rate):  # one series' weights fit a core's cache
            mean *= self.dtype(beta1)
            mean += self.dtype(1 - beta1) * g
            square *= self.dtype(beta2)
            g *= g
            g *= self.dtype(1 - beta2)
            square += g
            np.sqrt(square, out=g)
            g += self.dtype(eps)
            np.divide(mean, g, out=g)
            g *= r
            p -= g

    def forecast(self, windows, h: int) -> np.ndarray:
        """Roll every series' window forward ``h`` steps, feeding unfloored predictions back."""
        series = np.asarray(windows, dtype=float)
        lookback = series.shape[1]
        for _ in range(h):
            series = np.column_stack([series, self.predict(series[:, None, -lookback:])[:, 0]])
        return series[:, lookback:]

    def params(self) -> list[dict[str, list[float]]]:
        """The weights of each series by name."""
        return [{name: p[k].ravel().tolist() for name, p in zip(self.NAMES, self.weights)} for k in range(len(self.seeds))]

    @classmethod
    def from_params(cls, params: list[dict]) -> "SequenceNetworks":
        """Networks of one size from the ``params`` of each."""
        u1, u2 = len(params[0]["b1"]) // 4, len(params[0]["b2"]) // 4
        shapes = [(1, 4 * u1), (u1, 4 * u1), (4 * u1,), (u1, 4 * u2), (u2, 4 * u2), (4 * u2,), (u2, 1), (1,)]
        nets = cls([], (u1, u2))
        nets.seeds = [0] * len(params)
        nets.weights = [np.array([p[name] for p in params], np.float32).reshape(-1, *shape)
                        for name, shape in zip(cls.NAMES, shapes)]
        return nets
