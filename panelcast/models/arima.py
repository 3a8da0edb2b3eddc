"""Seasonal ARIMA (1,1,1)(1,1,1) fitted by conditional least squares (Box and Jenkins 1970).

The series is differenced at lags 1 and s; the four coefficients of
(1 - phi B)(1 - Phi B^s) w_t = (1 + theta B)(1 + Theta B^s) e_t are found by
Levenberg-Marquardt on the conditional sum of squares, each kept inside
(-1, 1) through a tanh transform so the residual recursion stays stable.
"""

from __future__ import annotations

import numpy as np


def difference(y: np.ndarray, period: int) -> np.ndarray:
    return (y[period + 1:] - y[period:-1]) - (y[1:-period] - y[:-period - 1])


def _residuals(w: np.ndarray, coefs: np.ndarray, period: int) -> np.ndarray:
    """One-step errors over ``w`` for each row of ``coefs``, all in one pass; a column each."""
    phi, sphi, theta, stheta = coefs.T
    n, first = len(w), period + 1
    past = np.concatenate((np.zeros(first), w))
    own = (w[:, None] - past[first - 1:first - 1 + n, None] * phi - past[1:1 + n, None] * sphi
           + past[:n, None] * (phi * sphi))
    both = theta * stheta
    e = np.zeros((n + first, len(coefs)))
    for t in range(n):
        e[t + first] = own[t] - theta * e[t + first - 1] - stheta * e[t + 1] - both * e[t]
    return e[first:]


class SeasonalArima:
    def __init__(self, period: int = 52, max_iter: int = 60):
        self.period = period
        self.max_iter = max_iter
        self.coef = np.zeros(4)

    def min_length(self) -> int:
        return self.period + 1

    def fit(self, y: np.ndarray) -> "SeasonalArima":
        y = np.asarray(y, dtype=float)
        if len(y) < self.min_length():
            raise ValueError("too_short")
        w = difference(y, self.period)
        self.coef = np.tanh(self._optimise(w / (np.std(w) or 1.0))) if len(w) else np.zeros(4)
        return self.observe(y)

    def observe(self, y: np.ndarray) -> "SeasonalArima":
        """Take ``y`` as the history to forecast from; the coefficients stay."""
        self.y = np.asarray(y, dtype=float)
        if len(self.y) < self.min_length():
            raise ValueError("too_short")
        self.w = difference(self.y, self.period)
        self.e = _residuals(self.w, self.coef[None, :], self.period)[:, 0]
        return self

    def _optimise(self, w: np.ndarray) -> np.ndarray:
        z = np.zeros(4)
        lam = 1e-2

        def res(zz):
            return _residuals(w, np.tanh(np.atleast_2d(zz)), self.period)

        r = res(z)[:, 0]
        cost = r @ r
        for _ in range(self.max_iter):
            jac = (res(z + 1e-6 * np.eye(4)) - r[:, None]) / 1e-6
            a = jac.T @ jac
            g = jac.T @ r
            improved = False
            for _ in range(10):
                step = np.linalg.solve(a + lam * np.diag(np.diag(a) + 1e-9), -g)
                z_new = np.clip(z + step, -4.0, 4.0)
                r_new = res(z_new)[:, 0]
                c_new = r_new @ r_new
                if np.isfinite(c_new) and c_new < cost:
                    z, r, cost, lam = z_new, r_new, c_new, max(lam / 3, 1e-9)
                    improved = True
                    break
                lam *= 4
            if not improved or np.abs(step).max() < 1e-7:
                break
        return z

    def forecast(self, h: int) -> np.ndarray:
        p = self.period
        y = list(self.y)
        w = list(self.w)
        e = list(self.e)
        phi, sphi, theta, stheta = self.coef

        def back(seq, k):
            return seq[-k] if len(seq) >= k else 0.0

        out = []
        for _ in range(h):
            w_next = (phi * back(w, 1) + sphi * back(w, p) - phi * sphi * back(w, p + 1)
                      + theta * back(e, 1) + stheta * back(e, p) + theta * stheta * back(e, p + 1))
            y_next = w_next + y[-1] + y[-p] - y[-p - 1]
            w.append(w_next)
            e.append(0.0)
            y.append(y_next)
            out.append(y_next)
        return np.asarray(out)

    def params(self) -> dict[str, list[float]]:
        return {"coef": self.coef.tolist(), "period": [float(self.period)]}

    @classmethod
    def from_params(cls, p: dict) -> "SeasonalArima":
        m = cls(int(p["period"][0]))
        m.coef = np.asarray(p["coef"], dtype=float)
        return m
