"""Trend times yearly seasonality, y = g(t) * (1 + s(t)) (Taylor and Letham 2018).

g is piecewise linear with up to 25 changepoints spread over the first 80% of
the training history; s is a yearly Fourier series of order 10 (period
365.25 days). Both parts are fitted by alternating ridge-penalised least
squares on the series scaled by its largest absolute value.
"""

from __future__ import annotations

import numpy as np

EPOCH = np.datetime64("1970-01-01", "D")


def _days(dates) -> np.ndarray:
    return (np.asarray(dates, dtype="datetime64[D]") - EPOCH).astype(float)


class TrendSeasonal:
    def __init__(self, n_changepoints: int = 25, changepoint_range: float = 0.8,
                 fourier_order: int = 10, period_days: float = 365.25,
                 changepoint_penalty: float = 0.2, seasonal_penalty: float = 0.1,
                 iterations: int = 15):
        self.n_changepoints = n_changepoints
        self.changepoint_range = changepoint_range
        self.fourier_order = fourier_order
        self.period_days = period_days
        self.changepoint_penalty = changepoint_penalty
        self.seasonal_penalty = seasonal_penalty
        self.iterations = iterations

    def _trend_design(self, t: np.ndarray) -> np.ndarray:
        hinge = np.maximum(t[:, None] - self.changepoints[None, :], 0.0)
        return np.column_stack([np.ones_like(t), t, hinge])

    def _season_design(self, days: np.ndarray) -> np.ndarray:
        k = np.arange(1, self.fourier_order + 1)
        ang = 2 * np.pi * days[:, None] * k[None, :] / self.period_days
        return np.column_stack([np.cos(ang), np.sin(ang)])

    def fit(self, dates, y) -> "TrendSeasonal":
        y = np.asarray(y, dtype=float)
        days = _days(dates)
        n = len(y)
        if n < 3:
            raise ValueError("too_short")
        self.t0, self.t_span = days[0], max(days[-1] - days[0], 1.0)
        self.y_scale = float(np.max(np.abs(y))) or 1.0
        t = (days - self.t0) / self.t_span
        ys = y / self.y_scale
        n_cp = min(self.n_changepoints, max(n - 2, 0))
        hist = int(np.floor(n * self.changepoint_range))
        if n_cp > 0 and hist > 1:
            idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
            self.changepoints = t[idx]
        else:
            self.changepoints = np.zeros(0)
        a_g = self._trend_design(t)
        a_s = self._season_design(days)
        pen_g = np.r_[0.0, 0.0, np.full(len(self.changepoints), self.changepoint_penalty)] * n / 100.0
        pen_s = np.full(a_s.shape[1], self.seasonal_penalty) * n / 100.0 + 1e-9
        s = np.zeros(n)
        beta_g = np.zeros(a_g.shape[1])
        beta_s = np.zeros(a_s.shape[1])
        for _ in range(self.iterations):
            a = a_g * (1.0 + s)[:, None]
            beta_g = np.linalg.solve(a.T @ a + np.diag(pen_g) + 1e-10 * np.eye(len(pen_g)), a.T @ ys)
            g = a_g @ beta_g
            b = a_s * g[:, None]
            beta_s = np.linalg.solve(b.T @ b + np.diag(pen_s), b.T @ (ys - g))
            s = a_s @ beta_s
        self.beta_g, self.beta_s = beta_g, beta_s
        return self

    def predict(self, dates) -> np.ndarray:
        days = _days(dates)
        t = (days - self.t0) / self.t_span
        g = self._trend_design(t) @ self.beta_g
        s = self._season_design(days) @ self.beta_s
        return g * (1.0 + s) * self.y_scale

    def params(self) -> dict[str, list[float]]:
        return {"trend": self.beta_g.tolist(), "season": self.beta_s.tolist(),
                "changepoints": self.changepoints.tolist(),
                "scale": [self.y_scale, self.t0, self.t_span]}

    @classmethod
    def from_params(cls, p: dict) -> "TrendSeasonal":
        m = cls(fourier_order=len(p["season"]) // 2)
        m.beta_g, m.beta_s, m.changepoints = (np.asarray(p[k], dtype=float) for k in ("trend", "season", "changepoints"))
        m.y_scale, m.t0, m.t_span = p["scale"]
        return m
