"""Forecasts from fitted parameters and a series' values: nothing here fits a model.

Right after fitting and long after saving, a forecast comes from the same code
and the same numbers, so a saved model forecasts what it did before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelcast.config import SEQUENCE_LOOKBACK
from panelcast.models.arima import SeasonalArima
from panelcast.models.lstm import SequenceNetworks
from panelcast.models.trees import BoostedTrees, Forest
from panelcast.models.trend import TrendSeasonal


class Outlook(NamedTuple):
    """A series' known values in week order, and the weeks to forecast with their five calendar features."""

    values: np.ndarray
    weeks: np.ndarray
    calendar: np.ndarray


def next_window_features(values: list[float]) -> list[float]:
    """Lag and rolling features of the week after ``values`` (short-history rules)."""
    v = np.asarray(values, dtype=float)
    n = len(v)
    mean_all = float(v.mean())
    out = [float(v[-1])]
    for k in (4, 13):
        out.append(float(v[-k]) if n >= k else mean_all)
    for k in (4, 8):
        tail = v[-k:]
        out.append(float(tail.mean()))
        out.append(float(tail.std(ddof=1)) if n >= k else 0.0)
    # order: lag_1, lag_4, lag_13, roll_mean_4, roll_std_4, roll_mean_8, roll_std_8
    return out


def _walk_trees(params: list[dict], outlooks: list[Outlook]) -> list[np.ndarray]:
    """Walks all series forward one week at a time; each prediction, floored at 0, becomes history."""
    forest = Forest([BoostedTrees.from_params(p) for p in params])
    history = [list(o.values) for o in outlooks]
    for k in range(max(len(o.weeks) for o in outlooks)):
        rows = [next_window_features(values) + list(o.calendar[min(k, len(o.calendar) - 1)]) for values, o in zip(history, outlooks)]
        for values, p in zip(history, forest.predict(np.asarray(rows, dtype=float))):
            values.append(max(0.0, float(p)))
    return [np.array(values[len(o.values):len(o.values) + len(o.weeks)]) for values, o in zip(history, outlooks)]


def _roll_networks(params: list[dict], outlooks: list[Outlook]) -> list[np.ndarray]:
    low, scale = np.array([p["scale"] for p in params]).T[:, :, None]
    windows = np.stack([np.asarray(o.values[-SEQUENCE_LOOKBACK:], dtype=float) for o in outlooks])
    rolled = SequenceNetworks.from_params(params).forecast((windows - low) / scale, max(len(o.weeks) for o in outlooks))
    return [row[:len(o.weeks)] for row, o in zip(rolled * scale + low, outlooks)]


def replay(family: str, params: list[dict], outlooks: list[Outlook]) -> list[np.ndarray]:
    """The forecast of each series from its parameters; all series are of one family."""
    if not params:
        return []
    if family == "SARIMA":
        return [SeasonalArima.from_params(p).observe(o.values).forecast(len(o.weeks)) for p, o in zip(params, outlooks)]
    if family == "Prophet":
        return [TrendSeasonal.from_params(p).predict(o.weeks) for p, o in zip(params, outlooks)]
    if family == "LSTM":
        return _roll_networks(params, outlooks)
    if family.startswith("XGBoost"):
        return _walk_trees(params, outlooks)
    raise ValueError(f"unknown_model:{family}")
