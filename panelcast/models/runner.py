"""Fit series with their model families and predict their target weeks.

Spark hands over each series' history rows (used for fitting) and target rows
(the weeks to predict, with their calendar and holiday features already
computed) one series after another. Series are taken in blocks: the networks of
a block are trained together, and its trees are grown and walked together. A failed fit
becomes an ``error`` value instead of an exception, so one series never stops
the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd

from panelcast.config import FEATURE_COLUMNS, SEQUENCE_LOOKBACK
from panelcast.models.arima import SeasonalArima
from panelcast.models.lstm import SequenceNetworks
from panelcast.models.replay import Outlook, replay
from panelcast.models.trees import BoostedTrees, fit_together
from panelcast.models.trend import TrendSeasonal

CALENDAR_COLUMNS = ["week_of_year", "month", "quarter", "day_of_week", "holiday_flag"]

# Fallback trees: no row or column sampling, fewer rounds.
FALLBACK = "XGBoost (fallback)"

OUTPUT_SCHEMA = ("state string, model string, step int, week_start date, actual double, predicted double, "
                 "error string, params map<string,array<double>>, fallback_reason string")

#: Series that are fitted and forecast together, and how many if they only need trees.
BLOCK, TREE_BLOCK = 8, 16


def _seed(key: str) -> int:
    return zlib.crc32(key.encode("utf-8")) % (2 ** 31)


def _fit(family: str, hist: pd.DataFrame) -> dict:
    """The parameters of one series' model, other than trees or a network."""
    y = hist["value"].to_numpy(dtype=float)
    if family == "SARIMA":
        return SeasonalArima().fit(y).params()
    if family == "Prophet":
        return TrendSeasonal().fit(hist["week_start"].to_numpy(), y).params()
    raise ValueError(f"unknown_model:{family}")


def _fit_trees(histories: list[pd.DataFrame], **settings) -> list[dict]:
    """The parameters of each series' trees."""
    samples = [(hist[FEATURE_COLUMNS].to_numpy(dtype=float), hist["value"].to_numpy(dtype=float)) for hist in histories]
    models = [BoostedTrees(max_depth=4, learning_rate=0.05, seed=42, **settings) for _ in histories]
    return [model.params() for model in fit_together(models, samples)]


def _fit_networks(keys: list[str], histories: list[pd.DataFrame], options: dict | None) -> list[dict]:
    """The parameters of each series' network and the minimum and range that scale it."""
    scales, samples = [], []
    for hist in histories:
        y = hist["value"].to_numpy(dtype=float)
        low, scale = float(y.min()), float(y.max() - y.min()) or 1.0
        s = (y - low) / scale
        scales.append([low, scale])
        samples.append((np.lib.stride_tricks.sliding_window_view(s[:-1], SEQUENCE_LOOKBACK), s[SEQUENCE_LOOKBACK:]))
    fitted = SequenceNetworks([_seed(key) for key in keys], **(options or {})).fit(samples).params()
    return [{**params, "scale": scale} for params, scale in zip(fitted, scales)]


def _outlook(hist: pd.DataFrame, target: pd.DataFrame) -> Outlook:
    return Outlook(hist["value"].to_numpy(dtype=float), target["week_start"].to_numpy(),
                   target[CALENDAR_COLUMNS].to_numpy(dtype=float))


def fit_and_predict(family: str, keys: list[str], histories: list[pd.DataFrame], targets: list[pd.DataFrame],
                    lstm_options: dict | None = None) -> list[tuple[np.ndarray, dict]]:
    """Predictions for the target rows and the parameters of each series. Raises if any of them fails."""
    if any(len(hist) == 0 for hist in histories):
        raise ValueError("no_history")
    if family == "LSTM":
        if min(map(len, histories)) - SEQUENCE_LOOKBACK < 10:
            raise ValueError("too_short")
        params = _fit_networks(keys, histories, lstm_options)
    elif family == "XGBoost":
        params = _fit_trees(histories, n_trees=300, subsample=0.8, colsample=0.8)
    elif family == FALLBACK:
        params = _fit_trees(histories, n_trees=200, subsample=1.0, colsample=1.0)
    else:
        params = [_fit(family, hist) for hist in histories]
    found = replay(family, params, [_outlook(*pair) for pair in zip(histories, targets)])
    if not all(np.isfinite(preds).all() for preds in found):
        raise ValueError("non_finite")
    # Sales are never forecast below zero, whatever the family.
    return [(np.where(preds < 0, 0.0, preds), p) for preds, p in zip(found, params)]


def _attempt(family: str, series: list[tuple], options: dict | None) -> list:
    """``fit_and_predict`` for (key, history, target) of a block; where the block fails, for one at a time."""
    try:
        return fit_and_predict(family, *map(list, zip(*series)), options)
    except Exception as exc:  # a failed fit is reported as a row, not raised
        if len(series) == 1:
            return [str(exc) or type(exc).__name__]
        return [_attempt(family, [one], options)[0] for one in series]


def run_block(series: list[pd.DataFrame], lstm_options: dict | None = None, fall_back: bool = False) -> pd.DataFrame:
    """The output rows of some series, each with one family; with ``fall_back``, trees stand in for failed fits."""
    tasks: dict[str, list[tuple]] = {}
    for rows in series:
        rows = rows.sort_values("week_start", kind="mergesort")
        role = rows["role"]
        tasks.setdefault(rows["model"].iloc[0], []).append(
            (rows["state"].iloc[0], rows[role == "history"], rows[role == "target"]))
    out = []
    for family, parts in tasks.items():
        for part, found in zip(parts, _attempt(family, parts, lstm_options)):
            used, reason = family, None
            if fall_back and isinstance(found, str) and family != FALLBACK:
                used, reason, found = FALLBACK, found, _attempt(FALLBACK, [part], None)[0]
            out.append(_rows(part[0], used, part[2], found, reason))
    return pd.concat(out, ignore_index=True)


def _rows(key: str, family: str, target: pd.DataFrame, found: tuple | str, reason: str | None) -> pd.DataFrame:
    n = len(target)
    failed = isinstance(found, str)
    preds, params = (np.full(n, np.nan), None) if failed else found
    return pd.DataFrame({
        "state": key, "model": family, "step": np.arange(1, n + 1, dtype=np.int32),
        "week_start": target["week_start"].to_numpy(), "actual": target["value"].to_numpy(dtype=float),
        "predicted": preds, "error": found if failed else None,
        "params": pd.Series([params] + [None] * (n - 1) if n else [], dtype=object), "fallback_reason": reason})


def run_sorted(frames: Iterator[pd.DataFrame], lstm_options: dict | None = None, fall_back: bool = False) -> Iterator[pd.DataFrame]:
    """``run_block`` over a stream of rows in which those of each series and family follow one another."""
    held: list[pd.DataFrame] = []  # whole series, but for the last one, which the next frame may continue
    for frame in frames:
        for key, rows in frame.groupby(["model", "state"], sort=False):
            if held and key == (held[-1]["model"].iloc[0], held[-1]["state"].iloc[0]):
                held[-1] = pd.concat([held[-1], rows])
                continue
            if held and len(held) >= (TREE_BLOCK if held[0]["model"].iloc[0].startswith("XGBoost") else BLOCK):
                yield run_block(held, lstm_options, fall_back)
                held = []
            held.append(rows)
    if held:
        yield run_block(held, lstm_options, fall_back)
