"""Properties of the per-series model families on planted signals."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from panelcast.config import FEATURE_COLUMNS
from panelcast.models import runner
from panelcast.models.arima import SeasonalArima, difference
from panelcast.models.lstm import SequenceNetworks
from panelcast.models.runner import FALLBACK, fit_and_predict, run_block
from panelcast.models.replay import next_window_features
from panelcast.models.trees import BoostedTrees, fit_together
from panelcast.models.trend import TrendSeasonal

WEEKS = 260


def _dates(n, start="2019-01-07"):
    return np.array([np.datetime64(start) + np.timedelta64(7 * i, "D") for i in range(n)])


def test_arima_continues_trend_plus_exact_season():
    t = np.arange(WEEKS)
    pattern = np.sin(2 * np.pi * np.arange(52) / 52) * 30 + np.arange(52) % 7
    y = 500 + 2.5 * t + pattern[t % 52]
    fc = SeasonalArima().fit(y[:-8]).forecast(8)
    assert np.allclose(fc, y[-8:], atol=1e-6)


def test_arima_recovers_coefficients_of_a_simulated_draw():
    rng = np.random.default_rng(7)
    n, p = 900, 52
    # distinct AR and MA roots, so every coefficient is identifiable
    phi, sphi, theta, stheta = 0.5, 0.4, 0.2, 0.3
    e = rng.normal(size=n)
    w = np.zeros(n)
    for i in range(n):
        ar = phi * (w[i - 1] if i >= 1 else 0) + sphi * (w[i - p] if i >= p else 0) - phi * sphi * (w[i - p - 1] if i >= p + 1 else 0)
        ma = theta * (e[i - 1] if i >= 1 else 0) + stheta * (e[i - p] if i >= p else 0) + theta * stheta * (e[i - p - 1] if i >= p + 1 else 0)
        w[i] = ar + ma + e[i]
    y = np.zeros(n + p + 1)
    for i in range(n):
        k = i + p + 1
        y[k] = w[i] + y[k - 1] + y[k - p] - y[k - p - 1]
    assert np.allclose(difference(y, p), w)
    m = SeasonalArima(max_iter=100).fit(y)
    assert np.allclose(m.coef, [phi, sphi, theta, stheta], atol=0.12)


def test_trend_seasonal_tracks_growing_seasonality():
    t = np.arange(WEEKS)
    level = 1000 + 4 * t + np.where(t > 150, 6 * (t - 150), 0)
    y = level * (1 + 0.2 * np.sin(2 * np.pi * t * 7 / 365.25))
    dates = _dates(WEEKS)
    m = TrendSeasonal().fit(dates[:-8], y[:-8])
    pred = m.predict(dates[-8:])
    mape = np.mean(np.abs(pred - y[-8:]) / y[-8:])
    assert mape < 0.05


def test_tree_round_trip_and_holiday_jump():
    rng = np.random.default_rng(1)
    n = 200
    holiday = (np.arange(n) % 9 == 0).astype(float)
    values = 100 + 50 * holiday + rng.normal(size=n)
    hist = list(values[:13])
    rows = []
    for i in range(13, n):
        cal = [i % 52 + 1, 1, 1, 0, holiday[i]]
        rows.append(next_window_features(hist) + cal)
        hist.append(values[i])
    x = np.asarray(rows)
    m = BoostedTrees(seed=42).fit(x, values[13:])
    m2 = BoostedTrees.from_params(m.params())
    assert np.allclose(m.predict(x), m2.predict(x))
    hot = x[0].copy()
    hot[-1] = 1.0
    cold = x[0].copy()
    cold[-1] = 0.0
    # a holiday week is forecast higher by well over the noise (s.d. 1)
    assert m.predict(hot[None, :])[0] > m.predict(cold[None, :])[0] + 10


def test_trees_grown_together_are_those_grown_alone():
    rng = np.random.default_rng(2)
    samples = [(np.column_stack([rng.normal(size=n), rng.integers(0, 4, n), np.ones(n)]), rng.normal(size=n)) for n in (90, 1, 40, 2)]
    together = fit_together([BoostedTrees(n_trees=30) for _ in samples], samples)
    for model, (x, y) in zip(together, samples):
        alone = BoostedTrees(n_trees=30).fit(x, y)
        assert np.array_equal(model.nodes, alone.nodes) and np.array_equal(model.roots, alone.roots) and model.base == alone.base


def test_every_split_is_the_best_one_by_brute_force():
    rng = np.random.default_rng(6)
    x, y = np.column_stack([rng.normal(size=60), rng.integers(0, 5, 60), rng.integers(0, 2, 60)]), rng.normal(size=60)
    nodes = BoostedTrees(n_trees=1, max_depth=3, subsample=1.0, colsample=1.0).fit(x, y).nodes
    checked, open_ = 0, [(0, np.arange(60))]

    def gain(feature, threshold, rows):
        sides = [y[rows][side] - y.mean() for side in (x[rows, feature] <= threshold, x[rows, feature] > threshold)]
        return sum(s.sum() ** 2 / (len(s) + 1) for s in sides)

    while open_:
        node, rows = open_.pop()
        feature, threshold, left, right, value = nodes[node]
        assert np.isclose(value, 0.05 * (y[rows] - y.mean()).sum() / (len(rows) + 1))
        if feature < 0:
            continue
        best = max(gain(j, v, rows) for j in range(3) for v in np.unique(x[rows, j])[:-1])
        assert np.isclose(gain(int(feature), threshold, rows), best)
        below = x[rows, int(feature)] <= threshold
        open_ += [(int(left), rows[below]), (int(right), rows[~below])]
        checked += 1
    assert checked >= 5


def test_lstm_gradients_match_finite_differences():
    net = SequenceNetworks([3], units=(5, 3))
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1, 6, 13))
    y = rng.normal(size=(1, 6))
    _, grads = net.loss_and_grads(x, y)
    worst = 0.0
    for k, p in enumerate(net.weights):
        flat = p.reshape(-1)
        for j in range(0, len(flat), max(1, len(flat) // 7)):
            old = flat[j]
            flat[j] = old + 1e-6
            lp, _ = net.loss_and_grads(x, y)
            flat[j] = old - 1e-6
            lm, _ = net.loss_and_grads(x, y)
            flat[j] = old
            worst = max(worst, abs((lp - lm)[0] / 2e-6 - grads[k].reshape(-1)[j]))
    assert worst < 1e-6


def test_lstm_beats_last_value_on_a_period_13_sine():
    t = np.arange(200)
    s = 0.5 + 0.4 * np.sin(2 * np.pi * t / 13)
    x = np.stack([s[i:i + 13] for i in range(180 - 13)])
    net = SequenceNetworks([5], epochs=60).fit([(x, s[13:180])])
    fc = net.forecast(s[None, 167:180], 8)[0]
    truth = s[180:188]
    assert np.mean(np.abs(fc - truth)) < np.mean(np.abs(s[179] - truth))


def test_long_series_are_judged_a_batch_at_a_time():
    def peak(n):
        s = np.sin(np.arange(n + 13) / 5)
        sample = np.lib.stride_tricks.sliding_window_view(s[:-1], 13), s[13:]
        net = SequenceNetworks([5], epochs=1)
        tracemalloc.start()
        net.fit([sample])
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    peak(20)
    assert peak(3000) < 1.5 * peak(300)


def _group(values, family, n_target=8):
    n = len(values)
    dates = pd.to_datetime(_dates(n)).date
    feats = {c: np.zeros(n) for c in FEATURE_COLUMNS}
    return pd.DataFrame({"state": "S", "model": family, "week_start": dates, "value": values,
                         "role": ["history"] * (n - n_target) + ["target"] * n_target, **feats})


@pytest.mark.parametrize("family", ["SARIMA", "Prophet", "XGBoost", "XGBoost (fallback)"])
@pytest.mark.parametrize("shape", ["constant", "zeros", "falling"])
def test_families_give_finite_output_on_degenerate_series(family, shape):
    n = 120
    values = {"constant": np.full(n, 50.0), "zeros": np.zeros(n),
              "falling": np.linspace(1e5, 10.0, n)}[shape]
    out = run_block([_group(values, family)])
    assert out["error"].isna().all(), out["error"].iloc[0]
    assert np.all(np.isfinite(out["predicted"]))
    if family.startswith("XGBoost"):
        assert (out["predicted"] >= 0).all()


def test_group_result_does_not_depend_on_row_order():
    rng = np.random.default_rng(3)
    values = 100 + rng.normal(size=150).cumsum()
    g = _group(values, "XGBoost")
    a = run_block([g])
    b = run_block([g.sample(frac=1.0, random_state=11)])
    pd.testing.assert_frame_equal(a.reset_index(drop=True), b.reset_index(drop=True))


def test_holdout_values_never_reach_the_fit():
    rng = np.random.default_rng(4)
    values = 100 + rng.normal(size=150).cumsum()
    for family in ["SARIMA", "Prophet"]:
        g = _group(values, family)
        changed = g.copy()
        changed.loc[changed["role"] == "target", "value"] = 1e9
        assert np.allclose(run_block([g])["predicted"], run_block([changed])["predicted"])


def test_short_series_reports_an_error_instead_of_failing():
    out = run_block([_group(np.arange(40.0), "SARIMA")])
    assert (out["error"] == "too_short").all() and out["predicted"].isna().all()


def test_tree_forecast_horizons_are_prefixes():
    rng = np.random.default_rng(9)
    y = 100 + rng.normal(size=120).cumsum()
    hist = pd.DataFrame({"week_start": _dates(120), "value": y, **{c: rng.normal(size=120) for c in FEATURE_COLUMNS}})
    cal = pd.DataFrame({c: rng.integers(0, 3, size=8).astype(float) for c in FEATURE_COLUMNS})
    cal["week_start"] = _dates(8, "2021-06-07")
    p8, _ = fit_and_predict("XGBoost", ["k"], [hist], [cal])[0]
    p4, _ = fit_and_predict("XGBoost", ["k"], [hist], [cal.iloc[:4]])[0]
    assert np.allclose(p8[:4], p4)


@pytest.mark.parametrize("family", ["XGBoost (fallback)", "XGBoost"])
def test_trees_of_a_block_are_fitted_in_one_pass(family, monkeypatch):
    passes = []
    monkeypatch.setattr(runner, "fit_together", lambda models, samples: passes.append(len(models)) or fit_together(models, samples))
    rng = np.random.default_rng(12)
    series = [_group(100 + rng.normal(size=60).cumsum(), family).assign(state=f"S{k}") for k in range(5)]
    together = run_block(series)
    assert passes == [5]
    pd.testing.assert_frame_equal(together, pd.concat([run_block([g]) for g in series], ignore_index=True))


def test_tree_blocks_are_larger_than_those_of_networks(monkeypatch):
    blocks = []
    monkeypatch.setattr(runner, "run_block", lambda held, *_: blocks.append([g["model"].iloc[0] for g in held]))
    rows = pd.concat([_group(np.arange(20.0), family).assign(state=f"S{k:02}") for family in ("LSTM", "XGBoost") for k in range(32)])
    list(runner.run_sorted(iter([rows.iloc[:700], rows.iloc[700:]])))
    assert blocks == [["LSTM"] * 8] * 4 + [["XGBoost"] * 16] * 2


def test_next_window_features_match_the_short_history_rules():
    assert next_window_features([2, 4, 9]) == [9.0, 5.0, 5.0, 5.0, 0.0, 5.0, 0.0]
    ramp = list(range(1, 41))
    f = next_window_features(ramp)
    assert f[:3] == [40.0, 37.0, 28.0] and f[3] == 38.5 and f[5] == 36.5


def test_first_recursive_step_uses_the_next_step_features(spark):
    from panelcast.config import WINDOW_FEATURES
    from panelcast.operators.features import next_step_rows
    from panelcast.plans import inputs
    from tests.conftest import data_dir

    panel = inputs.weekly_panel(spark, data_dir("sf0.001"))
    expected = {r.state: [r[c] for c in WINDOW_FEATURES] for r in next_step_rows(panel).collect()}
    series = panel.toPandas().sort_values(["state", "week_start"]).groupby("state")["value"].apply(list)
    assert set(series.index) == set(expected)
    for state, values in series.items():
        assert np.allclose(next_window_features(values), expected[state], rtol=1e-9, atol=1e-6), state
