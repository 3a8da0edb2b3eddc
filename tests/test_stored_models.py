"""Forecasts from stored parameters, resumed training runs and partial changes of the model store."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.config import MODEL_FAMILIES
from panelcast.models.lstm import SequenceNetworks
from panelcast.operators import modeling
from panelcast.plans import reporting, training
from panelcast.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import d, weekly_series

QUICK = {"units": (6, 4), "epochs": 6}


def wave(n, seed):
    t = np.arange(n)
    return list(300 + t + 40 * np.sin(2 * np.pi * t / 52 + seed) + np.random.default_rng(seed).normal(size=n))


@pytest.fixture(scope="module")
def panel(spark):
    out = weekly_series(spark, "A", d("2020-01-06"), wave(130, 1))
    for name, n in (("B", 120), ("C", 70), ("Young", 29), ("Short", 20)):
        out = out.unionByName(weekly_series(spark, name, d("2021-01-04"), wave(n, n)))
    return out


@pytest.fixture(scope="module")
def calendar(spark):
    return read_table(spark, data_dir("sf0.001"), "holiday_calendar")


@pytest.fixture(scope="module")
def fits(spark, panel, calendar):
    return modeling.fit_families(spark, modeling.holdout_frame(panel, calendar), lstm_options=QUICK).collect()


def test_a_network_does_not_depend_on_its_block():
    def windows(n, seed):
        s = np.array(wave(n, seed)) / 500
        return np.stack([s[i:i + 13] for i in range(n - 13)]), s[13:]

    samples = [windows(n, k) for k, n in enumerate([60, 24, 90, 41])]
    together = SequenceNetworks(range(4), epochs=25, patience=2).fit(samples)
    for k, sample in enumerate(samples):
        alone = SequenceNetworks([k], epochs=25, patience=2).fit([sample])
        assert all(np.allclose(a[k], b[0], atol=1e-6) for a, b in zip(together.weights, alone.weights))
    stored = SequenceNetworks.from_params(together.params())
    last = np.stack([x[-1] for x, _ in samples])
    assert np.array_equal(stored.forecast(last, 5), together.forecast(last, 5))


@pytest.fixture(scope="module")
def small_data(spark, tmp_path_factory):
    """Three regions of the smallest sample."""
    folder = str(tmp_path_factory.mktemp("data"))
    for name in ("uploads", "holiday_calendar", "model_scores", "saved_models"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{folder}/{name}.parquet")
    rows = read_table(spark, data_dir("sf0.001"), "workbook_rows")
    largest = [r.state for r in rows.filter("state IS NOT NULL").groupBy("state").count().orderBy(F.desc("count"), "state").limit(3).collect()]
    rows.filter(F.col("state").isin(largest)).write.parquet(f"{folder}/workbook_rows.parquet")
    return folder


def test_a_training_run_that_starts_again_fits_nothing_twice(spark, small_data, monkeypatch):
    first = training.train_all_models(spark, small_data).collect()
    assert len({r.state for r in first if r.best}) == len({r.state for r in first}) > 0

    def refuse(*args, **kwargs):
        raise AssertionError("a finished series was fitted again")

    monkeypatch.setattr(modeling, "fit_families", refuse)
    assert sorted(training.train_all_models(spark, small_data).collect()) == sorted(first)
    registry = {r.state: r for r in training.train_all_models_registry(spark, small_data).collect()}
    assert {s: (r.model_used, r.mape) for s, r in registry.items()} == {r.state: (r.model, r.mape) for r in first if r.best}
    eight, four = (training.train_and_forecast(spark, small_data, h).collect() for h in (8, 4))
    assert len(eight) == 8 * len(registry)
    assert sorted(r for r in eight if r.week_number <= 4) == sorted(four)
    assert all(r.predicted >= 0 and r.mape == registry[r.state].mape for r in eight)


def test_later_values_never_change_an_earlier_fold(spark, small_data, monkeypatch):
    monkeypatch.setattr(training, "MODEL_FAMILIES", ["SARIMA", "XGBoost"])
    panel = training.inputs.weekly_panel(spark, small_data)
    before = training.rolling_backtest(spark, small_data, folds=2).collect()
    latest = F.row_number().over(training.Window.partitionBy("state").orderBy(F.col("week_start").desc())) <= 8
    changed = panel.withColumn("value", F.when(latest, F.col("value") * 3 + 1).otherwise(F.col("value")))
    monkeypatch.setattr(training.inputs, "weekly_panel", lambda *_: changed)
    after = training.rolling_backtest(spark, small_data, folds=2).collect()
    assert {r.fold for r in before} == {1, 2}
    assert sorted((r for r in before if r.fold == 2), key=repr) == sorted((r for r in after if r.fold == 2), key=repr)
    assert sorted((r for r in before if r.fold == 1), key=repr) != sorted((r for r in after if r.fold == 1), key=repr)


def test_report_shows_forecasts_of_saved_winners(spark):
    paths = {r.table: r.path for r in reporting.evaluation_report(spark, data_dir("sf0.001")).collect()}
    shown = spark.read.parquet(paths["history_with_forecast"]).filter("kind = 'forecast'")
    served = training.forecast_all_series(spark, data_dir("sf0.001"))
    assert sorted(map(tuple, shown.select("state", "week_start", "value").collect())) == sorted(
        map(tuple, served.select("state", "week_start", "predicted").collect()))


def test_backtest_scores_its_own_holdout(spark, panel, calendar, monkeypatch):
    monkeypatch.setattr(training.inputs, "weekly_panel", lambda *_: panel)
    monkeypatch.setattr(training.inputs, "calendar", lambda *_: calendar)
    rows = training.quick_backtest(spark, "", ["A", "C"]).collect()
    assert {(r.state, r.kind) for r in rows} == {(s, k) for s in "AC" for k in ("holdout", "forecast")} and len(rows) == 32
    for state in "AC":
        held = [r for r in rows if r.state == state and r.kind == "holdout"]
        assert held[0].mae == pytest.approx(np.mean([abs(r.actual - r.predicted) for r in held]), abs=0.006)
        assert all(r.actual is None and r.predicted > 0 for r in rows if r.state == state and r.kind == "forecast")
