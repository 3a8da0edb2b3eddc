"""The tournament on a small panel: winners, registry parameters and resuming."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import modeling
from panelcast.plans import training
from panelcast.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import d, weekly_series


@pytest.fixture(scope="module")
def small_panel(spark):
    t = np.arange(120)
    seasonal = 200 + 50 * np.sin(2 * np.pi * t / 52)
    parts = [weekly_series(spark, "Seasonal", d("2020-01-06"), list(seasonal)),
             weekly_series(spark, "Ramp", d("2020-01-06"), list(100 + 3.0 * t)),
             weekly_series(spark, "Short", d("2020-01-06"), [5.0] * 20)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_tournament_scores_and_resumes_without_refitting(spark, small_panel, tmp_path, monkeypatch):
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    work = str(tmp_path / "train")
    families = ["SARIMA", "Prophet", "XGBoost"]
    first = training.run_training(spark, small_panel, cal, work, families=families, n_buckets=2)
    comp = first.comparison.collect()
    assert {r.state for r in comp} == {"Seasonal", "Ramp"}
    assert len(comp) == 6
    winners = {r.state for r in comp if r.best}
    assert winners == {"Seasonal", "Ramp"}
    assert all(r.error is None for r in comp)
    reg = first.registry.collect()
    assert all(r.params for r in reg)
    assert [r.state for r in first.skipped.collect()] == ["Short"]

    def refuse(*args, **kwargs):
        raise AssertionError("a committed bucket was fitted again")
    monkeypatch.setattr(modeling, "fit_families", refuse)
    again = training.run_training(spark, small_panel, cal, work, families=families, n_buckets=2)
    assert sorted(again.comparison.collect(), key=_by_key) == sorted(comp, key=_by_key)


def _by_key(row):
    return (row.state, row.model)


def test_ramp_is_forecast_close_by_trend_families(spark, small_panel):
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    frame = modeling.holdout_frame(small_panel.filter(F.col("state") == "Ramp"), cal)
    preds = modeling.fit_families(spark, frame, ["SARIMA", "Prophet"]).collect()
    for r in preds:
        assert abs(r.predicted - r.actual) / r.actual < 0.02, (r.model, r.step, r.predicted, r.actual)


def test_only_unservable_series_fall_back_and_say_why(spark):
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    t = np.arange(80)
    panel = (weekly_series(spark, "Good", d("2021-01-04"), list(100 + t * 1.0))
             .unionByName(weekly_series(spark, "Short", d("2021-01-04"), list(50 + t[:40] * 0.5)))
             .unionByName(weekly_series(spark, "Odd", d("2021-01-04"), list(80 + t * 0.2))))
    # made-up registry rows: one good entry, one family the series is too short for, one unknown family
    registry = spark.createDataFrame(
        [("Good", "XGBoost", 1.0, 2.0, 3.0), ("Short", "SARIMA", 1.0, 2.0, 3.0), ("Odd", "Mystery", 1.0, 2.0, 3.0)],
        "state string, model_used string, mae double, rmse double, mape double")
    served = training.serve_registered(spark, panel, cal, registry, h=4)
    rows = served.forecasts.collect()
    assert len(rows) == 12 and all(r.predicted is not None and r.predicted >= 0 for r in rows)
    reasons = {r.state: (r.model_used, r.fallback_reason) for r in served.fallbacks.collect()}
    assert reasons == {"Short": ("XGBoost (fallback)", "too_short"),
                       "Odd": ("XGBoost (fallback)", "unknown_model:Mystery")}
    good = [r for r in rows if r.state == "Good"]
    assert {r.model_used for r in good} == {"XGBoost"} and {r.mape for r in good} == {3.0}


def test_what_a_stopped_attempt_left_is_refitted(spark, small_panel, tmp_path):
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    work = tmp_path / "stopped"
    for b in range(2):  # a folder of fits without its record, and a record that was never written
        (work / "fits" / f"{b}-stopped").mkdir(parents=True)
        (work / "finished" / f"{b}-stopped").mkdir(parents=True)
    out = training.run_training(spark, small_panel, cal, str(work), families=["Prophet"], n_buckets=2)
    assert {r.state for r in out.comparison.collect()} == {"Seasonal", "Ramp"}
