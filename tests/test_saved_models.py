"""Saved models are checked and served by their parameters alone. All models and sales are made up for the tests."""

import math
from datetime import date, datetime, timedelta

import pytest

from panelcast.operators import ingest, saved_models as ops

MODEL_SCHEMA = ("state string, model string, saved_at timestamp_ntz, train_end date, coefficients array<double>, "
                "trees array<struct<features: array<string>, splits: array<double>, leaves: array<double>>>")
MONDAY = date(2022, 1, 3)
STUMP = (["lag_1"], [100.0], [1.0, 2.0])


def panel_of(spark, series):
    rows = [(state, MONDAY + timedelta(weeks=i), None if v is None else float(v))
            for state, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "state string, week_start date, value double")


def model(state, family, coefficients, trees=None, train_end=MONDAY, saved_at=datetime(2022, 6, 1)):
    return state, family, saved_at, train_end, coefficients, trees


def points(frame):
    rows = sorted(frame.collect(), key=lambda r: (r.state, r.week_number))
    return {r.state: [x.predicted for x in rows if x.state == r.state] for r in rows}


def served(spark, models, series):
    return ops.with_history(spark.createDataFrame(models, MODEL_SCHEMA), panel_of(spark, series))


def test_status_names_the_first_fault(spark):
    series = {"long": range(60), "short": range(12)}
    cases = [
        (model("long", "SARIMA", [0.1] * 4), "ok"), (model("short", "SARIMA", [0.1] * 4), "too_short"),
        (model("none", "SARIMA", [0.1] * 4), "no_data"), (model("long", "sarima", [0.1] * 4), "unknown_model"),
        (model("none", "Prophet", None), "damaged"), (model("none", "LSTM", [0.1] * 156), "damaged"),
        (model("short", "LSTM", [0.1] * 157), "too_short"), (model("short", "Prophet", [0.1] * 21 + [None]), "damaged"),
        (model("long", "Prophet", [0.1] * 21 + [float("inf")]), "damaged"), (model("long", "LSTM", [math.nan] * 157), "damaged"),
        (model("short", "XGBoost", [1.0], [STUMP]), "ok"), (model("long", "XGBoost", [1.0], []), "damaged"),
        (model("none", "XGBoost", [1.0]), "damaged"), (model("LONG", "XGBoost", [1.0], [STUMP, None]), "damaged"),
        (model("LONG", "XGBoost", [2.0], [(["lag_2"], [1.0], [1.0, 2.0])]), "damaged"),
        (model("LONG", "XGBoost", [3.0], [(["lag_1"], [1.0], [1.0])]), "damaged"),
        (model("LONG", "XGBoost", [4.0], [(["lag_1"], None, [1.0, 2.0])]), "damaged"),
        (model("long", "XGBoost", [5.0], [([], [], [7.0])]), "ok"),
    ]
    found = served(spark, [m for m, _ in cases], series).collect()
    got = sorted((r.state, r.model, str(r.coefficients), str(r.trees and len(r.trees)), r.status) for r in found)
    assert got == sorted((m[0], m[1], str(m[4]), str(m[5] and len(m[5])), status) for m, status in cases)


def test_arima_without_terms_repeats_last_years_changes(spark):
    values = [100 + 3 * i + (i % 52) ** 2 for i in range(60)]
    got = points(ops.serve_arima(served(spark, [model("a", "SARIMA", [0.0] * 4)], {"a": values}), 4))["a"]
    for k in range(60, 64):
        values.append(values[k - 1] + values[k - 52] - values[k - 53])
    assert got == pytest.approx(values[60:])


def test_arima_carries_errors_and_differences_forward(spark):
    values = [0.0] * 59 + [10.0]  # the last difference and error are 10
    got = points(ops.serve_arima(served(spark, [model("a", "SARIMA", [0.5, 0.2, 0.0, 0.0])], {"a": values}), 2))["a"]
    assert got == pytest.approx([10 + 7.0, 10 + 7.0 + 3.5])


def test_trend_depends_on_dates_only(spark):
    wave = [0.0] * 20
    wave[3] = 0.5  # sine of the second harmonic
    got = points(ops.serve_trend(served(spark, [model("a", "Prophet", [10.0, 1.0] + wave)], {"a": [5, None, 7]}), 2))["a"]
    expected = [(10 + t) * (1 + 0.5 * math.sin(2 * 2 * math.pi * t / 365.25)) for t in (21, 28)]
    assert got == pytest.approx(expected, abs=0.005)


def test_trees_take_their_own_predictions_as_history(spark):
    calendar = spark.createDataFrame([(date(2022, 1, 25),)], "holiday_date date")
    lags = ["lag_1", "holiday_flag", "lag_1"], [100.0, 0.5, 1e9], [5.0, 50.0, 500.0, 5000.0]
    models = served(spark, [model("a", "XGBoost", [1.0], [lags])], {"a": [90, 95, 200]})
    # 200 is not below 100: right, then below 1e9: leaf 3. 501 likewise.
    assert points(ops.serve_trees(models, calendar, 2))["a"] == [501.0, 501.0]
    low = served(spark, [model("a", "XGBoost", [1.0], [lags])], {"a": [90, 95, 20]})
    # The first future week has the holiday.
    assert points(ops.serve_trees(low, calendar, 3))["a"] == [51.0, 6.0, 6.0]


def _network(c, window, h):
    """One network by plain loops."""
    low, scale, at = c[0], c[1] or 1.0, 2
    layers, inputs = [], 1
    for units in (4, 2):
        layer = []
        for _ in range(4):
            gate = []
            for _ in range(units):
                gate.append(c[at:at + inputs + units + 1])
                at += inputs + units + 1
            layer.append(gate)
        layers.append(layer)
        inputs = units
    series, out = [(v - low) / scale for v in window], []
    logistic = lambda x: 1 / (1 + math.exp(-x))
    for _ in range(h):
        state = [([0.0] * units, [0.0] * units) for units in (4, 2)]
        for value in series[-13:]:
            x = [value]
            for k, gates in enumerate(layers):
                outputs, cells = state[k]
                i, f, g, o = [[sum(a * b for a, b in zip(w, x + outputs + [1.0])) for w in gate] for gate in gates]
                cells = [logistic(f[u]) * cells[u] + logistic(i[u]) * math.tanh(g[u]) for u in range(len(cells))]
                x = [logistic(o[u]) * math.tanh(cells[u]) for u in range(len(cells))]
                state[k] = x, cells
        series.append(sum(a * b for a, b in zip(c[at:], x + [1.0])))
        out.append(max(0.0, series[-1] * scale + low))
    return out


def test_networks_roll_their_window_forward(spark):
    weights = {s: [50.0, scale] + [math.sin(k * (i + 2)) for i in range(155)] for k, (s, scale) in
               enumerate({"a": 40.0, "b": 0.0, "c": 900.0}.items(), 1)}
    series = {"a": [50 + i for i in range(13)], "b": [50] * 20, "c": [40 * i for i in range(30)]}
    got = points(ops.serve_network(served(spark, [model(s, "LSTM", w) for s, w in weights.items()], series), 8))
    for s, w in weights.items():
        assert got[s] == pytest.approx(_network(w, series[s][-13:], 8), abs=0.0051)


def test_monitor_sees_only_weeks_before_saving(spark):
    calendar = spark.createDataFrame([], "holiday_date date")
    level = [10.0] + [0.0] * 21
    saved = spark.createDataFrame([model("a", "Prophet", level, saved_at=datetime(2022, 1, 17, 5)),
                                   model("b", "Prophet", level, saved_at=datetime(2022, 1, 9)),
                                   model("c", "SARIMA", level[:4])], MODEL_SCHEMA)
    registry = spark.createDataFrame([("a", "Prophet", 3.0), ("b", "Prophet", 4.0), ("c", "Prophet", 5.0)],
                                     "state string, model_used string, mape double")
    panel = panel_of(spark, {"a": [1, 2, 8, 20], "b": [1, 2], "c": [1]})
    got = {r.state: tuple(r)[1:] for r in ops.monitor(registry, saved, panel, calendar).collect()}
    assert got == {"a": ("Prophet", "ok", 2, 6.0, 37.5, 3.0), "b": ("Prophet", "no_data", 0, None, None, 4.0)}


def test_resent_uploads_have_the_same_set_of_rows(spark):
    rows = [(1, "x", None), (1, "y", "2"), (2, "y", "2"), (2, "x", None), (2, "x", None), (3, None, "x"), (3, "y", "2"),
            (4, "y", "2"), (4, "x", None), (9, "x", None)]
    table = spark.createDataFrame([(u, s, t, "5", None) for u, s, t in rows],
                                  "upload_id bigint, state string, sale_date string, total string, category string")
    uploads = spark.createDataFrame([(i, f"{i}.xlsx", datetime(2022, 1, 10 - i)) for i in range(1, 7)],
                                    "upload_id bigint, file_name string, uploaded_at timestamp_ntz")
    got = {r.upload_id: (r.original_id, r.n_rows) for r in ingest.resent_uploads(table, uploads).collect()}
    assert got == {1: (4, 2), 2: (4, 3), 3: (None, 2), 4: (None, 2), 5: (None, 0), 6: (None, 0)}
