"""Worked examples of the preparation, feature, scoring and report rules on tiny inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.parsing import parse_sale_date, parse_total
from panelcast.operators import features, panel, reports, scoring, splits
from panelcast.sources.tables import read_table
from tests.conftest import data_dir
from tests.frames import d, observations, weekly_series


def test_sale_dates_parse_strictly_and_day_first(spark):
    texts = ["2024-01-05", "05-01-2024", "5-1-2024", "31-02-2024", "junk", " 2024-01-05 00:00:00 ",
             "2024-1-5", "", None, "2024-13-01", "1-13-2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_sale_date(F.col("t"))).collect()]
    jan5 = dt.date(2024, 1, 5)
    assert got == [jan5, jan5, jan5, None, None, jan5, None, None, None, None, None]


def test_totals_parse_plain_numbers_only(spark):
    texts = ["12.5", "-3", "0", "1,234", "NaN", "12d", " 7 ", "1e3", "inf", "", None, "+", "1.5E-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_total(F.col("t"))).collect()]
    assert got == [12.5, -3.0, 0.0, None, None, None, 7.0, 1000.0, None, None, None, None, 0.015]


def test_gaps_are_filled_forward_on_mondays(spark):
    obs = observations(spark, [("A", d("2024-01-01"), 10), ("A", d("2024-01-07"), 5),
                               ("A", d("2024-01-08"), 20), ("A", d("2024-01-29"), 40)])
    rows = panel.weekly_panel(panel.weekly_totals(obs)).orderBy("week_start").collect()
    assert [r.week_start for r in rows] == [d("2024-01-01"), d("2024-01-08"), d("2024-01-15"),
                                           d("2024-01-22"), d("2024-01-29")]
    assert [r.value for r in rows] == [15, 20, 20, 20, 40]
    assert [r.is_filled for r in rows] == [False, False, True, True, False]


def test_fortnightly_series_keeps_its_cadence(spark):
    obs = observations(spark, [("F", d("2024-01-01"), 1), ("F", d("2024-01-15"), 2), ("F", d("2024-01-29"), 3),
                               ("T", d("2024-01-01"), 1), ("T", d("2024-01-15"), 2)])
    weekly = panel.weekly_totals(obs)
    cadence = {r.state: r.step_days for r in panel.infer_cadence(weekly).collect()}
    assert cadence == {"F": 14, "T": 7}
    counts = {r.state: r["count"] for r in panel.weekly_panel(weekly).groupBy("state").count().collect()}
    assert counts == {"F": 3, "T": 3}


@pytest.fixture
def ramp(spark):
    return weekly_series(spark, "R", d("2024-01-01"), list(range(1, 41)))


def test_ramp_features_at_row_14(spark, ramp):
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    row = features.feature_table(ramp, cal).filter(F.col("week_start") == d("2024-04-01")).first()
    assert (row.lag_1, row.lag_4, row.lag_13) == (13, 10, 1)
    assert (row.roll_mean_4, row.roll_mean_8) == (11.5, 9.5)
    assert math.isclose(row.roll_std_4, 1.290994, abs_tol=1e-6)
    assert math.isclose(row.roll_std_8, 2.449490, abs_tol=1e-6)
    assert row.week_of_year == 14 and row.day_of_week == 0


def test_ramp_split_windows_and_imputation(spark, ramp):
    split = splits.holdout_split(ramp)
    assert split.filter(~F.col("is_holdout")).count() == 32
    assert features.sequence_windows(split).count() == 19
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    featured = features.with_holdout(features.feature_table(ramp, cal))
    first = d("2024-01-01")
    train = features.impute_features(featured, "train").filter(F.col("week_start") == first).first()
    everything = features.impute_features(featured, "all").filter(F.col("week_start") == first).first()
    assert train.lag_1 == 16 and everything.lag_1 == 20


def test_ramp_next_step(spark, ramp):
    row = features.next_step_rows(ramp).first()
    assert row.week_start == d("2024-10-07") and row.forecast_date == d("2024-10-13")
    assert (row.lag_1, row.lag_4, row.lag_13) == (40, 37, 28)
    assert (row.roll_mean_4, row.roll_mean_8) == (38.5, 36.5)


def test_short_history_next_step(spark):
    row = features.next_step_rows(weekly_series(spark, "S", d("2024-01-01"), [2, 4, 9])).first()
    assert (row.lag_1, row.lag_4, row.lag_13) == (9, 5, 5)
    assert (row.roll_mean_4, row.roll_mean_8, row.roll_std_4, row.roll_std_8) == (5, 5, 0, 0)


def test_eligibility_gates(spark):
    panels = [weekly_series(spark, f"L{n}", d("2020-01-06"), [1.0] * n) for n in (27, 28, 30, 31)]
    allp = panels[0].unionByName(panels[1]).unionByName(panels[2]).unionByName(panels[3])
    got = {r.state: (r.eligible, r.sequence_eligible) for r in splits.eligible_series(allp).collect()}
    assert got == {"L27": (False, False), "L28": (True, False), "L30": (True, False), "L31": (True, True)}


def test_metrics_and_all_zero_guard(spark):
    preds = spark.createDataFrame(
        [("A", "m", 1, None, 100.0, 110.0), ("A", "m", 2, None, 0.0, 10.0), ("A", "m", 3, None, 200.0, 170.0),
         ("Z", "m", 1, None, 0.0, 5.0), ("Z", "m", 2, None, 0.0, 0.0)],
        "state string, model string, step int, week_start date, actual double, predicted double")
    got = {r.state: (r.mae, r.rmse, r.mape) for r in scoring.holdout_metrics(preds).collect()}
    assert got["A"] == (16.67, 19.15, 12.5)
    assert got["Z"][2] == 999.0


def test_rounded_tie_goes_to_family_order(spark):
    metrics = spark.createDataFrame([("A", "LSTM", 5.001), ("A", "SARIMA", 5.004)],
                                    "state string, model string, mape double")
    best = scoring.select_best_model(metrics).filter("best").first()
    assert best.model == "SARIMA"


def test_observed_and_new_holidays(spark):
    cal = read_table(spark, data_dir("sf0.001"), "holiday_calendar")
    weeks = ["2021-06-28", "2021-07-05", "2021-07-12", "2020-06-15", "2021-06-14"]
    p = spark.createDataFrame([("H", d(w), 1.0, False) for w in weeks],
                              "state string, week_start date, value double, is_filled boolean")
    got = {str(r.week_start): r.holiday_flag for r in features.holiday_weeks(p, cal).collect()}
    assert got == {"2021-06-28": 1, "2021-07-05": 1, "2021-07-12": 0, "2020-06-15": 0, "2021-06-14": 1}


def test_iso_week_boundaries(spark):
    from panelcast.functions.calendar import calendar_features
    df = spark.createDataFrame([(d("2020-12-28"),), (d("2019-12-30"),)], "w date")
    rows = df.select(*calendar_features(F.col("w"))).collect()
    assert [(r.week_of_year, r.month) for r in rows] == [(53, 12), (1, 12)]


def test_skipped_year_gives_null_growth(spark):
    rows = [("A", d("2020-01-06"), 100.0), ("A", d("2021-01-04"), 150.0), ("A", d("2022-01-03"), 120.0),
            ("B", d("2020-01-06"), 100.0), ("B", d("2022-01-03"), 200.0)]
    p = spark.createDataFrame([(s, w, v, False) for s, w, v in rows],
                              "state string, week_start date, value double, is_filled boolean")
    got = {(r.state, r.year): r.growth_pct for r in reports.yoy_growth(p).collect()}
    assert got[("A", 2021)] == 50.0 and got[("A", 2022)] == -20.0
    assert got[("B", 2021)] is None and got[("B", 2022)] is None


def test_error_by_step_matches_a_direct_computation(spark):
    import pandas as pd
    # made-up holdout predictions, including a zero actual and a failed fit
    rows = [("A", "m1", 1, 100.0, 90.0), ("B", "m1", 1, 0.0, 5.0), ("C", "m1", 1, 50.0, None),
            ("A", "m1", 2, 200.0, 260.0), ("B", "m1", 2, 40.0, 30.0), ("A", "m2", 1, 10.0, 10.0)]
    df = spark.createDataFrame([(s, m, st, None, a, p) for s, m, st, a, p in rows],
                               "state string, model string, step int, week_start date, actual double, predicted double")
    got = {(r.model, r.step): r for r in scoring.error_by_step(df).collect()}
    frame = pd.DataFrame(rows, columns=["state", "model", "step", "actual", "predicted"])
    for (model, step), g in frame.groupby(["model", "step"]):
        ok = g.dropna(subset=["predicted"])
        err = (ok["actual"] - ok["predicted"]).abs()
        nz = ok["actual"] != 0
        r = got[(model, step)]
        assert r.n_series == len(ok) and r.n_failed == len(g) - len(ok)
        assert r.mae == round(err.mean() + 1e-12, 2)
        expected_mape = round(100 * (err[nz] / ok["actual"][nz].abs()).mean() + 1e-12, 2) if nz.any() else None
        assert r.mape == expected_mape


def test_select_series_matches_exactly_and_reports_missing_keys(spark):
    p = (weekly_series(spark, "North Bay", d("2024-01-01"), [1.0, 2.0])
         .unionByName(weekly_series(spark, "north bay", d("2024-01-01"), [3.0])))
    sel = splits.select_series(spark, p, ["North Bay", "North Bay", "NORTH BAY", "Nowhere"])
    assert sorted(r.value for r in sel.rows.collect()) == [1.0, 2.0]
    assert sorted(r.state for r in sel.missing_keys.collect()) == ["NORTH BAY", "Nowhere"]


def test_match_models_pairs_exact_keys_and_lists_registered_keys_without_data(spark):
    from panelcast.operators import registry
    p = (weekly_series(spark, "A", d("2024-01-01"), [1.0])
         .unionByName(weekly_series(spark, "B ", d("2024-01-01"), [1.0])))
    reg = spark.createDataFrame([("A", "LSTM"), ("B", "SARIMA")], "state string, model_used string")
    out = registry.match_models(p, reg)
    assert {(r.state, r.model_used, r.status) for r in out.matches.collect()} == {("A", "LSTM", "ok"),
                                                                                ("B ", None, "no_model")}
    assert [r.state for r in out.registered_without_data.collect()] == ["B"]


def test_shorter_horizons_are_prefixes(spark):
    from panelcast.operators.serving import future_dates
    p = weekly_series(spark, "A", d("2024-01-01"), [1.0, 2.0, 3.0])
    four = {(r.week_number, r.week_start) for r in future_dates(p, 4).collect()}
    eight = {(r.week_number, r.week_start) for r in future_dates(p, 8).collect()}
    assert four == {x for x in eight if x[0] <= 4} and len(eight) == 8


def test_log_histogram_of_constant_values_uses_bin_one(spark):
    p = weekly_series(spark, "C", d("2024-01-01"), [5.0, 5.0, 5.0, -1.0, -3.0])
    rows = sorted(reports.log_histogram(spark, p).collect(), key=lambda r: r.bin)
    lo = math.log1p(5.0)
    assert len(rows) == 60 and rows[0].n == 3 and all(r.n == 0 for r in rows[1:])
    assert all(math.isclose(r.lower, lo) and math.isclose(r.upper, lo) for r in rows)


def test_log_histogram_puts_the_maximum_in_the_last_bin(spark):
    p = weekly_series(spark, "R", d("2024-01-01"), [0.0, 10.0, 100.0, 1000.0])
    rows = {r.bin: r for r in reports.log_histogram(spark, p).collect()}
    assert sum(r.n for r in rows.values()) == 4 and rows[1].n == 1 and rows[60].n == 1
    assert math.isclose(rows[60].upper, math.log1p(1000.0))


def test_request_paths_resolve_by_the_slug_rules(spark):
    import datetime as dt2
    from panelcast.operators import registry
    keys = spark.createDataFrame([("Lake Ostsel 000003",), ("lake-ostsel 000003",), ("Ûpper Vale",)], "state string")
    t = dt2.datetime(2023, 1, 1)
    # made-up request log entries covering each rule
    reqs = [(1, t, "lake-ostsel-000003", None), (2, t, "LAKE-OSTSEL-000003", 4), (3, t, " lake-ostsel-000003", None),
            (4, t, "lake-ostsel-000003/", None), (5, t, None, None), (6, t, "", None),
            (7, t, "lake-ostsel-000003", 27), (8, t, "ûpper-vale", 0), (9, t, "ûpper-vale", 26)]
    df = spark.createDataFrame(reqs, "request_id bigint, received_at timestamp_ntz, state_path string, weeks int")
    got = {r.request_id: (r.state, r.weeks_used, r.status) for r in registry.resolve_requests(df, keys).collect()}
    smallest = "Lake Ostsel 000003"
    assert got == {1: (smallest, 8, "ok"), 2: (smallest, 4, "ok"), 3: (None, 8, "not_found"),
                   4: (None, 8, "not_found"), 5: (None, 8, "not_found"), 6: (None, 8, "not_found"),
                   7: (None, 27, "bad_weeks"), 8: (None, 0, "bad_weeks"), 9: ("Ûpper Vale", 26, "ok")}


def test_registry_rules_for_runs_copies_and_winners(spark):
    import datetime as dt2
    from panelcast.operators import registry
    t1, t2 = dt2.datetime(2022, 1, 1), dt2.datetime(2023, 1, 1)
    # made-up comparison rows of several training runs
    rows = [
        ("A", "SARIMA", True, 1.0, 1.0, 10.0, 1, t1),       # older run of A
        ("A", "LSTM", False, 1.0, 1.0, 5.0, 2, t2),         # latest run of A: no row flagged best
        ("A", "XGBoost", False, 1.0, 1.0, 5.0, 2, t2),
        ("A", "XGBoost", False, 1.0, 1.0, 5.0, 2, t2),      # an exact copy
        ("B", "Prophet", True, 1.0, 1.0, 8.0, 3, t2),       # same time, larger run id wins
        ("B", "LSTM", True, 1.0, 1.0, 7.0, 3, t2),          # several flagged best
        ("B", "SARIMA", True, 1.0, 1.0, 1.0, 2, t2),
    ]
    scores = spark.createDataFrame(rows, "state string, model string, best boolean, mae double, rmse double, "
                                         "mape double, run_id bigint, trained_at timestamp_ntz")
    comparison = registry.current_comparison(scores)
    assert sorted((r.state, r.model, r.run_id) for r in comparison.collect()) == [
        ("A", "LSTM", 2), ("A", "XGBoost", 2), ("B", "LSTM", 3), ("B", "Prophet", 3)]
    winners = {r.state: r.model_used for r in registry.current_registry(comparison).collect()}
    assert winners == {"A": "XGBoost", "B": "LSTM"}


def test_upload_quality_counts_empty_and_rejected_uploads(spark):
    import datetime as dt2
    from panelcast.operators import ingest
    t = dt2.datetime(2023, 1, 1)
    uploads = spark.createDataFrame(
        [(1, "a.xlsx", t, None, False), (2, "b.XLSX", t, None, False), (3, "c.xls", t, 30, False), (4, "d.xls", t, 26, True)],
        "upload_id bigint, file_name string, uploaded_at timestamp_ntz, weeks int, retrain boolean")
    # made-up workbook rows: good, bad date, bad total, missing region, and a row of an unknown upload
    rows = spark.createDataFrame(
        [("X", "2024-01-05", "1", None, 1), ("X", "31-02-2024", "1", None, 1), ("X", "2024-01-05", "1,0", None, 1),
         (None, "2024-01-05", "1", None, 1), ("X", "2024-01-05", "1", None, 2), ("X", "2024-01-05", "1", None, 3),
         ("X", "2024-01-05", "1", None, 9)],
        "state string, sale_date string, total string, category string, upload_id bigint")
    got = {r.upload_id: (r.accepted, r.rows_read, r.rows_kept, r.rows_dropped)
           for r in ingest.upload_quality(rows, uploads).collect()}
    assert got == {1: (True, 4, 1, 3), 2: (False, 1, 0, 1), 3: (False, 1, 0, 1), 4: (True, 0, 0, 0)}
    reasons = sorted(r.reason for r in ingest.quarantined_rows(ingest.classify_rows(rows, uploads)).collect())
    assert reasons == ["bad_date", "bad_total", "missing_state", "rejected_upload", "rejected_upload",
                       "rejected_upload"]


def test_minmax_scale_rules(spark):
    flat = weekly_series(spark, "Flat", d("2024-01-01"), [4.0] * 10 + [9.0, 1.0])
    tiny = weekly_series(spark, "Tiny", d("2024-01-01"), [1.0, 2.0, 3.0])
    ramp = weekly_series(spark, "Ramp", d("2024-01-01"), [float(v) for v in range(20)])
    scaled = features.minmax_scale(splits.holdout_split(flat.unionByName(tiny).unionByName(ramp))).collect()
    assert {r.state for r in scaled} == {"Flat", "Ramp"}
    for r in scaled:
        assert math.isclose(r.scaled * r.train_range + r.train_min, r.value)
        if r.state == "Flat":
            assert r.train_range == 1.0 and r.train_min == 4.0
    assert max(r.scaled for r in scaled if r.state == "Ramp") > 1.0
