"""Properties of the retraining and per-upload forecasting jobs on the smallest scale."""

from __future__ import annotations

from panelcast.plans import inputs, training
from panelcast.sources.tables import read_table
from tests.conftest import data_dir

SCALE = "sf0.001"


def test_refresh_without_requests_changes_nothing(spark):
    folder = data_dir(SCALE)  # no upload at this scale asks for retraining
    before = sorted(inputs.comparison(spark, folder).collect(), key=_key)
    after = sorted(training.refresh_models(spark, folder).collect(), key=_key)
    assert after == before


def _key(row):
    return (row.state, row.model)


def test_refresh_replaces_only_retrained_regions(spark):
    folder = data_dir("odd")
    before = {(r.state, r.model): r for r in inputs.comparison(spark, folder).collect()}
    after = training.refresh_models(spark, folder).collect()
    latest = max(r.run_id for r in before.values())
    new_run = [r for r in after if r.run_id == latest + 1]
    retrained = {r.state for r in new_run}
    assert retrained, "some uploads ask for retraining"
    kept = [r for r in after if r.state not in retrained]
    assert {(r.state, r.model) for r in kept} == {k for k in before if k[0] not in retrained}
    assert all(before[(r.state, r.model)] == r for r in kept)
    for state in retrained:
        assert sum(1 for r in new_run if r.state == state and r.best) == 1


def test_upload_answers_have_requested_length_or_an_error(spark):
    folder = data_dir(SCALE)
    rows = training.upload_and_forecast(spark, folder).collect()
    weeks = {r.upload_id: r.weeks for r in read_table(spark, folder, "uploads").collect()}
    assert rows
    for r in rows:
        if r.error is None:
            assert r.model_used is not None
            assert len(r.forecast) == (weeks[r.upload_id] or 8)
            assert [p.week_number for p in r.forecast] == list(range(1, len(r.forecast) + 1))
            assert all(p.predicted_sales >= 0 for p in r.forecast)
        else:
            assert r.forecast is None and r.model_used is None


def test_answers_slice_the_forecast_to_each_request(spark):
    rows = training.answer_forecast_requests(spark, data_dir(SCALE)).collect()
    assert len(rows) == read_table(spark, data_dir(SCALE), "forecast_requests").count()
    ok = [r for r in rows if r.error is None]
    assert ok and all(len(r.forecast) == r.weeks_used for r in ok)
    assert all(r.status != "ok" or r.error in (None, "no_forecast") for r in rows)
    assert {r.error for r in rows if r.status != "ok"} <= {"bad_weeks", "not_found"}
