"""Jobs that look keys up also write the keys that they did not find."""

import pytest

from panelcast.plans import evaluation, inputs, panel
from tests.conftest import data_dir


@pytest.fixture(autouse=True)
def own_folder(monkeypatch, scratch):
    """Each test reads only what its own job wrote."""
    for jobs in (panel, evaluation):
        monkeypatch.setattr(jobs, "new_run_dir", lambda spark, job: f"{scratch}/{job}")


def written(spark, path):
    return {r.state for r in spark.read.parquet(path).collect()}


def test_requested_keys_without_rows_are_written(spark, scratch):
    known = inputs.weekly_panel(spark, data_dir("sf0.001")).select("state").first()[0]
    rows = panel.select_series(spark, data_dir("sf0.001"), [known, "Nowhere at all"])
    assert {r.state for r in rows.collect()} == {known}
    assert written(spark, f"{scratch}/select-series/missing_keys") == {"Nowhere at all"}


def test_registered_keys_without_data_are_written(spark, scratch):
    matches = evaluation.match_models(spark, data_dir("sf0.01"))
    registered = {r.state for r in inputs.model_registry(spark, data_dir("sf0.01")).collect()}
    assert written(spark, f"{scratch}/match-models/registered_without_data") == registered - {r.state for r in matches.collect()}
