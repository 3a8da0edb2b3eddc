"""Sums keep tiny amounts, survive huge ones and do not depend on row order."""

import pytest

from panelcast.functions.numeric import exact_sum
from panelcast.operators.registry import current_comparison
from pyspark.sql import functions as F


def test_sums_of_tiny_huge_and_missing_amounts(spark):
    rows = [("tiny", 1e-11), ("tiny", None), ("huge", 1e30), ("huge", 5.25), ("cents", 0.1), ("cents", 0.2), ("none", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    found = {r.k: r.s for r in df.groupBy("k").agg(exact_sum(F.col("x")).alias("s")).collect()}
    assert found["tiny"] == pytest.approx(1e-11, rel=1e-12, abs=0)
    assert found["huge"] == pytest.approx(1e30) and found["cents"] == pytest.approx(0.3, abs=1e-15)
    assert found["none"] is None


def test_a_run_stamped_at_several_times_keeps_all_its_rows(spark):
    scores = spark.sql("""SELECT * FROM VALUES
        ('A', 'SARIMA', true, 1D, 1D, 1D, 2L, timestamp_ntz'2024-01-02 00:00:00'),
        ('A', 'LSTM', false, 2D, 2D, 2D, 2L, timestamp_ntz'2024-01-02 00:05:00'),
        ('A', 'Prophet', true, 3D, 3D, 3D, 1L, timestamp_ntz'2024-01-01 00:00:00')
        AS t(state, model, best, mae, rmse, mape, run_id, trained_at)""")
    assert {r.model for r in current_comparison(scores).collect()} == {"SARIMA", "LSTM"}
