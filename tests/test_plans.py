"""Physical-plan checks: the preparation stays in the JVM and every window is partitioned."""

from __future__ import annotations

from panelcast.plans import inputs
from tests.conftest import data_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_feature_table_runs_without_python_and_without_single_partition_windows(spark, capsys):
    plan = _plan(inputs.feature_table(spark, data_dir("sf0.001")), capsys)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_ingest_scan_reads_only_needed_columns_and_pushes_filters(spark, capsys):
    plan = _plan(inputs.weekly(spark, data_dir("sf0.001")), capsys)
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas and all("category" not in line for line in read_schemas)
    assert "PushedFilters" in plan
