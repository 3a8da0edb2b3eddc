"""How ingested rows are stored: in one folder, so that no task has to sort its rows before it writes them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from panelcast.sources.tables import SCHEMAS
from panelcast.streaming.jobs import read_ingest_output, start_ingest_stream


@pytest.fixture
def uploaded(spark, tmp_path) -> str:
    # made-up sales rows for the test
    rows = [("Lake", "2021-03-08", "12.5", "Dry", 1), ("Lake", "never", "3", "Dry", 1), ("Lake", "2021-03-08", "4", None, 2)]
    uploads = [(1, "a.xlsx", dt.datetime(2021, 4, 1), None, False), (2, "b.csv", dt.datetime(2021, 4, 2), 8, False)]
    spark.createDataFrame(rows, SCHEMAS["workbook_rows"]).write.parquet(f"{tmp_path}/workbook_rows.parquet")
    spark.createDataFrame(uploads, SCHEMAS["uploads"]).write.parquet(f"{tmp_path}/uploads.parquet")
    return str(tmp_path)


def folders_below(path: str) -> list[str]:
    return [name for _, names, _ in os.walk(path) for name in names]


def test_streamed_rows_are_written_without_folders_by_outcome(spark, uploaded):
    out = f"{uploaded}/streamed"
    uploads = spark.read.parquet(f"{uploaded}/uploads.parquet")
    start_ingest_stream(spark, f"{uploaded}/workbook_rows.parquet", lambda: uploads, out, f"{uploaded}/progress").awaitTermination()
    found = read_ingest_output(spark, out)
    assert found.observations.count() == 1 and found.quarantine.count() == 2
    assert {name.split("=")[0] for name in folders_below(out)} == {"batch_id", "attempt"}
