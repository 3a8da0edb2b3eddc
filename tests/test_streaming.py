"""Streaming jobs survive a stop and restart without losing or repeating rows."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from panelcast.operators import panel as panel_ops
from panelcast.operators import registry as reg_ops
from panelcast.plans import evaluation, inputs
from panelcast.sources.tables import read_table
from panelcast.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

FOLDER = "odd"


def _split_source(spark, name, folder, parts=4):
    """Copy one input table into several files so a stream sees several batches."""
    df = read_table(spark, data_dir(FOLDER), name)
    df.repartition(parts).write.parquet(folder)


def _stop_after_first_batch(query, timeout=120):
    start = time.time()
    while time.time() - start < timeout:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.stop()


@pytest.fixture(scope="module")
def uploads(spark):
    return read_table(spark, data_dir(FOLDER), "uploads")


def test_ingest_stream_restart_gives_batch_result(spark, uploads, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _split_source(spark, "workbook_rows", src)
    first = jobs.start_ingest_stream(spark, src, lambda: uploads, out, ck, trigger={"processingTime": "1 second"},
                                     max_files=1)
    _stop_after_first_batch(first)
    jobs.start_ingest_stream(spark, src, lambda: uploads, out, ck, max_files=1).awaitTermination()
    got = jobs.read_ingest_output(spark, out)
    batch = inputs.observations(spark, data_dir(FOLDER))
    assert_same_rows(rows_of_spark(got.observations), rows_of_spark(batch), "stream ingest")
    n_rows = read_table(spark, data_dir(FOLDER), "workbook_rows").count()
    assert got.observations.count() + got.quarantine.count() == n_rows


def test_weekly_totals_stream_restart_gives_batch_result(spark, uploads, tmp_path):
    src, changes, ck = str(tmp_path / "src"), str(tmp_path / "changes"), str(tmp_path / "ck")
    _split_source(spark, "workbook_rows", src)
    first = jobs.start_weekly_totals_stream(spark, src, lambda: uploads, changes, ck,
                                            trigger={"processingTime": "1 second"}, max_files=1)
    _stop_after_first_batch(first)
    jobs.start_weekly_totals_stream(spark, src, lambda: uploads, changes, ck, max_files=1).awaitTermination()
    got = jobs.current_totals(spark, changes)
    expected = panel_ops.weekly_totals(inputs.observations(spark, data_dir(FOLDER)))
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), "stream weekly totals")


def test_resolve_stream_restart_gives_batch_result(spark, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    _split_source(spark, "forecast_requests", src)
    keys = reg_ops.servable_keys(inputs.weekly_panel(spark, data_dir(FOLDER)),
                                 inputs.model_registry(spark, data_dir(FOLDER)))
    first = jobs.start_resolve_stream(spark, src, keys, out, ck, trigger={"processingTime": "1 second"},
                                      max_files=1)
    _stop_after_first_batch(first)
    jobs.start_resolve_stream(spark, src, keys, out, ck, max_files=1).awaitTermination()
    got = spark.read.schema(jobs.RESOLVED_SCHEMA).parquet(out)
    expected = evaluation.resolve_forecast_requests(spark, data_dir(FOLDER))
    assert got.select("request_id").distinct().count() == got.count()
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected), "stream requests")
    assert got.filter(F.col("status") == "ok").count() > 0


def test_tables_that_are_folders_stream_like_single_files(spark, tmp_path):
    for name in ("workbook_rows", "uploads"):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    single = jobs.stream_ingest_uploads(spark, data_dir("sf0.001")).count()
    assert jobs.stream_ingest_uploads(spark, str(tmp_path)).count() == single > 0


def test_rows_of_an_upload_that_comes_later_are_accepted(spark, uploads, tmp_path):
    src, log, out, ck = (str(tmp_path / name) for name in ("src", "uploads", "out", "ck"))
    rows = read_table(spark, data_dir(FOLDER), "workbook_rows")
    early = uploads.orderBy("uploaded_at").limit(3)
    early.write.parquet(log)
    rows.join(early.select("upload_id"), "upload_id", "left_semi").select(rows.columns).coalesce(1).write.parquet(src)
    query = jobs.start_ingest_stream(spark, src, lambda: spark.read.parquet(log), out, ck, trigger={"processingTime": "1 second"})
    query.processAllAvailable()
    late = uploads.join(early.select("upload_id"), "upload_id", "left_anti")
    late.select(uploads.columns).write.mode("append").parquet(log)
    rows.join(early.select("upload_id"), "upload_id", "left_anti").select(rows.columns).coalesce(1).write.mode("append").parquet(src)
    query.processAllAvailable()
    query.stop()
    assert_same_rows(rows_of_spark(jobs.read_ingest_output(spark, out).observations),
                     rows_of_spark(inputs.observations(spark, data_dir(FOLDER))), "later uploads")
