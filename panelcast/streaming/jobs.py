"""Continuous ingest, weekly totals and request resolution with Structured Streaming.

Each job reads its table as a file stream and keeps its progress in a
checkpoint folder, so a stop and restart neither loses nor repeats input:

* ingest writes each micro-batch's kept and quarantined rows to a folder of its
  own, which a restart skips once it is complete;
* weekly totals write each micro-batch's exact partial totals in the same way;
  the current totals are their sums, so no row is ever too late;
* request resolution joins the stream to the registered keys and appends
  through the file sink.

Rows are accepted by the uploads known when their micro-batch starts, so the
uploads are given as a function that reads them anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.operators import ingest as ingest_ops
from panelcast.operators import registry as reg_ops
from panelcast.operators import upload_log
from panelcast.plans import inputs
from panelcast.plans.ingest import INGESTED_SCHEMA
from panelcast.session import new_run_dir
from panelcast.sources.snapshots import read_if_present, write_parquet
from panelcast.sources.tables import SCHEMAS, read_table

PARTIAL_TOTALS_SCHEMA = "state string, week_start date, fixed decimal(38,10), rest double, n_obs bigint"
RESOLVED_SCHEMA = "request_id bigint, received_at timestamp_ntz, state string, weeks_used int, status string"


def _table_source(data_dir: str, name: str) -> str:
    """A path under which the file stream finds a table that is one file as well as one that is a folder.

    A pattern that matches just the table's name makes Spark list what it matches:
    the file itself, or the files in the folder.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _source(spark: SparkSession, folder: str, schema: str, max_files: int | None) -> DataFrame:
    """A file stream over ``folder``; each new Parquet file is new input."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    return query


def _write_once(out_dir: str, change: Callable[[DataFrame], DataFrame], schema: str):
    """Writes ``change`` of each micro-batch to its own folder, unless an attempt before a restart completed it."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/batch_id={batch_id}"
        done = read_if_present(batch.sparkSession, folder, schema)
        if done is None or done.limit(1).count() == 0:
            write_parquet(change(batch), f"{folder}/attempt={uuid.uuid4().hex}")
    return write_batch


# -------------------------------------------------------------------- ingest

class StreamIngestOutput(NamedTuple):
    observations: DataFrame
    quarantine: DataFrame


def start_ingest_stream(spark: SparkSession, rows_folder: str, read_uploads: Callable[[], DataFrame], out_dir: str,
                        checkpoint_dir: str, trigger: dict | None = None, max_files: int | None = None):
    """Start the ingest stream over the workbook-row files of ``rows_folder``; returns the query."""
    rows = _source(spark, rows_folder, SCHEMAS["workbook_rows"], max_files)

    def classify(batch: DataFrame) -> DataFrame:
        return ingest_ops.for_storage(ingest_ops.classify_rows(batch, read_uploads()))

    return _run(rows.writeStream.option("checkpointLocation", checkpoint_dir)
                .foreachBatch(_write_once(out_dir, classify, INGESTED_SCHEMA)), trigger)


def read_ingest_output(spark: SparkSession, out_dir: str) -> StreamIngestOutput:
    stored = spark.read.schema(INGESTED_SCHEMA).parquet(out_dir)
    return StreamIngestOutput(ingest_ops.clean_observations(stored), ingest_ops.quarantined_rows(stored))


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole workbook table as a stream and return the clean observations."""
    base = new_run_dir(spark, "stream-ingest")
    query = start_ingest_stream(spark, _table_source(data_dir, "workbook_rows"),
                                lambda: read_table(spark, data_dir, "uploads"), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return read_ingest_output(spark, f"{base}/out").observations


# ------------------------------------------------------------- weekly totals

def start_weekly_totals_stream(spark: SparkSession, rows_folder: str, read_uploads: Callable[[], DataFrame], parts_dir: str,
                               checkpoint_dir: str, trigger: dict | None = None, max_files: int | None = None):
    """Start the running weekly totals over the workbook-row files of ``rows_folder``."""
    rows = _source(spark, rows_folder, SCHEMAS["workbook_rows"], max_files)

    def add_up(batch: DataFrame) -> DataFrame:
        return upload_log.merge_totals(upload_log.upload_weeks(ingest_ops.parsed_rows(batch, read_uploads())))

    return _run(rows.writeStream.option("checkpointLocation", checkpoint_dir)
                .foreachBatch(_write_once(parts_dir, add_up, PARTIAL_TOTALS_SCHEMA)), trigger)


def current_totals(spark: SparkSession, parts_dir: str) -> DataFrame:
    """The total per region and week of all micro-batches so far."""
    parts = read_if_present(spark, parts_dir, PARTIAL_TOTALS_SCHEMA)
    if parts is None:
        parts = spark.createDataFrame([], PARTIAL_TOTALS_SCHEMA)
    return upload_log.as_weekly_totals(upload_log.merge_totals(parts))


def stream_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep weekly totals current while the workbook table streams in; return the totals."""
    base = new_run_dir(spark, "stream-weekly")
    query = start_weekly_totals_stream(spark, _table_source(data_dir, "workbook_rows"), lambda: read_table(spark, data_dir, "uploads"),
                                       f"{base}/parts", f"{base}/checkpoint")
    query.awaitTermination()
    return current_totals(spark, f"{base}/parts")


# ------------------------------------------------------------------ requests

def start_resolve_stream(spark: SparkSession, requests_folder: str, keys: DataFrame, out_dir: str,
                         checkpoint_dir: str, trigger: dict | None = None, max_files: int | None = None):
    """Start resolving the request files of ``requests_folder`` against ``keys``."""
    requests = _source(spark, requests_folder, SCHEMAS["forecast_requests"], max_files)
    resolved = reg_ops.resolve_requests(requests, keys)
    writer = (resolved.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    return _run(writer, trigger)


def stream_resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the request log as a stream against the registered keys."""
    base = new_run_dir(spark, "stream-requests")
    keys = reg_ops.servable_keys(inputs.weekly_panel(spark, data_dir), inputs.model_registry(spark, data_dir))
    query = start_resolve_stream(spark, _table_source(data_dir, "forecast_requests"), keys, f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(RESOLVED_SCHEMA).parquet(f"{base}/out")
