"""The input tables of the service, read with declared schemas.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Declaring
the schema keeps types stable across files and lets the scan prune columns
and push filters without schema inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per cell row of an uploaded workbook, as received (all text).
    "workbook_rows": "state string, sale_date string, total string, category string, upload_id bigint",
    # One row per received file.
    "uploads": "upload_id bigint, file_name string, uploaded_at timestamp_ntz, weeks int, retrain boolean",
    # Public holidays, observed days included.
    "holiday_calendar": "holiday_date date, holiday_name string, observed boolean",
    # Model comparison rows of earlier training runs.
    "model_scores": ("state string, model string, best boolean, mae double, rmse double, "
                     "mape double, run_id bigint, trained_at timestamp_ntz"),
    # Fitted parameters of saved models; a forecast needs these and the region's weekly sales only.
    "saved_models": ("state string, model string, saved_at timestamp_ntz, train_end date, coefficients array<double>, "
                     "trees array<struct<features: array<string>, splits: array<double>, leaves: array<double>>>"),
    # Logged forecast requests.
    "forecast_requests": "request_id bigint, received_at timestamp_ntz, state_path string, weeks int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
