"""Exploratory report jobs and the serving tables built from the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import reports
from panelcast.operators import serving
from panelcast.operators import splits as split_ops
from panelcast.plans import inputs, training
from panelcast.session import materialize, new_run_dir
from panelcast.sources.exports import read_json_lines, write_json_lines
from panelcast.sources.snapshots import read_parquet, write_parquet
from panelcast.sources.tables import read_table

DOCUMENT_SCHEMA = ("state string, model_used string, "
                   "validation_metrics struct<mae:double,rmse:double,mape:double>, "
                   "forecast array<struct<week_number:int,forecast_date:string,predicted_sales:double>>, "
                   "generated_at string")


def total_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_trend(inputs.weekly_panel(spark, data_dir))


def top_series(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_series(inputs.weekly_panel(spark, data_dir), n)


def top_series_history(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    return reports.top_series_history(inputs.weekly_panel(spark, data_dir), n)


def monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_seasonality(inputs.weekly_panel(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_growth(inputs.weekly_panel(spark, data_dir))


def missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_cells(inputs.weekly_panel(spark, data_dir))


def log_histogram(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    return reports.log_histogram(spark, inputs.weekly_panel(spark, data_dir), bins)


def future_dates(spark: SparkSession, data_dir: str, h: int = 8) -> DataFrame:
    return serving.future_dates(inputs.weekly_panel(spark, data_dir), h)


def naive_forecast(spark: SparkSession, data_dir: str, h: int = 8) -> DataFrame:
    return serving.naive_forecast(inputs.weekly_panel(spark, data_dir), h)


def forecast_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.forecast_band(naive_forecast(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = inputs.weekly_panel(spark, data_dir)
    recent = split_ops.recent_history(split_ops.holdout_split(panel), 26)
    return serving.history_with_forecast(recent, serving.naive_forecast(panel, 8))


def forecast_documents(spark: SparkSession, data_dir: str,
                       generated_at: str = "2024-01-01T00:00:00") -> DataFrame:
    """One nested document per region, written as JSON lines and read back."""
    docs = serving.forecast_documents(naive_forecast(spark, data_dir), inputs.model_registry(spark, data_dir),
                                      generated_at)
    path = write_json_lines(docs, new_run_dir(spark, "forecast-documents"))
    return read_json_lines(spark, path, DOCUMENT_SCHEMA)


# -------------------------------------------------------------- report jobs

def _write_tables(spark: SparkSession, tables: dict[str, DataFrame], job: str) -> DataFrame:
    """Write each table as a Parquet snapshot; return an index of (table, path, rows)."""
    base = new_run_dir(spark, job)
    index = []
    for name, df in tables.items():
        path = write_parquet(df, f"{base}/{name}")
        index.append((name, path, read_parquet(spark, path).count()))
    return spark.createDataFrame(index, "table string, path string, rows bigint")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory report: every chart table of the panel, written side by side.

    The panel is materialised once and shared by all seven tables.
    """
    panel = materialize(inputs.weekly_panel(spark, data_dir))
    return _write_tables(spark, {
        "total_trend": reports.total_trend(panel),
        "top_series": reports.top_series(panel, 10),
        "monthly_seasonality": reports.monthly_seasonality(panel),
        "top_series_history": reports.top_series_history(panel, 6),
        "missing_cells": reports.missing_cells(panel),
        "yoy_growth": reports.yoy_growth(panel),
        "log_histogram": reports.log_histogram(spark, panel, 60),
    }, "eda-report")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation report: model averages, win shares, the MAPE matrix and timelines.

    The timelines show the forecasts that each region's saved winner gives.
    """
    comparison = materialize(inputs.comparison(spark, data_dir))
    registry = materialize(inputs.model_registry(spark, data_dir))
    panel = materialize(inputs.weekly_panel(spark, data_dir))
    forecast = materialize(training.serve_registered(
        spark, panel, inputs.calendar(spark, data_dir), registry, saved=read_table(spark, data_dir, "saved_models")).forecasts)
    shown = panel.join(forecast.select("state").distinct(), "state", "left_semi")
    recent = split_ops.recent_history(split_ops.holdout_split(shown), 26)
    return _write_tables(spark, {
        "model_averages": reports.model_averages(comparison),
        "model_win_share": reports.model_win_share(registry),
        "mape_matrix": reports.mape_matrix(registry, comparison, 20),
        "history_with_forecast": serving.history_with_forecast(recent, forecast),
        "forecast_band": serving.forecast_band(forecast),
    }, "evaluation-report")
