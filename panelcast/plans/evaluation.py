"""Scoring and registry jobs: stand-in predictions, metrics, winners, registry reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import registry as reg_ops
from panelcast.operators import reports
from panelcast.operators import scoring
from panelcast.plans import inputs
from panelcast.session import materialize, new_run_dir
from panelcast.sources.exports import read_comparison_csv, write_comparison_csv
from panelcast.sources.snapshots import read_parquet, write_parquet
from panelcast.sources.tables import read_table

REGISTRY_SCHEMA = ("state string, model_used string, mae double, rmse double, mape double, "
                   "run_id bigint, trained_at timestamp_ntz")
COMPARISON_SCHEMA = ("state string, model string, best boolean, mae double, rmse double, "
                     "mape double, run_id bigint, trained_at timestamp_ntz")


def naive_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.naive_holdout_predictions(inputs.split(spark, data_dir))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.holdout_metrics(naive_holdout_predictions(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.select_best_model(holdout_metrics(spark, data_dir)).select(
        "state", "model", "best", "mae", "rmse", "mape")


def current_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current comparison, written as a new snapshot and read back."""
    path = write_parquet(inputs.comparison(spark, data_dir), new_run_dir(spark, "comparison"))
    return read_parquet(spark, path, COMPARISON_SCHEMA)


def current_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One winner per region, written as a registry snapshot and read back."""
    path = write_parquet(inputs.model_registry(spark, data_dir), new_run_dir(spark, "registry"))
    return read_parquet(spark, path, REGISTRY_SCHEMA)


def model_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_averages(inputs.comparison(spark, data_dir))


def model_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_win_share(inputs.model_registry(spark, data_dir))


def mape_matrix(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return reports.mape_matrix(inputs.model_registry(spark, data_dir), inputs.comparison(spark, data_dir), n)


def winner_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.winner_leaderboard(inputs.model_registry(spark, data_dir))


def model_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.model_metric_summary(inputs.comparison(spark, data_dir))


def comparison_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current comparison as a headed CSV folder and read it back."""
    path = write_comparison_csv(inputs.comparison(spark, data_dir), new_run_dir(spark, "comparison-csv"))
    return read_comparison_csv(spark, path)


def resolve_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = reg_ops.servable_keys(inputs.weekly_panel(spark, data_dir), inputs.model_registry(spark, data_dir))
    return reg_ops.resolve_requests(read_table(spark, data_dir, "forecast_requests"), keys)


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg_ops.registry_lookup(resolve_forecast_requests(spark, data_dir), inputs.model_registry(spark, data_dir))


def match_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions with data and their models; registered regions without data are written beside them."""
    states = materialize(inputs.weekly_panel(spark, data_dir).select("state").distinct())
    found = reg_ops.match_models(states, materialize(inputs.model_registry(spark, data_dir)))
    folder = new_run_dir(spark, "match-models")
    write_parquet(found.registered_without_data, f"{folder}/registered_without_data")
    return read_parquet(spark, write_parquet(found.matches, f"{folder}/matches"))
