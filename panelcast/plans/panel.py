"""Panel jobs: weekly totals, cadence, the regular panel, features and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features as feat
from panelcast.operators import panel as panel_ops
from panelcast.operators import splits as split_ops
from panelcast.plans import inputs
from panelcast.session import materialize, new_run_dir
from panelcast.sources.snapshots import read_parquet, write_parquet

FEATURE_SCHEMA = ("state string, week_start date, value double, is_filled boolean, lag_1 double, "
                  "lag_4 double, lag_13 double, roll_mean_4 double, roll_std_4 double, "
                  "roll_mean_8 double, roll_std_8 double, week_of_year int, month int, "
                  "quarter int, day_of_week int, holiday_flag int")

SELECT_SERIES_KEYS = ["Velmora Central", "VELMORA CENTRAL", "No Such Region 000000"]


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.weekly(spark, data_dir)


def infer_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.infer_cadence(inputs.weekly(spark, data_dir))


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.weekly_panel(spark, data_dir)


def list_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.list_series(inputs.weekly(spark, data_dir))


def run_prepare(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Raw uploads to the weekly feature table, written to ``out_dir`` and read back."""
    write_parquet(inputs.feature_table(spark, data_dir), out_dir)
    return read_parquet(spark, out_dir, FEATURE_SCHEMA)


def prepare_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job; each run writes a fresh feature-table snapshot."""
    return run_prepare(spark, data_dir, new_run_dir(spark, "features"))


def holiday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.holiday_weeks(inputs.weekly_panel(spark, data_dir), inputs.calendar(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.split(spark, data_dir)


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ops.eligible_series(inputs.weekly_panel(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ops.series_profile(inputs.split(spark, data_dir))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ops.panel_profile(inputs.weekly_panel(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Panel rows of the requested keys; keys without rows are written beside them as ``missing_keys``."""
    selection = split_ops.select_series(spark, materialize(inputs.weekly_panel(spark, data_dir)),
                                        SELECT_SERIES_KEYS if keys is None else keys)
    folder = new_run_dir(spark, "select-series")
    write_parquet(selection.missing_keys, f"{folder}/missing_keys")
    return read_parquet(spark, write_parquet(selection.rows, f"{folder}/rows"))


def select_series_report(spark: SparkSession, data_dir: str, keys: list[str]) -> split_ops.SeriesSelection:
    return split_ops.select_series(spark, inputs.weekly_panel(spark, data_dir), keys)


def recent_history(spark: SparkSession, data_dir: str, n: int = 26) -> DataFrame:
    return split_ops.recent_history(inputs.split(spark, data_dir), n)


def next_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.next_step_features(inputs.weekly_panel(spark, data_dir), inputs.calendar(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.sequence_windows(inputs.split(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str, scope: str = "train") -> DataFrame:
    featured = feat.with_holdout(inputs.feature_table(spark, data_dir))
    imputed = feat.impute_features(featured, scope)
    return imputed.select("state", "week_start", "is_holdout", *feat.WINDOW_FEATURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.minmax_scale(inputs.split(spark, data_dir)).select(
        "state", "week_start", "value", "scaled", "train_min", "train_range")
