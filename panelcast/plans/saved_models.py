"""Jobs on the model store: check it, forecast from it without refitting, and monitor it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.config import DEFAULT_HORIZON
from panelcast.operators import saved_models as ops
from panelcast.plans import inputs
from panelcast.session import materialize
from panelcast.sources.tables import read_table


def _models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.with_history(read_table(spark, data_dir, "saved_models"), inputs.weekly_panel(spark, data_dir))


def check_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each saved model can be served, and if not, why."""
    return _models(spark, data_dir).select("state", "model", "n_rows", "status")


def serve_saved_arima(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    return ops.serve_arima(_models(spark, data_dir), h)


def serve_saved_trend(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    return ops.serve_trend(_models(spark, data_dir), h)


def serve_saved_trees(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    models = materialize(_models(spark, data_dir).filter("model = 'XGBoost'"))
    return ops.serve_trees(models, inputs.calendar(spark, data_dir), h)


def serve_saved_lstm(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    return ops.serve_network(_models(spark, data_dir), h)


def monitor_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each registered winner forecast the eight weeks after it was saved."""
    return ops.monitor(materialize(inputs.model_registry(spark, data_dir)), read_table(spark, data_dir, "saved_models"),
                       materialize(inputs.weekly_panel(spark, data_dir)), inputs.calendar(spark, data_dir))
