"""Distributed model fitting: every series and family fitted in parallel.

Spark builds the inputs (features, holdout flags, future calendar rows),
explodes the requested families, hash-partitions by (series, family) with an
explicit partition count, and each task takes its sorted series in small blocks.
A series is bounded by its number of weeks, so a region with many raw rows
costs no more here than any other. Metrics, selection and writes are ordinary
Spark operators again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panelcast.config import FEATURE_COLUMNS, HOLDOUT_WEEKS, MODEL_FAMILIES
from panelcast.functions.calendar import calendar_features
from panelcast.models.runner import OUTPUT_SCHEMA, run_sorted
from panelcast.operators.features import feature_table, holiday_flags, impute_features, with_holdout
from panelcast.operators.panel import by_state
from panelcast.operators.scoring import metric_columns, select_best_model
from panelcast.operators.serving import horizon_dates, last_rows
from panelcast.operators.splits import is_eligible
from panelcast.session import ship_to_workers

GROUP_COLUMNS = ["state", "model", "week_start", "value", "role", *FEATURE_COLUMNS]


def _ship(spark: SparkSession) -> None:
    import panelcast
    ship_to_workers(spark, panelcast)


def fit_partitions(spark: SparkSession) -> int:
    """Partition count for fitting: CPU-heavy, byte-light groups need many tasks."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism * 2)


def holdout_frame(panel: DataFrame, calendar: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Eligible series: training rows as history, holdout rows as targets.

    Window features are imputed from training rows only, so holdout values
    never reach the fit.
    """
    featured = with_holdout(feature_table(panel, calendar), holdout_weeks)
    featured = featured.withColumn("_n", F.count(F.lit(1)).over(by_state())).filter(
        is_eligible(F.col("_n"), holdout_weeks))
    imputed = impute_features(featured, "train")
    role = F.when(F.col("is_holdout"), F.lit("target")).otherwise(F.lit("history"))
    return imputed.withColumn("role", role)


def forecast_frame(panel: DataFrame, calendar: DataFrame, h: int) -> DataFrame:
    """All rows of each series as history plus ``h`` future target weeks with calendar features."""
    featured = feature_table(panel, calendar).withColumn("is_holdout", F.lit(False))
    history = impute_features(featured, "all").withColumn("role", F.lit("history"))
    future = horizon_dates(last_rows(panel), h).select("state", "week_start")
    future = future.select("*", *calendar_features(F.col("week_start")))
    future = holiday_flags(future, calendar)
    future = future.select(
        "state", "week_start", F.lit(None).cast("double").alias("value"),
        *[F.lit(None).cast("double").alias(c) for c in FEATURE_COLUMNS[:7]],
        "week_of_year", "month", "quarter", "day_of_week", "holiday_flag",
        F.lit("target").alias("role"))
    return history.select(future.columns).unionByName(future)


def _fit_sorted(spark: SparkSession, keyed: DataFrame, lstm_options: dict | None, fall_back: bool = False) -> DataFrame:
    _ship(spark)

    def fit(frames):
        return run_sorted(frames, lstm_options, fall_back)

    return (keyed.select(*GROUP_COLUMNS).repartition(fit_partitions(spark), "state", "model")
            .sortWithinPartitions("model", "state", "week_start").mapInPandas(fit, schema=OUTPUT_SCHEMA))


def fit_families(spark: SparkSession, frame: DataFrame, families: list[str] | None = None,
                 lstm_options: dict | None = None) -> DataFrame:
    """One prediction row per series, family and target week (``OUTPUT_SCHEMA``)."""
    families = families or MODEL_FAMILIES
    return _fit_sorted(spark, frame.withColumn("model", F.explode(F.array(*[F.lit(f) for f in families]))), lstm_options)


def fit_family_per_series(spark: SparkSession, frame: DataFrame, model_by_state: DataFrame,
                          lstm_options: dict | None = None, fall_back: bool = False) -> DataFrame:
    """Fit each series with its own family, given as ``model_by_state (state, model)``.

    With ``fall_back``, a series whose family fails gets fallback trees in the
    same pass; its rows name them as the model and say why.
    """
    return _fit_sorted(spark, frame.join(model_by_state, "state", "inner"), lstm_options, fall_back)


def holdout_rows(predictions: DataFrame) -> DataFrame:
    """The per-step holdout table: state, step, week_start, actual, predicted, error."""
    return predictions.select("state", "step", "week_start", "actual", "predicted", "error")


def forecast_rows(predictions: DataFrame, *more: str) -> DataFrame:
    """Future predictions as numbered forecast weeks with their Sunday date, and ``more`` of their columns."""
    return predictions.select(
        "state", F.col("step").alias("week_number"), "week_start",
        F.date_add("week_start", 6).alias("forecast_date"), "predicted", *more)


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Holdout metrics per series and family; a failed family keeps its error and NULL metrics."""
    ok = F.col("error").isNull()
    actual = F.when(ok, F.col("actual"))
    predicted = F.when(ok, F.col("predicted"))
    scored = predictions.groupBy("state", "model").agg(
        *metric_columns(actual, predicted), F.max("error").alias("error"))
    cleared = [F.when(F.col("error").isNull(), F.col(c)).alias(c) for c in ("mae", "rmse", "mape")]
    return select_best_model(scored.select("state", "model", *cleared, "error")).select(
        "state", "model", "mae", "rmse", "mape", "best", "error")
