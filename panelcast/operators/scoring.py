"""Holdout scoring and model selection.

Metrics follow the service's rules: MAE and RMSE over the holdout, MAPE over
the rows whose actual is not zero (999.0 when all actuals are zero), each
rounded half up to two decimals. The winner per region is the lowest rounded
MAPE, with ties broken by a fixed family order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.config import ALL_ZERO_MAPE, HOLDOUT_WEEKS, MODEL_FAMILIES, NAIVE_MODELS
from panelcast.functions.numeric import round2
from panelcast.operators.panel import by_state, in_week_order
from panelcast.operators.splits import is_eligible

# Tie-break order: stand-in rules first, then the model families.
MODEL_ORDER = NAIVE_MODELS + MODEL_FAMILIES


def model_priority(model: Column) -> Column:
    """Position of a model in the tie-break order; unknown names sort last."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), model)
    return F.when(pos > 0, pos).otherwise(F.lit(len(MODEL_ORDER) + 1))


def naive_holdout_predictions(split: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Stand-in holdout predictions of three simple rules for eligible regions.

    ``last_value`` repeats the last training value, ``mean_4`` the mean of the
    last four training values, ``seasonal_52`` the value 52 rows earlier (or
    the last training value when there is none). Built with one window pass
    per region over the same partitioning.
    """
    last_train_rank = holdout_weeks + 1
    r, v = F.col("row_from_end"), F.col("value")
    last_train = F.max(F.when(r == last_train_rank, v)).over(by_state())
    mean_4 = F.avg(F.when(r.between(last_train_rank, last_train_rank + 3), v)).over(by_state())
    lag_52 = F.lag("value", 52).over(in_week_order())
    scored = (split
              .withColumn("_last", last_train)
              .withColumn("_mean4", mean_4)
              .withColumn("_lag52", lag_52)
              .withColumn("_n", F.count(F.lit(1)).over(by_state()))
              .filter(F.col("is_holdout") & is_eligible(F.col("_n"), holdout_weeks)))
    preds = F.array(
        F.struct(F.lit(NAIVE_MODELS[0]).alias("model"), F.col("_last").alias("predicted")),
        F.struct(F.lit(NAIVE_MODELS[1]).alias("model"), F.col("_mean4").alias("predicted")),
        F.struct(F.lit(NAIVE_MODELS[2]).alias("model"),
                 F.coalesce(F.col("_lag52"), F.col("_last")).alias("predicted")))
    return (scored
            .select("state", (F.lit(holdout_weeks + 1) - r).cast("int").alias("step"),
                    "week_start", F.col("value").alias("actual"), F.inline(preds))
            .select("state", "model", "step", "week_start", "actual", "predicted"))


def metric_columns(actual: Column, predicted: Column) -> list[Column]:
    """MAE, RMSE and MAPE aggregates over holdout rows (rounded half up).

    MAE is a mean of money amounts and is computed in decimal, so a mean lying
    exactly on a half cent rounds up regardless of floating-point noise. A
    prediction too large for that decimal falls back to double arithmetic.
    """
    err = actual - predicted
    dec = "decimal(38,10)"
    dec_err = F.abs(actual.try_cast(dec) - predicted.try_cast(dec))
    exact = F.count_if(err.isNotNull() & dec_err.isNull()) == 0
    mae = F.when(exact, F.round(F.avg(dec_err), 2).cast("double")).otherwise(round2(F.avg(F.abs(err))))
    nonzero = actual != 0
    mape = F.when(F.count_if(nonzero) == 0, F.lit(ALL_ZERO_MAPE)).otherwise(
        round2(100 * F.avg(F.when(nonzero, F.abs(err) / F.abs(actual)))))
    return [mae.alias("mae"),
            round2(F.sqrt(F.avg(err * err))).alias("rmse"),
            mape.alias("mape")]


def holdout_metrics(predictions: DataFrame) -> DataFrame:
    """One row per region and model with MAE, RMSE, MAPE and the number of points."""
    return (predictions.groupBy("state", "model")
            .agg(*metric_columns(F.col("actual"), F.col("predicted")),
                 F.count(F.lit(1)).cast("int").alias("n_points")))


def select_best_model(metrics: DataFrame) -> DataFrame:
    """Flag exactly one scored row per region as ``best``.

    Rows with a NULL MAPE (failed fits) never win; a region where all failed
    has no winner.
    """
    order = Window.partitionBy("state").orderBy(
        round2(F.col("mape")).asc_nulls_last(), model_priority(F.col("model")), F.col("model"))
    best = (F.row_number().over(order) == 1) & F.col("mape").isNotNull()
    return metrics.withColumn("best", best)


def error_by_step(predictions: DataFrame) -> DataFrame:
    """Holdout error per model family and forecast step, pooled over series.

    ``mape`` is 100 times the mean of |actual - predicted| / |actual| over the
    rows whose actual is not zero, ``mae`` the mean absolute error; failed
    predictions (NULL) are left out and counted in ``n_failed``. Shows how
    accuracy decays as forecasts reach further ahead.
    """
    ok = F.col("predicted").isNotNull()
    err = F.abs(F.col("actual") - F.col("predicted"))
    nonzero = ok & (F.col("actual") != 0)
    return (predictions.groupBy("model", "step").agg(
        F.count_if(ok).alias("n_series"),
        F.count_if(~ok).alias("n_failed"),
        round2(F.avg(F.when(ok, err))).alias("mae"),
        round2(100 * F.avg(F.when(nonzero, err / F.abs(F.col("actual"))))).alias("mape")))
