"""Checking, serving and monitoring models from their saved parameters.

A saved model has ``state``, ``model``, ``saved_at``, ``train_end``,
``coefficients`` and, for trees, ``trees``. It is joined with its region's
weeks (bounded by the calendar) into one row, so serving needs no further
shuffle and every region is forecast on its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

import panelcast
from panelcast.config import DEFAULT_HORIZON, FEATURE_COLUMNS, SEQUENCE_LOOKBACK
from panelcast.functions.calendar import calendar_features
from panelcast.functions.numeric import floor_at_zero, round2
from panelcast.models.runner import CALENDAR_COLUMNS
from panelcast.models.saved import arima_forecast, network_forecast, tree_forecast
from panelcast.operators.features import holiday_flags
from panelcast.operators.scoring import metric_columns
from panelcast.operators.serving import check_horizon
from panelcast.session import ship_to_workers

#: How many coefficients each family saves, and the weeks of history that it needs.
COEFFICIENTS = {"SARIMA": 4, "Prophet": 22, "XGBoost": 1, "LSTM": 157}
MIN_WEEKS = {"SARIMA": 53, "LSTM": SEQUENCE_LOOKBACK}
YEAR_DAYS = 365.25


def _has_bad_number(numbers: Column) -> Column:
    return F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | F.coalesce(F.abs(x) == float("inf"), F.lit(True)))


def _is_malformed(tree: Column) -> Column:
    features, splits, leaves = tree["features"], tree["splits"], tree["leaves"]
    known = F.array(*[F.lit(name) for name in FEATURE_COLUMNS])
    return F.coalesce(
        (F.size(splits) != F.size(features)) | (F.size(leaves) != F.size(splits) + 1)
        | F.exists(features, lambda name: F.coalesce(~F.array_contains(known, name), F.lit(True)))
        | _has_bad_number(splits) | _has_bad_number(leaves), F.lit(True))


def model_status() -> Column:
    """Why a saved model can't be served, from its parameters and ``n_rows``; 'ok' if it can."""
    model, numbers = F.col("model"), F.col("coefficients")
    size, weeks = F.lit(None).cast("int"), F.lit(1)
    for family, n in COEFFICIENTS.items():
        size = F.when(model == family, n).otherwise(size)
    for family, n in MIN_WEEKS.items():
        weeks = F.when(model == family, n).otherwise(weeks)
    damaged = F.coalesce((F.size(numbers) != size) | _has_bad_number(numbers), F.lit(True))
    bad_trees = F.coalesce((F.size("trees") < 1) | F.exists("trees", _is_malformed), F.lit(True))
    return (F.when(size.isNull(), "unknown_model")
            .when(numbers.isNull() | damaged | ((model == "XGBoost") & (F.col("trees").isNull() | bad_trees)), "damaged")
            .when(F.col("n_rows") == 0, "no_data")
            .when(F.col("n_rows") < weeks, "too_short")
            .otherwise("ok"))


def weekly_history(panel: DataFrame) -> DataFrame:
    """Each region's weeks (week_start, value) in order as the array ``history``."""
    return panel.groupBy("state").agg(F.array_sort(F.collect_list(F.struct("week_start", "value"))).alias("history"))


def with_history(saved: DataFrame, panel: DataFrame, when_saved: bool = False) -> DataFrame:
    """``saved`` with the region's ``history`` (week_start, value), its ``n_rows`` and the ``status``.

    With ``when_saved`` only weeks that had ended on the day of saving count.
    """
    history = F.col("history")
    if when_saved:
        history = F.filter(history, lambda week: F.date_add(week["week_start"], 7) <= F.to_date("saved_at"))
    return (saved.join(weekly_history(panel), "state", "left").withColumn("history", history)
            .withColumn("n_rows", F.when(F.col("history").isNull(), 0).otherwise(F.size("history")).cast("long"))
            .withColumn("status", model_status()))


def _served(models: DataFrame, family: str) -> DataFrame:
    return (models.filter((F.col("model") == family) & (F.col("status") == "ok"))
            .withColumn("last_week", F.element_at("history", -1)["week_start"])
            .withColumn("values", F.transform("history", lambda week: week["value"])))


def _future_week(number: Column) -> Column:
    return F.date_add(F.col("last_week"), (7 * number).cast("int"))


def future_points(forecast: DataFrame) -> DataFrame:
    """One row per week of the array ``points``, floored at 0 and rounded."""
    week = _future_week(F.col("week_number"))
    return (forecast.select("state", "last_week", F.posexplode("points").alias("_at", "_point"))
            .withColumn("week_number", (F.col("_at") + 1).cast("int"))
            .select("state", "week_number", week.alias("week_start"), F.date_add(week, 6).alias("forecast_date"),
                    round2(floor_at_zero(F.col("_point"))).alias("predicted")))


def serve_arima(models: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    check_horizon(h)
    ship_to_workers(models.sparkSession, panelcast)

    @F.pandas_udf("array<double>")
    def walk(coefficients: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([arima_forecast(c, v, h) for c, v in zip(coefficients, values)])

    return future_points(_served(models, "SARIMA").withColumn("points", walk("coefficients", "values")))


def serve_trend(models: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """A line times a yearly wave of ten harmonics; depends on dates only."""
    check_horizon(h)

    def coefficient(i: int) -> Column:
        return F.get("coefficients", F.lit(i))

    def point(number: Column) -> Column:
        days = F.date_diff(_future_week(number), F.col("train_end"))
        angle = 2 * math.pi * days / YEAR_DAYS
        wave = F.lit(1.0)
        for k in range(1, 11):
            wave = wave + coefficient(2 * k) * F.cos(k * angle) + coefficient(2 * k + 1) * F.sin(k * angle)
        return (coefficient(0) + coefficient(1) * days) * wave

    return future_points(_served(models, "Prophet").withColumn("points", F.transform(F.sequence(F.lit(1), F.lit(h)), point)))


def with_future_weeks(served: DataFrame, calendar: DataFrame, h: int) -> DataFrame:
    """``served`` with ``weeks``, the five calendar features of each of the ``h`` weeks after its ``last_week``."""
    # Regions end in few different weeks, so the features are made per last week, not per region.
    future = (served.select("last_week").distinct()
              .select("last_week", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("number"))
              .withColumn("week_start", _future_week(F.col("number"))))
    future = holiday_flags(future.select("*", *calendar_features(F.col("week_start"))), calendar)
    row = F.struct("number", F.array(*[F.col(c).cast("double") for c in CALENDAR_COLUMNS]).alias("row"))
    weeks = future.groupBy("last_week").agg(F.array_sort(F.collect_list(row)).alias("weeks"))
    return (served.join(weeks, "last_week")
            .withColumn("weeks", F.transform("weeks", lambda week: week["row"])))


def serve_trees(models: DataFrame, calendar: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    check_horizon(h)
    ship_to_workers(models.sparkSession, panelcast)

    @F.pandas_udf("array<double>")
    def walk(coefficients: pd.Series, features: pd.Series, splits: pd.Series, leaves: pd.Series,
             values: pd.Series, weeks: pd.Series) -> pd.Series:
        return pd.Series([tree_forecast(c[0], list(zip(f, s, x)), v, w)
                          for c, f, s, x, v, w in zip(coefficients, features, splits, leaves, values, weeks)])

    served = _served(models, "XGBoost")
    known = F.array(*[F.lit(name) for name in FEATURE_COLUMNS])
    places = F.transform("trees", lambda tree: F.transform(
        tree["features"], lambda name: (F.array_position(known, name) - 1).cast("int")))
    points = walk("coefficients", places, F.transform("trees", lambda tree: tree["splits"]),
                  F.transform("trees", lambda tree: tree["leaves"]), "values", "weeks")
    return future_points(with_future_weeks(served, calendar, h).withColumn("points", points))


def serve_network(models: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    check_horizon(h)
    ship_to_workers(models.sparkSession, panelcast)

    @F.pandas_udf("array<double>")
    def roll(coefficients: pd.Series, windows: pd.Series) -> pd.Series:
        if not len(windows):
            return pd.Series([], dtype=object)
        return pd.Series(list(network_forecast(np.stack(coefficients), np.stack(windows), h)))

    window = F.slice("values", -SEQUENCE_LOOKBACK, SEQUENCE_LOOKBACK)
    return future_points(_served(models, "LSTM").withColumn("points", roll("coefficients", window)))


def serve_all(models: DataFrame, calendar: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecasts of all ``models`` that can be served, each by its own family."""
    return (serve_arima(models, h).unionByName(serve_trend(models, h))
            .unionByName(serve_trees(models, calendar, h)).unionByName(serve_network(models, h)))


def monitor(registry: DataFrame, saved: DataFrame, panel: DataFrame, calendar: DataFrame,
            h: int = DEFAULT_HORIZON) -> DataFrame:
    """Each registered winner's error over the ``h`` weeks after it was saved, next to its validation error."""
    winners = registry.select("state", F.col("model_used").alias("model"), F.col("mape").alias("saved_mape"))
    models = with_history(saved.join(winners, ["state", "model"]), panel, when_saved=True)
    forecast = serve_all(models, calendar, h)
    mae, _, mape = metric_columns(F.col("value"), F.col("predicted"))
    live = (forecast.join(panel.select("state", "week_start", "value"), ["state", "week_start"])
            .groupBy("state").agg(F.count(F.lit(1)).cast("int").alias("n_points"),
                                  mae.alias("live_mae"), mape.alias("live_mape")))
    return models.join(live, "state", "left").select(
        "state", F.col("model").alias("model_used"), "status", F.coalesce("n_points", F.lit(0)).alias("n_points"),
        "live_mae", "live_mape", "saved_mape")
