"""Forecast dates, stand-in forecasts, display bands, timelines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelcast.config import DEFAULT_HORIZON, MAX_HORIZON
from panelcast.functions.numeric import floor_at_zero, round2


def check_horizon(h: int) -> int:
    if not 1 <= h <= MAX_HORIZON:
        raise ValueError(f"horizon must be between 1 and {MAX_HORIZON} weeks, got {h}")
    return h


def last_rows(panel: DataFrame) -> DataFrame:
    """Each region's last week and the value observed (or filled) in it."""
    last = F.max_by(F.struct("week_start", "value"), F.col("week_start"))
    return (panel.groupBy("state").agg(last.alias("_last"))
            .select("state", F.col("_last.week_start").alias("last_week"),
                    F.col("_last.value").alias("last_value")))


def horizon_dates(last: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """``h`` numbered weeks after each region's ``last_week`` (Monday and its Sunday)."""
    check_horizon(h)
    k = F.explode(F.sequence(F.lit(1), F.lit(h))).alias("week_number")
    out = last.select("*", k)
    week = F.date_add(F.col("last_week"), F.col("week_number") * 7)
    return (out.withColumn("week_start", week)
            .withColumn("forecast_date", F.date_add(week, 6))
            .withColumn("week_number", F.col("week_number").cast("int")))


def future_dates(panel: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Numbered forecast weeks per region; the rows for h=4 are the first 4 of h=8."""
    return horizon_dates(last_rows(panel), h).select("state", "week_number", "week_start", "forecast_date")


def naive_forecast(panel: DataFrame, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Stand-in forecast repeating the last value, floored at 0 and rounded (NULL stays NULL)."""
    dates = horizon_dates(last_rows(panel), h)
    return dates.select("state", "week_number", "week_start", "forecast_date",
                        round2(floor_at_zero(F.col("last_value"))).alias("predicted"))


def forecast_band(forecast: DataFrame, width: float = 0.1, unit: float = 1_000_000.0) -> DataFrame:
    """A fixed display band of +/- ``width`` around each forecast, in ``unit``s.

    This is a presentation aid, not a statistical interval.
    """
    m = F.col("predicted") / F.lit(unit)
    return forecast.select("state", "week_number", m.alias("predicted_m"),
                           ((1 - width) * m).alias("lower_m"), ((1 + width) * m).alias("upper_m"))


def history_with_forecast(recent: DataFrame, forecast: DataFrame, width: float = 0.1) -> DataFrame:
    """One timeline per region: recent actual weeks, then forecast weeks with a band.

    ``origin`` (the last actual week) is repeated on every row of the region.
    Both inputs are already one bounded block per region, so the union and the
    per-region maximum run without any large shuffle.
    """
    actual = recent.select("state", "week_start", F.lit("actual").alias("kind"), "value",
                           F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"))
    fc = forecast.select("state", "week_start", F.lit("forecast").alias("kind"),
                         F.col("predicted").alias("value"),
                         ((1 - width) * F.col("predicted")).alias("lower"),
                         ((1 + width) * F.col("predicted")).alias("upper"))
    origins = recent.groupBy("state").agg(F.max("week_start").alias("origin"))
    return actual.unionByName(fc).join(origins, "state", "left")


def forecast_documents(forecast: DataFrame, registry: DataFrame,
                       generated_at: str = "2024-01-01T00:00:00") -> DataFrame:
    """One nested document per region: model, validation metrics and ordered points."""
    point = F.struct(F.col("week_number"),
                     F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
                     F.col("predicted").alias("predicted_sales"))
    points = (forecast.groupBy("state")
              .agg(F.array_sort(F.collect_list(point)).alias("forecast")))
    reg = registry.select("state", "model_used",
                          F.struct("mae", "rmse", "mape").alias("validation_metrics"))
    return (points.join(reg, "state", "inner")
            .select("state", "model_used", "validation_metrics", "forecast",
                    F.lit(generated_at).alias("generated_at")))
