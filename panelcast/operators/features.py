"""Model features of the weekly panel.

Windows count rows, not weeks: ``lag_4`` is the value four rows earlier in the
region's own order. Rolling means and deviations cover the rows just before
the current one and stay NULL until the frame is full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from panelcast.config import HOLDOUT_WEEKS, LAGS, ROLLING_WINDOWS, SEQUENCE_LOOKBACK, WINDOW_FEATURES
from panelcast.functions.calendar import calendar_features, week_monday
from panelcast.operators.joins import lookup_join
from panelcast.operators.panel import by_state, in_week_order


def holiday_weeks_of(calendar: DataFrame) -> DataFrame:
    """Monday-labelled weeks with the number of distinct holiday dates in them."""
    return (calendar.select(F.col("holiday_date"))
            .groupBy(week_monday(F.col("holiday_date")).alias("week_start"))
            .agg(F.count_distinct("holiday_date").cast("int").alias("n_holidays")))


def holiday_flags(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``holiday_flag``: 1 when a holiday falls in week_start .. week_start + 6.

    ``week_start`` is always a Monday, so the range test is an equi-join on the
    holiday's Monday. The calendar is one row per holiday week and is
    broadcast only after its size is checked.
    """
    weeks = holiday_weeks_of(calendar).select("week_start", F.lit(1).alias("holiday_flag"))
    return (lookup_join(df, weeks, ["week_start"], "left")
            .withColumn("holiday_flag", F.coalesce(F.col("holiday_flag"), F.lit(0))))


def holiday_weeks(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each distinct panel week with its count of holiday dates and the flag."""
    weeks = panel.select("week_start").distinct()
    return (lookup_join(weeks, holiday_weeks_of(calendar), ["week_start"], "left")
            .select("week_start",
                    F.coalesce(F.col("n_holidays"), F.lit(0)).cast("int").alias("n_holidays"))
            .withColumn("holiday_flag", (F.col("n_holidays") > 0).cast("int")))


def _full_frame(agg: Column, n: int) -> Column:
    frame = in_week_order().rowsBetween(-n, -1)
    return F.when(F.count("value").over(frame) == n, agg.over(frame))


def window_features(panel: DataFrame) -> list[Column]:
    w = in_week_order()
    cols = [F.lag("value", k).over(w).alias(f"lag_{k}") for k in LAGS]
    for n in ROLLING_WINDOWS:
        cols.append(_full_frame(F.avg("value"), n).alias(f"roll_mean_{n}"))
        cols.append(_full_frame(F.stddev_samp("value"), n).alias(f"roll_std_{n}"))
    return cols


def feature_table(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """The panel plus the twelve model features (seven window, five calendar)."""
    featured = panel.select("*", *window_features(panel), *calendar_features(F.col("week_start")))
    out = holiday_flags(featured, calendar)
    return out.select(*panel.columns, *WINDOW_FEATURES,
                      "week_of_year", "month", "quarter", "day_of_week", "holiday_flag")


def with_holdout(panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Add ``row_from_end`` (1 = latest week) and ``is_holdout`` (the last n rows)."""
    rfe = F.row_number().over(Window.partitionBy("state").orderBy(F.col("week_start").desc()))
    return (panel.withColumn("row_from_end", rfe.cast("int"))
            .withColumn("is_holdout", F.col("row_from_end") <= holdout_weeks))


def impute_features(features: DataFrame, scope: str = "train") -> DataFrame:
    """Replace NULL window features by the region's column mean, else 0.

    With ``scope='train'`` the mean covers the region's training rows only, so
    holdout values never leak into training inputs; ``'all'`` covers every row.
    Expects ``is_holdout`` on the input.
    """
    if scope not in ("train", "all"):
        raise ValueError("scope must be 'train' or 'all'")
    in_scope = ~F.col("is_holdout") if scope == "train" else F.lit(True)
    filled = [F.coalesce(F.col(c), F.avg(F.when(in_scope, F.col(c))).over(by_state()), F.lit(0.0)).alias(c)
              for c in WINDOW_FEATURES]
    others = [c for c in features.columns if c not in WINDOW_FEATURES]
    return features.select(*others, *filled)


def minmax_scale(split: DataFrame) -> DataFrame:
    """Scale each region by its training minimum and range (a zero range counts as 1).

    Regions without training rows are left out. Nothing is clipped, so holdout
    values may fall outside 0..1; ``value = scaled * train_range + train_min``.
    """
    train_value = F.when(~F.col("is_holdout"), F.col("value"))
    lo = F.min(train_value).over(by_state())
    hi = F.max(train_value).over(by_state())
    rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
    return (split.withColumn("train_min", lo).withColumn("train_range", rng)
            .filter(F.col("train_min").isNotNull())
            .withColumn("scaled", (F.col("value") - F.col("train_min")) / F.col("train_range")))


def sequence_windows(split: DataFrame, lookback: int = SEQUENCE_LOOKBACK) -> DataFrame:
    """Scaled lookback windows (oldest first) and next-value targets of training rows."""
    scaled = minmax_scale(split).filter(~F.col("is_holdout"))
    w = in_week_order()
    lookback_col = F.array(*[F.lag("scaled", k).over(w) for k in range(lookback, 0, -1)])
    return (scaled
            .select("state", "week_start", lookback_col.alias("lookback"),
                    F.col("scaled").alias("target"),
                    F.row_number().over(w).alias("_rn"))
            .filter(F.col("_rn") > lookback)
            .drop("_rn"))


def next_step_rows(panel: DataFrame) -> DataFrame:
    """Window features of the week after each region's last week.

    With short history, a missing lag falls back to the mean of all values,
    rolling means use the rows available and deviations are 0. One window
    pass plus one aggregation on the same partitioning.
    """
    rfe = F.row_number().over(Window.partitionBy("state").orderBy(F.col("week_start").desc()))
    ranked = panel.withColumn("_rfe", rfe)
    v, r = F.col("value"), F.col("_rfe")
    aggs = [F.max("week_start").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.avg(v).alias("_mean")]
    for k in LAGS:
        aggs.append(F.max(F.when(r == k, v)).alias(f"_v{k}"))
    for n in ROLLING_WINDOWS:
        aggs.append(F.avg(F.when(r <= n, v)).alias(f"roll_mean_{n}"))
        aggs.append(F.stddev_samp(F.when(r <= n, v)).alias(f"_sd{n}"))
    g = ranked.groupBy("state").agg(*aggs)
    lag_cols = [(F.col(f"_v{k}") if k == 1 else
                 F.when(F.col("_n") >= k, F.col(f"_v{k}")).otherwise(F.col("_mean"))).alias(f"lag_{k}")
                for k in LAGS]
    std_cols = {n: F.when(F.col("_n") >= n, F.col(f"_sd{n}")).otherwise(F.lit(0.0)).alias(f"roll_std_{n}")
                for n in ROLLING_WINDOWS}
    week = F.date_add(F.col("_last"), 7)
    return g.select(
        "state", week.alias("week_start"), F.date_add(week, 6).alias("forecast_date"),
        *lag_cols,
        "roll_mean_4", std_cols[4], "roll_mean_8", std_cols[8])


def next_step_features(panel: DataFrame, calendar: DataFrame) -> DataFrame:
    """Next-week feature row per region, calendar and holiday columns included."""
    rows = next_step_rows(panel)
    with_cal = rows.select("*", *calendar_features(F.col("week_start")))
    return holiday_flags(with_cal, calendar).select(
        "state", "week_start", "forecast_date", *WINDOW_FEATURES,
        "week_of_year", "month", "quarter", "day_of_week", "holiday_flag")
