"""Holdout splits, eligibility, profiles and selections of the panel."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelcast.functions.numeric import exact_sum
from panelcast.config import HOLDOUT_WEEKS, MIN_SEQUENCE_TRAIN_ROWS, MIN_TRAIN_ROWS
from panelcast.operators.features import with_holdout
from panelcast.operators.joins import lookup_join

PANEL_COLUMNS = ["state", "week_start", "value", "is_filled"]


def holdout_split(panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Panel rows with ``row_from_end`` and ``is_holdout``; cut-offs differ per region."""
    return with_holdout(panel.select(*PANEL_COLUMNS), holdout_weeks)


def is_eligible(n_rows: Column, holdout_weeks: int = HOLDOUT_WEEKS,
                min_train_rows: int = MIN_TRAIN_ROWS) -> Column:
    """A region can be fitted when it has a full holdout and enough training rows."""
    return (n_rows - holdout_weeks >= min_train_rows) & (n_rows >= holdout_weeks)


def eligible_series(panel: DataFrame, holdout_weeks: int = HOLDOUT_WEEKS,
                    min_train_rows: int = MIN_TRAIN_ROWS,
                    min_sequence_rows: int = MIN_SEQUENCE_TRAIN_ROWS) -> DataFrame:
    """Per region: row counts, whether it can be fitted, and why not."""
    out = panel.groupBy("state").agg(F.count(F.lit(1)).alias("n_rows"))
    train = F.greatest(F.col("n_rows") - holdout_weeks, F.lit(0))
    return (out.withColumn("train_rows", train.cast("bigint"))
            .withColumn("eligible", is_eligible(F.col("n_rows"), holdout_weeks, min_train_rows))
            .withColumn("sequence_eligible", F.col("train_rows") >= min_sequence_rows)
            .withColumn("reason", F.when(~F.col("eligible"), F.lit("too_short"))))


def series_profile(split: DataFrame) -> DataFrame:
    """Per region: first and last week, training, holdout and filled rows, value range."""
    return split.groupBy("state").agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_if(~F.col("is_holdout")).alias("train_rows"),
        F.count_if(F.col("is_holdout")).alias("holdout_rows"),
        F.count_if(F.col("is_filled")).alias("filled_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        exact_sum(F.col("value")).alias("total_value"))


def panel_profile(panel: DataFrame) -> DataFrame:
    """One row describing the whole panel."""
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("state").alias("n_series"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.count_if(F.col("is_filled")).alias("filled_rows"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


class SeriesSelection(NamedTuple):
    rows: DataFrame          # panel rows of the requested keys
    missing_keys: DataFrame  # requested keys without any panel row


def select_series(spark: SparkSession, panel: DataFrame, keys: list[str]) -> SeriesSelection:
    """Restrict the panel to the requested keys, compared exactly.

    The key list is a caller's parameter, so its size is known; it is
    deduplicated first so a repeated key never repeats rows.
    """
    wanted = spark.createDataFrame([(k,) for k in keys], "state string").distinct()
    rows = lookup_join(panel.select(*PANEL_COLUMNS), wanted, ["state"], "left_semi")
    present = panel.select("state").distinct()
    missing = wanted.join(present, "state", "left_anti")
    return SeriesSelection(rows, missing)


def recent_history(split: DataFrame, n: int = 26) -> DataFrame:
    """The last ``n`` rows of each region (all of them when it has fewer)."""
    return (split.filter(F.col("row_from_end") <= n)
            .select("state", "week_start", "value", "is_filled", "row_from_end"))
