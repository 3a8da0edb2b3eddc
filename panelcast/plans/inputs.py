"""Lazy building blocks shared by the jobs: the clean panel, the registry and friends.

Nothing here runs until a job acts on it; Catalyst sees each job's whole plan,
prunes columns down to the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features, ingest, panel, registry, splits
from panelcast.sources.tables import read_table


def sale_dates(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The parsed dictionary of distinct sale_date texts (None when too large to broadcast)."""
    return ingest.sale_date_dictionary(read_table(spark, data_dir, "workbook_rows"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest(read_table(spark, data_dir, "workbook_rows"), read_table(spark, data_dir, "uploads"),
                         sale_dates(spark, data_dir))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.parsed_rows(read_table(spark, data_dir, "workbook_rows"), read_table(spark, data_dir, "uploads"),
                              sale_dates(spark, data_dir))


def weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.weekly_totals(parsed(spark, data_dir))


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.weekly_panel(weekly(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.holdout_split(weekly_panel(spark, data_dir))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_table(weekly_panel(spark, data_dir), calendar(spark, data_dir))


def comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.current_comparison(read_table(spark, data_dir, "model_scores"))


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.current_registry(comparison(spark, data_dir))
