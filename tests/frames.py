"""Small hand-built inputs for unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PANEL_SCHEMA = "state string, week_start date, value double, is_filled boolean"
OBS_SCHEMA = "state string, obs_date date, value double, upload_id bigint"


def weekly_series(spark: SparkSession, state: str, start: dt.date, values: list[float],
                  step_days: int = 7) -> DataFrame:
    rows = [(state, start + dt.timedelta(days=step_days * i), float(v), False) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def observations(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(s, d, float(v), 1) for s, d, v in rows], OBS_SCHEMA)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
