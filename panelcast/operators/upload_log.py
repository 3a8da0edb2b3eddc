"""Stored weekly totals that uploads change one after another.

A total is kept as an exact decimal part and a remainder (see ``exact_sum``), so
totals of different uploads can be added in any grouping and give the same sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from panelcast.functions.calendar import week_monday
from panelcast.functions.keys import slug_form
from panelcast.functions.numeric import exact_parts, exact_sum
from panelcast.operators.joins import lookup_join
from panelcast.session import materialize
from panelcast.sources.keyed_store import read_store, save_regions

LOG_COLUMNS = ["upload_id", "state", "week_start", "value_before", "value_after", "n_obs"]


def upload_weeks(parsed: DataFrame) -> DataFrame:
    """Exact partial totals per upload, region and week of parsed rows."""
    valid = F.col("obs_date").isNotNull() & F.col("value").isNotNull()
    fixed, rest = exact_parts(F.when(valid, F.col("value")))
    return (parsed.groupBy("upload_id", "state", week_monday(F.col("obs_date")).alias("week_start"))
            .agg(F.sum(fixed).cast("decimal(38,10)").alias("fixed"), F.sum(rest).alias("rest"), F.count_if(valid).alias("n_obs"))
            .filter(F.col("n_obs") > 0))


def _value(fixed: Column, rest: Column) -> Column:
    return fixed.cast("double") + rest


def log_changes(weeks: DataFrame, uploads: DataFrame) -> DataFrame:
    """What each upload changed, from ``upload_weeks`` and the uploads' ``uploaded_at``; ties by upload id."""
    key = ["state", "week_start"]
    in_order = Window.partitionBy(*key).orderBy("uploaded_at", "upload_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = lookup_join(weeks, uploads.select("upload_id", "uploaded_at"), ["upload_id"], "inner")
    after = timed.withColumn("value_after", _value(F.sum("fixed").over(so_far), F.sum("rest").over(so_far)))
    return after.withColumn("value_before", F.lag("value_after").over(in_order)).select(*LOG_COLUMNS)


def merge_totals(weeks: DataFrame) -> DataFrame:
    """One row per region and week from partial totals."""
    return weeks.groupBy("state", "week_start").agg(
        F.sum("fixed").cast("decimal(38,10)").alias("fixed"), F.sum("rest").alias("rest"), F.sum("n_obs").alias("n_obs"))


def as_weekly_totals(totals: DataFrame) -> DataFrame:
    """Merged totals as ``weekly_totals`` gives them."""
    return totals.select("state", "week_start", _value(F.col("fixed"), F.col("rest")).alias("value"), "n_obs")


def stored_weekly_totals(spark: SparkSession, store: str) -> DataFrame:
    return as_weekly_totals(read_store(spark, store))


def apply_upload(spark: SparkSession, store: str, weeks: DataFrame) -> DataFrame:
    """Adds a later upload's ``upload_weeks`` to the store and returns what it changed.

    Only the regions of the upload are read and written again.
    """
    weeks = materialize(weeks)
    regions = weeks.select("state").distinct()
    stored, nothing = read_store(spark, store), weeks.filter("false").drop("upload_id")
    known = materialize(lookup_join(nothing if stored is None else stored.select(nothing.columns), regions, ["state"], "left_semi", derived=True))
    before = known.select("state", "week_start", *[F.col(c).alias(f"_{c}") for c in ("fixed", "rest")])
    total = _value(F.col("fixed") + F.coalesce("_fixed", F.lit(0)), F.col("rest") + F.coalesce("_rest", F.lit(0.0)))
    changes = materialize(weeks.join(before, ["state", "week_start"], "left")
                          .withColumn("value_before", _value(F.col("_fixed"), F.col("_rest")))
                          .withColumn("value_after", total).select(*LOG_COLUMNS))
    save_regions(spark, store, merge_totals(known.unionByName(weeks.drop("upload_id"))))
    return changes


def split_series(weekly: DataFrame) -> DataFrame:
    """Regions of ``weekly`` totals whose names differ only in hyphens, case or outer spaces.

    ``main_state`` is the spelling with the most rows, ties by the smallest.
    """
    keys = weekly.groupBy("state").agg(F.sum("n_obs").alias("n_obs"), exact_sum(F.col("value")).alias("total"),
                                       F.count(F.lit(1)).alias("n_weeks"))
    same = Window.partitionBy(F.btrim(slug_form(F.col("state")), F.lit(" ")))
    most = F.min_by("state", F.struct(-F.col("n_obs"), F.col("state"))).over(same)
    return (keys.select("state", most.alias("main_state"), "n_obs", "total", "n_weeks", F.count(F.lit(1)).over(same).alias("_spellings"))
            .filter(F.col("_spellings") > 1).drop("_spellings"))
