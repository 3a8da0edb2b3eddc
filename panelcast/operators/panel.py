"""From clean observations to a regular weekly panel.

Observations are summed per region and Monday-to-Sunday week. Each region's
own spacing is detected, and the periods missing between its first and last
week are inserted and filled forward. Regions never share values.

All per-region windows here run over weekly rows, whose number per region is
bounded by the calendar span, not by how many raw rows a region has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from panelcast.functions.calendar import week_monday
from panelcast.functions.numeric import exact_sum

DEFAULT_STEP_DAYS = 7


def by_state() -> Window:
    return Window.partitionBy("state")


def in_week_order() -> Window:
    return Window.partitionBy("state").orderBy("week_start")


def weekly_totals(observations: DataFrame) -> DataFrame:
    """One row per region and week with at least one observation.

    Rows whose date or amount is NULL (cells that did not parse) are not
    counted, so this accepts both clean observations and ``parsed_rows``. The
    sum is accumulated map-side before the shuffle, so a region holding a
    large share of rows sends at most one partial row per week and task.
    """
    valid = F.col("obs_date").isNotNull() & F.col("value").isNotNull()
    return (observations
            .groupBy("state", week_monday(F.col("obs_date")).alias("week_start"))
            .agg(exact_sum(F.when(valid, F.col("value"))).alias("value"),
                 F.count_if(valid).alias("n_obs"))
            .filter(F.col("n_obs") > 0))


def _with_cadence(weekly: DataFrame) -> DataFrame:
    """Weekly rows plus the region's ``step_days`` and ``n_weeks``.

    The step is the common gap between neighbouring weeks when a region has at
    least three weeks and all gaps are equal; otherwise seven days.
    """
    gap = F.datediff(F.col("week_start"), F.lag("week_start").over(in_week_order()))
    with_gap = weekly.withColumn("_gap", gap)
    n_weeks = F.count(F.lit(1)).over(by_state())
    min_gap = F.min("_gap").over(by_state())
    max_gap = F.max("_gap").over(by_state())
    step = F.when((n_weeks >= 3) & (min_gap == max_gap), min_gap).otherwise(F.lit(DEFAULT_STEP_DAYS))
    return (with_gap
            .withColumn("n_weeks", n_weeks)
            .withColumn("step_days", step.cast("int"))
            .drop("_gap"))


def infer_cadence(weekly: DataFrame) -> DataFrame:
    """One row per region: its detected ``step_days`` and its number of weeks."""
    return (weekly.groupBy("state")
            .agg(F.sort_array(F.collect_list("week_start")).alias("_weeks"))
            .select("state", *_cadence_of_sorted_weeks(F.col("_weeks"))))


def _cadence_of_sorted_weeks(weeks):
    gaps = F.transform(F.slice(weeks, 2, F.greatest(F.size(weeks) - 1, F.lit(0))),
                       lambda w, i: F.datediff(w, F.element_at(weeks, i + 1)))
    n = F.size(weeks)
    step = (F.when((n >= 3) & (F.array_min(gaps) == F.array_max(gaps)), F.array_min(gaps))
             .otherwise(F.lit(DEFAULT_STEP_DAYS)))
    return [step.cast("int").alias("step_days"), n.cast("bigint").alias("n_weeks")]


def weekly_panel(weekly: DataFrame) -> DataFrame:
    """Regular panel: every step from each region's first to last week.

    Each observed week is expanded over the gap up to its successor; inserted
    dates carry the value of the latest observed week before them and are
    marked ``is_filled``. No join is needed, only one window per region.
    """
    cadence = _with_cadence(weekly).withColumn("_next", F.lead("week_start").over(in_week_order()))
    span = F.coalesce(F.datediff(F.col("_next"), F.col("week_start")), F.col("step_days"))
    n_slots = F.greatest(F.ceil(span / F.col("step_days")), F.lit(1)).cast("int")
    expanded = cadence.withColumn("_k", F.explode(F.sequence(F.lit(0), n_slots - 1)))
    return expanded.select(
        "state",
        F.date_add(F.col("week_start"), F.col("_k") * F.col("step_days")).alias("week_start"),
        "value",
        (F.col("_k") > 0).alias("is_filled"),
    )


def list_series(weekly: DataFrame) -> DataFrame:
    """Distinct region keys with their number of weeks and first and last week."""
    return (weekly.groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_weeks"),
                 F.min("week_start").alias("first_week"),
                 F.max("week_start").alias("last_week")))
