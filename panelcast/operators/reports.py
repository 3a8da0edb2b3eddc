"""Exploratory and evaluation report tables.

Each function returns the table behind one chart of the service's reports.
Global lists that every region is compared against (the year list, the week
list, histogram bounds) are attached as scalar subqueries: Spark evaluates
them once and passes a bounded value to every task, with no join. The small
table they are drawn from is materialised first, so the raw input behind the
panel is scanned once rather than once per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from panelcast.config import MODEL_FAMILIES
from panelcast.functions.calendar import month_name
from panelcast.functions.numeric import exact_sum
from panelcast.operators.joins import lookup_join
from panelcast.operators.ranking import global_row_number
from panelcast.session import materialize


# ---------------------------------------------------------------- exploratory

def total_trend(panel: DataFrame) -> DataFrame:
    """Sum over all regions per week, with the number of regions reporting."""
    return panel.groupBy("week_start").agg(exact_sum(F.col("value")).alias("total_value"),
                                           F.count(F.lit(1)).alias("n_series"))


def series_totals(panel: DataFrame) -> DataFrame:
    return panel.groupBy("state").agg(exact_sum(F.col("value")).alias("total_value"))


def top_series(panel: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` regions with the largest totals; ties by key in binary order.

    The limit is the feature: only n rows reach the final single-task ranking.
    """
    order = [F.col("total_value").desc(), F.col("state").asc()]
    top = series_totals(panel).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_series_history(panel: DataFrame, n: int = 6) -> DataFrame:
    """Every panel row of the ``n`` largest regions, with the region's rank."""
    top = top_series(panel, n).select("state", "rank")
    return (panel.join(F.broadcast(top), "state", "inner")
            .select("state", "week_start", "value", "rank"))


def monthly_seasonality(panel: DataFrame) -> DataFrame:
    """Mean weekly value by the month of the week's Monday, pooled over regions and years."""
    m = F.month("week_start").cast("int")
    return (panel.groupBy(m.alias("month"))
            .agg(F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("n_rows"))
            .select("month", month_name(F.col("month")).alias("month_name"), "avg_value", "n_rows"))


def yoy_growth(panel: DataFrame) -> DataFrame:
    """Year-over-year change of each region's yearly total against the shared year list.

    The list holds every calendar year seen in the panel (bounded by the data's
    span). Each region gets one row per listed year after the first; a year the
    region skipped gives NULL totals rather than comparing non-neighbours.
    """
    yearly = materialize(panel.groupBy("state", F.year("week_start").alias("year")).agg(
        exact_sum(F.col("value")).alias("total")))
    years = yearly.select(F.sort_array(F.collect_set("year")).alias("y")).scalar()
    per_state = yearly.groupBy("state").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "total"))).alias("_totals"))
    listed = per_state.select("state", "_totals", F.explode(F.slice(years, 2, 100000)).alias("year"))
    return listed.select(
        "state", F.col("year").cast("int").alias("year"),
        F.element_at("_totals", F.col("year") - 1).alias("prev_total"),
        F.element_at("_totals", F.col("year")).alias("total"),
    ).withColumn("growth_pct", F.when(
        F.col("prev_total") != 0,
        100 * (F.col("total") - F.col("prev_total")) / F.col("prev_total")))


def missing_cells(panel: DataFrame) -> DataFrame:
    """0/1 matrix over every region and every week seen anywhere in the panel.

    Weeks are made distinct before they are listed, so the list is bounded by the
    calendar span. What a region lacks is the list less its own weeks.
    """
    per_state = materialize(panel.groupBy("state").agg(F.collect_set("week_start").alias("_own")))
    distinct = per_state.select(F.explode("_own").alias("week_start")).distinct()
    weeks = distinct.select(F.sort_array(F.collect_list("week_start")).alias("w")).scalar()
    present = per_state.select("state", F.explode("_own").alias("week_start"), F.lit(0).alias("missing"))
    absent = per_state.select("state", F.explode(F.array_except(weeks, F.col("_own"))).alias("week_start"),
                              F.lit(1).alias("missing"))
    return present.union(absent)


def log_histogram(spark: SparkSession, panel: DataFrame, bins: int = 60) -> DataFrame:
    """Counts of ln(1 + value) in equal-width bins; the last bin holds the maximum.

    Values at or below -1 have no logarithm and are left out. Empty bins are
    listed with a count of 0; when all values are equal they all fall in bin 1.
    """
    x = materialize(panel.filter(F.col("value") > -1).select(F.log1p("value").alias("x")))
    bounds = x.select(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / bins
    raw_bin = F.when(width > 0, F.floor((F.col("x") - lo) / width) + 1).otherwise(F.lit(1))
    counts = (x.groupBy(F.least(raw_bin, F.lit(bins)).cast("int").alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = frame.filter(hi.isNotNull())
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


# ----------------------------------------------------------------- evaluation

def model_averages(comparison: DataFrame) -> DataFrame:
    """Unweighted mean metrics per model family, ranked by mean MAPE."""
    out = comparison.groupBy("model").agg(
        F.avg("mae").alias("mean_mae"), F.avg("rmse").alias("mean_rmse"),
        F.avg("mape").alias("mean_mape"), F.count(F.lit(1)).alias("n_series"))
    # one row per model family: a handful of rows reach the ranking window
    rank = F.row_number().over(Window.orderBy(F.col("mean_mape").asc(), F.col("model").asc()))
    return out.withColumn("rank", rank.cast("int"))


def model_win_share(registry: DataFrame) -> DataFrame:
    """Wins per model family and their share of all registered regions."""
    n_states = registry.select(F.count(F.lit(1))).scalar()
    return (registry.groupBy(F.col("model_used").alias("model"))
            .agg(F.count(F.lit(1)).alias("wins"))
            .withColumn("share_pct", 100.0 * F.col("wins") / n_states))


def model_metric_summary(comparison: DataFrame) -> DataFrame:
    """Mean, median, minimum and maximum MAPE, wins and mean errors per family."""
    return comparison.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("mape").alias("mean_mape"),
        F.median("mape").alias("median_mape"),
        F.min("mape").alias("min_mape"),
        F.max("mape").alias("max_mape"),
        F.count_if(F.col("best")).alias("wins"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"))


def winner_leaderboard(registry: DataFrame) -> DataFrame:
    """Every region's winner ranked by MAPE, ties by key; ranks have no gaps.

    The rank is computed distributed (range partitions plus offsets), so the
    number of regions is not limited by one task.
    """
    ranked = global_row_number(registry.select("state", "model_used", "mape"),
                               [F.col("mape").asc_nulls_last(), F.col("state").asc()])
    return ranked.select("rank", "state", "model_used", "mape")


def mape_matrix(registry: DataFrame, comparison: DataFrame, n: int = 20) -> DataFrame:
    """Region-by-family MAPE for the ``n`` regions whose winners score lowest."""
    top = winner_leaderboard(registry).filter(F.col("rank") <= n).select(
        "state", "rank", F.col("mape").alias("best_mape"))
    wide = (lookup_join(comparison.select("state", "model", "mape"), top.select("state"), ["state"], "left_semi")
            .groupBy("state").pivot("model", MODEL_FAMILIES).agg(F.first("mape")))
    renamed = [F.col(m).alias(f"{m.lower()}_mape") for m in MODEL_FAMILIES]
    return top.join(wide.select("state", *renamed), "state", "left")
