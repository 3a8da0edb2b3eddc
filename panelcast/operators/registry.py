"""The model registry: current comparison rows, winners and key lookups.

Training runs append comparison rows. A region's current rows are those of
its latest run, so a partial retrain replaces only the regions it covered
(an upsert by key). The registry keeps one winning model per region.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window, functions as F

from panelcast.config import DEFAULT_HORIZON, MAX_HORIZON
from panelcast.functions.keys import slug_form
from panelcast.operators.joins import lookup_join
from panelcast.operators.scoring import model_priority

COMPARISON_COLUMNS = ["state", "model", "best", "mae", "rmse", "mape", "run_id", "trained_at"]


def current_comparison(scores: DataFrame) -> DataFrame:
    """Rows of each region's latest run (latest ``trained_at``, then larger ``run_id``).

    Rows that agree on region, model and run are copies, so they are collapsed
    on those keys after the latest run is picked; both steps share one
    exchange on the region.
    """
    latest = F.max(F.struct("trained_at", "run_id")).over(Window.partitionBy("state"))
    return (scores.select(*COMPARISON_COLUMNS)
            .withColumn("_latest", latest)
            .filter(F.col("_latest.run_id") == F.col("run_id"))
            .drop("_latest")
            .dropDuplicates(["state", "model", "run_id"]))


def current_registry(comparison: DataFrame) -> DataFrame:
    """One winner per region: its ``best`` row, else the lowest MAPE, then family order."""
    order = Window.partitionBy("state").orderBy(
        F.col("best").desc(), F.col("mape").asc(), model_priority(F.col("model")), F.col("model"))
    return (comparison.withColumn("_rn", F.row_number().over(order))
            .filter(F.col("_rn") == 1)
            .select("state", F.col("model").alias("model_used"), "mae", "rmse", "mape",
                    "run_id", "trained_at"))


class ModelMatch(NamedTuple):
    matches: DataFrame           # one row per region with data: model_used and status
    registered_without_data: DataFrame  # registry regions that have no panel rows


def match_models(panel: DataFrame, registry: DataFrame) -> ModelMatch:
    """Pair every region with data with its saved model, compared exactly."""
    states = panel.select("state").distinct()
    reg = registry.select("state", "model_used")
    matches = (states.join(reg, "state", "left")
               .withColumn("status", F.when(F.col("model_used").isNotNull(), F.lit("ok"))
                           .otherwise(F.lit("no_model"))))
    orphans = reg.join(states, "state", "left_anti")
    return ModelMatch(matches, orphans)


def servable_keys(panel: DataFrame, registry: DataFrame) -> DataFrame:
    """Regions that have both data and a registered model."""
    return registry.select("state").join(panel.select("state").distinct(), "state", "left_semi")


def resolve_requests(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Validate each request's horizon and resolve its path text to a key.

    A path matches a key when both compare equal after turning hyphens into
    spaces and lower-casing; nothing is trimmed, and NULL or empty paths never
    match. Several matching keys resolve to the smallest in binary order. The
    key map has one row per comparable form and is broadcast only when its
    size is checked; otherwise the request side is salted against hot keys.
    """
    key_map = (keys.groupBy(slug_form(F.col("state")).alias("_form"))
               .agg(F.min("state").alias("matched")))
    with_form = requests.withColumn(
        "_form", F.when(F.col("state_path") != "", slug_form(F.col("state_path"))))
    joined = lookup_join(with_form, key_map, ["_form"], "left", derived=True)
    weeks_used = F.coalesce(F.col("weeks"), F.lit(DEFAULT_HORIZON)).cast("int")
    status = (F.when(F.col("weeks").isNotNull() & ~F.col("weeks").between(1, MAX_HORIZON), F.lit("bad_weeks"))
               .when(F.col("matched").isNull(), F.lit("not_found"))
               .otherwise(F.lit("ok")))
    return (joined.withColumn("status", status)
            .select("request_id", "received_at",
                    F.when(F.col("status") == "ok", F.col("matched")).alias("state"),
                    weeks_used.alias("weeks_used"), "status"))


def registry_lookup(resolved: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the saved winner and its metrics to each resolved request."""
    ok = resolved.filter(F.col("status") == "ok").select("request_id", "state", "weeks_used")
    reg = registry.select("state", "model_used", "mae", "rmse", "mape", "run_id")
    return lookup_join(ok, reg, ["state"], "inner", derived=True)
