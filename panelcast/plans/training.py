"""Training and serving jobs built on the model families.

``run_training`` is the tournament: every eligible series is fitted with all
families on its training weeks, scored on its holdout, and its winner saved
with the fitted parameters. Fits are written bucket by bucket (buckets are a
hash of the series key), so a rerun with the same work folder skips every
bucket that was already committed instead of refitting it. Forecasts come from
saved parameters; only series without usable ones are fitted again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from panelcast.config import DEFAULT_HORIZON, FIT_VERSION, MAX_HORIZON, MODEL_FAMILIES
from panelcast.functions.numeric import floor_at_zero, round2
from panelcast.models.runner import FALLBACK, OUTPUT_SCHEMA
from panelcast.operators import features, modeling, registry as reg_ops, saved_models, splits, stored_models
from panelcast.operators.ingest import upload_acceptance
from panelcast.operators.joins import lookup_join
from panelcast.plans import inputs
from panelcast.session import materialize, new_run_dir, shared_dir
from panelcast.sources.keyed_store import save_regions
from panelcast.sources.snapshots import read_if_present, read_parquet, write_parquet
from panelcast.sources.tables import read_table

TRAINING_COLUMNS = ["state", "model", "mae", "rmse", "mape", "best", "error"]
REGISTRY_COLUMNS = ["state", "model_used", "mae", "rmse", "mape", "train_end", "params"]

#: Joins an upload's or a fold's number and a region into one series key; cannot occur in text cells.
_SEP = "\u0001"

#: Buckets of series that are fitted at the same time; the next ones fill the cores that the slowest fits leave idle.
CONCURRENT_BUCKETS = 3


class TrainingOutput(NamedTuple):
    comparison: DataFrame  # state, model, mae, rmse, mape, best, error
    registry: DataFrame    # winners with the fitted parameters that serve them
    skipped: DataFrame     # ineligible series with the reason


def run_training(spark: SparkSession, panel: DataFrame, calendar: DataFrame, work_dir: str,
                 families: list[str] | None = None, n_buckets: int = 4,
                 lstm_options: dict | None = None) -> TrainingOutput:
    families = families or MODEL_FAMILIES
    frame = materialize(modeling.holdout_frame(panel, calendar).withColumn(
        "bucket", F.pmod(F.xxhash64("state"), F.lit(n_buckets)).cast("int")))

    def fit(b: int) -> str:
        part = _finished_part(spark, work_dir, b)
        if part is None:
            preds = modeling.fit_families(spark, frame.filter(F.col("bucket") == b), families, lstm_options)
            attempt = uuid.uuid4().hex[:12]
            part = write_parquet(preds, f"{work_dir}/fits/{b}-{attempt}")
            write_parquet(spark.createDataFrame([(part,)], "part string"), f"{work_dir}/finished/{b}-{attempt}")
        return part

    with ThreadPoolExecutor(CONCURRENT_BUCKETS) as pool:
        parts = list(pool.map(fit, range(n_buckets)))
    fits = spark.read.schema(OUTPUT_SCHEMA).parquet(*parts)
    # each attempt writes its own result snapshot; the committed fits are shared
    results = f"{work_dir}/results/{uuid.uuid4().hex[:12]}"
    comparison = modeling.score_predictions(fits)
    write_parquet(comparison, f"{results}/comparison")
    comparison = read_parquet(spark, f"{results}/comparison")
    winners = comparison.filter("best").select("state", "model", "mae", "rmse", "mape")
    params = fits.filter(F.col("params").isNotNull()).select("state", "model", "params")
    trained_to = frame.filter(F.col("role") == "history").groupBy("state").agg(F.max("week_start").alias("train_end"))
    registry = (winners.join(params, ["state", "model"]).join(trained_to, "state")
                .withColumnRenamed("model", "model_used").select(*REGISTRY_COLUMNS))
    write_parquet(registry, f"{results}/registry")
    skipped = splits.eligible_series(panel).filter(~F.col("eligible")).select("state", "n_rows", "reason")
    write_parquet(skipped, f"{results}/skipped")
    return TrainingOutput(comparison.select(*TRAINING_COLUMNS), read_parquet(spark, f"{results}/registry"),
                          read_parquet(spark, f"{results}/skipped"))


def _finished_part(spark: SparkSession, work_dir: str, bucket: int) -> str | None:
    """Where an earlier attempt left the bucket's fits, if it finished.

    Each attempt writes to a folder of its own and names it in a record written
    afterwards, so what a stopped attempt left behind is never read.
    """
    records = read_if_present(spark, f"{work_dir}/finished/{bucket}-*", "part string")
    row = records.first() if records is not None else None
    return row["part"] if row else None


def training_dir(spark: SparkSession, panel: DataFrame, calendar: DataFrame, **settings) -> str:
    """The work folder of a training run, named by its input rows and settings.

    A run that was stopped finds its finished fits there when it starts again;
    any other input gets another folder.
    """
    seen = []
    for rows in (panel.select("state", "week_start", "value"), features.holiday_weeks_of(calendar)):
        row = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
        seen.append([str(v) for v in row])
    name = hashlib.sha256(json.dumps([FIT_VERSION, MODEL_FAMILIES, seen, settings], sort_keys=True).encode()).hexdigest()[:24]
    return f"{shared_dir(spark)}/panelcast/training/{name}"


class TrainingRun(NamedTuple):
    panel: DataFrame
    calendar: DataFrame
    output: TrainingOutput


def train_uploads(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The tournament over the accepted uploads; takes over what an earlier run on the same rows finished."""
    panel, calendar = materialize(inputs.weekly_panel(spark, data_dir)), inputs.calendar(spark, data_dir)
    return TrainingRun(panel, calendar, run_training(spark, panel, calendar, training_dir(spark, panel, calendar)))


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model tournament over every eligible series; returns the comparison rows."""
    return train_uploads(spark, data_dir).output.comparison


def train_all_models_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' winner of the tournament with its metrics and all that a forecast needs."""
    return train_uploads(spark, data_dir).output.registry


def train_and_forecast(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """A whole training run, then a forecast of every series from what was saved.

    Next to the tournament's tables, the weekly features and the winners from
    the most to the least accurate are written.
    """
    run = train_uploads(spark, data_dir)
    folder = new_run_dir(spark, "train-and-forecast")
    write_parquet(features.feature_table(run.panel, run.calendar), f"{folder}/features")
    write_parquet(run.output.skipped, f"{folder}/skipped")
    registry = run.output.registry
    write_parquet(registry.drop("params").orderBy("mape", "state"), f"{folder}/winners")
    forecast = stored_models.forecast_from_registry(registry, run.panel, run.calendar, h)
    return forecast.join(registry.select("state", "model_used", "mape"), "state")


def rolling_backtest(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """The tournament at ``folds`` cut-offs per series, each 8 weeks before the one before it.

    Every fold of a series is fitted as a series of its own, so all folds run side by side.
    """
    panel, calendar = materialize(inputs.weekly_panel(spark, data_dir)), inputs.calendar(spark, data_dir)
    place = F.row_number().over(Window.partitionBy("state").orderBy(F.col("week_start").desc()))
    fold = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")
    cut = (panel.withColumn("_place", place).select("*", fold).filter(F.col("_place") > 8 * (F.col("fold") - 1))
           .withColumn("state", F.concat_ws(_SEP, F.col("fold").cast("string"), F.col("state"))).select(*panel.columns))
    out = run_training(spark, cut, calendar, training_dir(spark, panel, calendar, folds=folds))
    ends = (features.with_holdout(cut).filter(~F.col("is_holdout")).groupBy("state").agg(F.max("week_start").alias("train_end")))
    return out.comparison.join(ends, "state").select(
        F.split_part("state", F.lit(_SEP), F.lit(1)).cast("int").alias("fold"),
        F.substring_index("state", _SEP, -1).alias("state"), "model", "train_end", "mae", "rmse", "mape", "best", "error")


# ------------------------------------------------------------------ serving

class ServedForecast(NamedTuple):
    forecasts: DataFrame   # every served series, fallback rows included
    fallbacks: DataFrame   # the rows served by fallback trees


FORECAST_COLUMNS = ["state", "week_number", "week_start", "forecast_date", "predicted",
                    "model_used", "mae", "rmse", "mape", "fallback_reason"]


def serve_registered(spark: SparkSession, panel: DataFrame, calendar: DataFrame, registry: DataFrame,
                     h: int = DEFAULT_HORIZON, saved: DataFrame | None = None,
                     lstm_options: dict | None = None) -> ServedForecast:
    """Forecast each registered series that has data with its winning family.

    Parameters come from the registry's ``params`` or from ``saved`` models, and
    nothing that has usable ones is fitted. The others get fallback trees, which
    carry their own holdout metrics and the reason. A registry without either
    names families only; these are fitted on the full history, and fallback
    trees stand in where that fails.
    """
    registry = registry.filter(F.col("state").isNotNull())
    winners = registry.select("state", F.col("model_used").alias("model"))
    if "params" in registry.columns:
        replayed = materialize(stored_models.replay_registry(registry.select("state", "model_used", "params"), panel, calendar, h))
        points = saved_models.future_points(replayed.filter("error IS NULL"))
        to_fit = replayed.filter("error IS NOT NULL").select("state", F.lit(FALLBACK).alias("model"), F.col("error").alias("reason"))
    elif saved is not None:
        models = materialize(saved_models.with_history(winners.join(saved, ["state", "model"], "left"), panel))
        points = saved_models.serve_all(models, calendar, h)
        reason = F.when(F.col("saved_at").isNull(), "not_saved").otherwise(F.col("status"))
        to_fit = models.filter(~F.col("status").isin("ok", "no_data") & (F.col("n_rows") > 0)).select(
            "state", F.lit(FALLBACK).alias("model"), reason.alias("reason"))
    else:
        points = None
        to_fit = lookup_join(winners, panel.select("state").distinct(), ["state"], "left_semi", derived=True).withColumn(
            "reason", F.lit(None).cast("string"))
    to_fit = materialize(to_fit)
    own = lookup_join(panel, to_fit.select("state"), ["state"], "left_semi")
    fitted = materialize(modeling.fit_family_per_series(
        spark, modeling.forecast_frame(own, calendar, h), to_fit.select("state", "model"), lstm_options, fall_back=True)
        .filter(F.col("error").isNull()).drop("params").join(to_fit.select("state", "reason"), "state")
        .withColumn("fallback_reason", F.coalesce("fallback_reason", "reason")))
    stand_ins = fitted.filter(F.col("model") == FALLBACK).select("state", "model").distinct()
    holdout = modeling.holdout_frame(lookup_join(own, stand_ins.select("state"), ["state"], "left_semi", derived=True), calendar)
    own_scores = modeling.score_predictions(modeling.fit_family_per_series(spark, holdout, stand_ins)).select(
        "state", "mae", "rmse", "mape")
    metrics = registry.select("state", "mae", "rmse", "mape")
    rows = modeling.forecast_rows(fitted, "model", "fallback_reason").withColumnRenamed("model", "model_used")
    parts = [rows.filter(F.col("model_used") != FALLBACK).join(metrics, "state", "left"),
             rows.filter(F.col("model_used") == FALLBACK).join(own_scores, "state", "left")]
    if points is not None:
        parts.append(points.join(registry.select("state", "model_used", "mae", "rmse", "mape"), "state")
                     .withColumn("fallback_reason", F.lit(None).cast("string")))
    every = parts[0].select(*FORECAST_COLUMNS)
    for part in parts[1:]:
        every = every.unionByName(part.select(*FORECAST_COLUMNS))
    every = every.withColumn("predicted", round2(floor_at_zero(F.col("predicted"))))
    return ServedForecast(every, every.filter(F.col("model_used") == FALLBACK))


def _served(spark: SparkSession, data_dir: str, h: int, registry: DataFrame | None = None) -> ServedForecast:
    registry = inputs.model_registry(spark, data_dir) if registry is None else registry
    return serve_registered(spark, materialize(inputs.weekly_panel(spark, data_dir)), inputs.calendar(spark, data_dir),
                            registry, h, read_table(spark, data_dir, "saved_models"))


def forecast_all_series(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast every registered series with data from its saved winner, with its validation metrics."""
    return _served(spark, data_dir, h).forecasts


def fallback_forecast(spark: SparkSession, data_dir: str, h: int = DEFAULT_HORIZON) -> DataFrame:
    """Only the series served by fallback trees, with the reason why their saved model was not."""
    return _served(spark, data_dir, h).fallbacks


# ---------------------------------------------------------------- retraining

STORE_COLUMNS = ["state", "model_used", "mae", "rmse", "mape", "train_end", "params", "coefficients", "trees"]


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the series of accepted uploads that asked for it and upsert comparison and registry.

    Series not covered keep their current rows and saved parameters; retrained
    series get the new run's (run id one above the latest, stamped with the
    newest such upload's receipt time). The registry is a model store, of which
    only the buckets of retrained series are written again.
    """
    uploads = upload_acceptance(read_table(spark, data_dir, "uploads"))
    asked = uploads.filter(F.col("accepted") & F.col("retrain")).select("upload_id", "uploaded_at")
    obs = inputs.observations(spark, data_dir)
    states = lookup_join(obs.select("state", "upload_id"), asked.select("upload_id"), ["upload_id"],
                         "left_semi").select("state").distinct()
    panel, calendar = inputs.weekly_panel(spark, data_dir), inputs.calendar(spark, data_dir)
    wanted = materialize(lookup_join(panel, states, ["state"], "left_semi", derived=True))
    trained = run_training(spark, wanted, calendar, training_dir(spark, wanted, calendar))
    work = new_run_dir(spark, "refresh")
    current = inputs.comparison(spark, data_dir)
    run_id = current.select((F.max("run_id") + 1).alias("r")).scalar()
    stamp = asked.select(F.max("uploaded_at")).scalar()
    new_rows = (trained.comparison.filter(F.col("error").isNull())
                .select("state", "model", "best", "mae", "rmse", "mape",
                        run_id.alias("run_id"), stamp.alias("trained_at")))
    kept = current.join(new_rows.select("state").distinct(), "state", "left_anti")
    write_parquet(kept.unionByName(new_rows), f"{work}/comparison-upserted")
    saved = read_table(spark, data_dir, "saved_models").withColumnRenamed("model", "model_used").drop("saved_at")
    known = (inputs.model_registry(spark, data_dir).join(saved, ["state", "model_used"], "left")
             .withColumn("params", F.lit(None).cast("map<string,array<double>>")).select(*STORE_COLUMNS))
    save_regions(spark, f"{work}/registry", known)
    save_regions(spark, f"{work}/registry", trained.registry.select(
        *REGISTRY_COLUMNS, F.lit(None).cast("array<double>").alias("coefficients"),
        F.lit(None).cast(known.schema["trees"].dataType).alias("trees")))
    return read_parquet(spark, f"{work}/comparison-upserted")


# ------------------------------------------------------------------ backtest

def quick_backtest(spark: SparkSession, data_dir: str, keys: list[str] | None = None) -> DataFrame:
    """Trees-only backtest: holdout MAE and MAPE, then an 8-week forecast, per series.

    ``keys`` restricts the run to chosen series; by default every eligible
    series is backtested.
    """
    panel = materialize(inputs.weekly_panel(spark, data_dir))
    if keys is not None:
        panel = splits.select_series(spark, panel, keys).rows
    calendar = inputs.calendar(spark, data_dir)
    hold = materialize(modeling.fit_families(spark, modeling.holdout_frame(panel, calendar), [FALLBACK]).drop("params"))
    scores = modeling.score_predictions(hold).select("state", "mae", "mape")
    n_rows = F.count(F.lit(1)).over(modeling.by_state())
    eligible_panel = panel.withColumn("_n", n_rows).filter(splits.is_eligible(F.col("_n"))).drop("_n")
    fut_frame = modeling.forecast_frame(eligible_panel, calendar, 8)
    fut = modeling.fit_families(spark, fut_frame, [FALLBACK])
    rows = (hold.select("state", F.lit("holdout").alias("kind"), "step", "week_start", "actual", "predicted", "error")
            .unionByName(fut.select("state", F.lit("forecast").alias("kind"), "step", "week_start",
                                    "actual", "predicted", "error")))
    return rows.join(scores, "state", "left").withColumn("model", F.lit("XGBoost"))


# --------------------------------------------------------- request answering

def _documents(forecasts: DataFrame) -> DataFrame:
    point = F.struct(F.col("week_number"), F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
                     F.col("predicted").alias("predicted_sales"))
    return forecasts.groupBy("state", "model_used", "mae", "rmse", "mape").agg(
        F.array_sort(F.collect_list(point)).alias("points"))


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged request with its series' forecast points and metrics, or an error.

    Each requested series is forecast once for the longest horizon; requests
    then take the first ``weeks_used`` points. The per-series documents are
    one row per series, broadcast when their count is checked small, so the
    many requests for a popular region never meet in one task.
    """
    from panelcast.plans.evaluation import resolve_forecast_requests
    resolved = materialize(resolve_forecast_requests(spark, data_dir))
    asked = resolved.filter(F.col("status") == "ok").select("state").distinct()
    registry = lookup_join(inputs.model_registry(spark, data_dir), asked, ["state"], "left_semi", derived=True)
    docs = _documents(_served(spark, data_dir, MAX_HORIZON, registry).forecasts)
    joined = lookup_join(resolved, docs, ["state"], "left", derived=True)
    ok = (F.col("status") == "ok") & F.col("points").isNotNull()
    return joined.select(
        "request_id", "received_at", "state", "weeks_used", "status",
        F.when(ok, F.col("model_used")).alias("model_used"),
        F.when(ok, F.struct("mae", "rmse", "mape")).alias("validation_metrics"),
        F.when(ok, F.slice("points", 1, F.col("weeks_used"))).alias("forecast"),
        F.when(F.col("status") != "ok", F.col("status"))
         .when(F.col("points").isNull(), F.lit("no_forecast")).alias("error"))


# ----------------------------------------------------------- upload forecasts

def upload_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted upload: prepare its own rows, optionally retrain, forecast each series.

    Each (upload, region) pair is its own series: the key is the upload id and
    the region joined by a separator that cannot occur in text cells, so all
    panel, feature and model operators apply unchanged. Uploads that ask for
    retraining choose their model by a fresh tournament on their own data; the
    others use the region's saved winner on the upload's rows. Where either
    cannot be served, fallback trees are fitted to the upload's rows. The
    horizon is the upload's requested weeks (8 when missing).
    """
    from panelcast.operators import ingest as ingest_ops, panel as panel_ops
    rows = read_table(spark, data_dir, "workbook_rows")
    uploads = upload_acceptance(read_table(spark, data_dir, "uploads")).filter("accepted")
    obs = ingest_ops.parsed_rows(rows, uploads, ingest_ops.sale_date_dictionary(rows))
    keyed = obs.withColumn("state", F.concat_ws(_SEP, F.col("upload_id").cast("string"), F.col("state")))
    panel = materialize(panel_ops.weekly_panel(panel_ops.weekly_totals(keyed)))
    calendar = inputs.calendar(spark, data_dir)
    series = panel.select("state").distinct().select(
        "state",
        F.split_part("state", F.lit(_SEP), F.lit(1)).cast("bigint").alias("upload_id"),
        F.substring_index("state", _SEP, -1).alias("region"))
    series = materialize(series.join(uploads.select("upload_id", "retrain", "weeks"), "upload_id", "inner"))
    as_saved = series.filter(~F.col("retrain")).select("state", "region")
    registry = as_saved.join(inputs.model_registry(spark, data_dir).withColumnRenamed("state", "region"), "region").drop("region")
    saved = as_saved.join(read_table(spark, data_dir, "saved_models").withColumnRenamed("state", "region"), "region").drop("region")
    retrain_panel = materialize(lookup_join(panel, series.filter("retrain").select("state"), ["state"], "left_semi"))
    trained = run_training(spark, retrain_panel, calendar, training_dir(spark, retrain_panel, calendar))
    served = (serve_registered(spark, panel, calendar, registry, MAX_HORIZON, saved).forecasts
              .unionByName(serve_registered(spark, panel, calendar, trained.registry, MAX_HORIZON).forecasts))
    horizon = F.coalesce(F.col("weeks"), F.lit(DEFAULT_HORIZON))
    point = F.struct("week_number", F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
                     F.col("predicted").alias("predicted_sales"))
    answers = (served.join(series.select("state", "weeks"), "state").filter(F.col("week_number") <= horizon)
               .groupBy("state", "model_used", "mape").agg(F.array_sort(F.collect_list(point)).alias("forecast")))
    return series.join(answers, "state", "left").select(
        "upload_id", F.col("region").alias("state"), "model_used", "mape", "forecast",
        F.when(F.col("forecast").isNull(), F.when(F.col("retrain"), "too_short").otherwise("no_model")).alias("error"))
