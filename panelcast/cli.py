"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files panelcast.zip -m panelcast JOB DATA_DIR OUT_DIR
    python -m panelcast --list

``DATA_DIR`` holds the input tables; ``OUT_DIR`` must not exist yet (results
are never written over). Spark settings come from the usual configuration,
and ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from panelcast.plans import evaluation, ingest, models, panel, reporting, training
from panelcast.streaming import jobs as streaming

JOBS = {
    "ingest_uploads": ingest.ingest_uploads,
    "ingest_rejects": ingest.ingest_rejects,
    "upload_quality": ingest.upload_quality,
    "weekly_totals": panel.weekly_totals,
    "weekly_totals_as_of": ingest.weekly_totals_as_of,
    "weekly_panel": panel.weekly_panel,
    "prepare_panel": panel.prepare_panel,
    "eligible_series": panel.eligible_series,
    "series_profile": panel.series_profile,
    "panel_profile": panel.panel_profile,
    "current_comparison": evaluation.current_comparison,
    "current_registry": evaluation.current_registry,
    "comparison_csv_export": evaluation.comparison_csv_export,
    "resolve_forecast_requests": evaluation.resolve_forecast_requests,
    "eda_report": reporting.eda_report,
    "evaluation_report": reporting.evaluation_report,
    "forecast_documents": reporting.forecast_documents,
    "fit_seasonal_arima": models.fit_seasonal_arima,
    "fit_trend_seasonal": models.fit_trend_seasonal,
    "fit_boosted_trees": models.fit_boosted_trees,
    "fit_lstm": models.fit_lstm,
    "holdout_error_by_step": models.holdout_error_by_step,
    "train_all_models": training.train_all_models,
    "forecast_all_series": training.forecast_all_series,
    "refresh_models": training.refresh_models,
    "quick_backtest": training.quick_backtest,
    "answer_forecast_requests": training.answer_forecast_requests,
    "upload_and_forecast": training.upload_and_forecast,
    "stream_ingest_uploads": streaming.stream_ingest_uploads,
    "stream_weekly_totals": streaming.stream_weekly_totals,
    "stream_resolve_requests": streaming.stream_resolve_requests,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelcast", description="Run one panelcast job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.out_dir:
        parser.error("give a known job, a data folder and an output folder")
    from panelcast.session import build_session
    spark = build_session(app_name=f"panelcast-{args.job}")
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
