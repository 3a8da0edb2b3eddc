"""Uploads applied one by one to stored weekly totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelcast.operators import panel as panel_ops, upload_log
from tests.frames import d


def parsed(spark, rows):
    return spark.createDataFrame([(u, s, d(day), v) for u, s, day, v in rows],
                                 "upload_id long, state string, obs_date date, value double")


# made-up sales; 0.1 + 0.2 + 0.3 depends on the order when doubles are added
UPLOADS = [
    [(1, "A", "2021-03-01", 0.1), (1, "A", "2021-03-02", 0.2), (1, "B", "2021-03-01", 5.0)],
    [(2, "A", "2021-03-07", 0.3), (2, "A", "2021-03-08", -1.0), (2, "C", "2021-03-01", 1e-12)],
    [(3, "C", "2021-03-02", 1e300), (3, "A", "2021-03-01", 0.0)],
]


def test_uploads_one_by_one_give_the_log_and_totals_of_one_pass(spark, tmp_path):
    store, log = str(tmp_path / "totals"), []
    for rows in UPLOADS:
        log += upload_log.apply_upload(spark, store, upload_log.upload_weeks(parsed(spark, rows))).collect()
    every = parsed(spark, [row for rows in UPLOADS for row in rows])
    times = spark.createDataFrame([(k, k) for k in (1, 2, 3)], "upload_id long, uploaded_at long")
    assert sorted(log) == sorted(upload_log.log_changes(upload_log.upload_weeks(every), times).collect(), key=lambda r: tuple(r)[:3])
    stored, full = upload_log.stored_weekly_totals(spark, store), panel_ops.weekly_totals(every)
    assert sorted(stored.collect()) == sorted(full.collect())
    changed = parsed(spark, UPLOADS[2]).select("state").distinct()
    own, whole = (panel_ops.weekly_panel(totals) for totals in (stored.join(changed, "state"), full))
    assert sorted(own.collect()) == sorted(whole.filter(F.col("state").isin("A", "C")).collect())


def test_spellings_of_one_region_are_found(spark):
    rows = [(1, s, "2021-03-01", 1.0) for s in ("Lake-Omu", "Lake-Omu", " lake omu ", "LAKE OMU", "Lake  Omu", "Élan", "élan", "Elan")]
    found = upload_log.split_series(panel_ops.weekly_totals(parsed(spark, rows))).collect()
    assert {(r.state, r.main_state) for r in found} == {
        ("Lake-Omu", "Lake-Omu"), (" lake omu ", "Lake-Omu"), ("LAKE OMU", "Lake-Omu"), ("Élan", "Élan"), ("élan", "Élan")}
