"""Session construction and shared work folders."""

from __future__ import annotations

import threading
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(app_name: str = "panelcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their snapshots and streaming checkpoints below it, so it must
    be on storage every executor can reach. When it is not set, a folder under
    the session's warehouse directory (also shared storage on a cluster) is
    used instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/panelcast-work"
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``.

    Runs never reuse or delete an earlier folder: a rerun after a stop writes
    a new snapshot, and the abandoned partial output is simply never read.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/panelcast/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/panelcast/rdd-checkpoints")


def materialize(df):
    """Compute ``df`` once and cut its lineage at the shared folder.

    Used where an expensive result (model fits, a derived lookup table) feeds
    more than one branch: later branches read the checkpoint instead of
    recomputing it, and a lost executor recovers from the shared copy.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[tuple[str, str]] = set()
_SHIPPING = threading.Lock()  # jobs may start from several threads


def ship_to_workers(spark: SparkSession, package) -> None:
    """Make ``package`` importable in the Python workers of this application.

    Grouped pandas functions run in Python workers that do not share the
    driver's import path. The package folder is zipped on the driver once
    per application and added with ``addPyFile``; Spark then serves the
    archive to every executor, like ``--py-files``.
    """
    import os
    import shutil
    import tempfile

    folder = os.path.dirname(os.path.abspath(package.__file__))
    key = (spark.sparkContext.applicationId, folder)
    with _SHIPPING:
        if key in _SHIPPED:
            return
        staging = tempfile.mkdtemp(prefix="panelcast-code-")
        name = os.path.basename(folder)
        archive = shutil.make_archive(os.path.join(staging, name), "zip",
                                      root_dir=os.path.dirname(folder), base_dir=name)
        spark.sparkContext.addPyFile(archive)
        _SHIPPED.add(key)
