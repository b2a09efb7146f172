"""Session settings and the shared folder that jobs write their tables to.

Jobs that persist tables (the validation base, report packs, stream state)
write below the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
Only a local session without that setting gets a private folder of its own;
on a cluster the setting is required, because a machine-local folder is not
visible to other executors and does not survive their loss.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "creditval"


def build_session(master: str = "local[*]", app_name: str = "creditval", **conf: str) -> SparkSession:
    """A session with the settings the back-tests are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``).  A local session without one gets a fresh private
    folder; any other session must have it configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that write tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditval-checkpoint-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder below the checkpoint folder that holds the library's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{WORK_SUBDIR}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique to that run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
