"""Session helpers: the shared work folder and a session builder for the CLI."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """Folder for tables the jobs write and for streaming checkpoints.

    The cluster names a shared folder in ``spark.checkpoint.dir``; jobs read it
    from the session.  Only a local session without that setting gets a fresh
    folder of its own, which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            configured = jdir.get()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder there"
        )
    folder = tempfile.mkdtemp(prefix="scorecraft-work-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app: str = "scorecraft", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs assume: ANSI on, adaptive execution on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()
