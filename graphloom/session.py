"""Session helpers: the shared work folder and a local session for tools and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "graphloom.work.dir"


def local_session(
    cores: int | str = "*", app: str = "graphloom", memory: str = "8g", **conf: str
) -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UI off).

    Extra settings are keyword arguments with dots written as double
    underscores (`spark__sql__shuffle__partitions="16"`).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Root folder for round tables and job outputs.

    Uses `graphloom.work.dir` when set, else the session's checkpoint folder
    (`spark.checkpoint.dir`), which on a cluster is shared storage.  Only a
    local-mode session without either setting gets a fresh temporary folder,
    which also becomes its checkpoint folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
        checkpoint = sc.getCheckpointDir()
        master = sc.master
    except Exception:
        sc, checkpoint, master = None, None, spark.conf.get("spark.master", "")
    checkpoint = checkpoint or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    if sc is None or not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or graphloom.work.dir) to a shared folder "
            "before running iterative jobs on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="graphloom-")
    sc.setCheckpointDir(folder)
    spark.conf.set(WORK_DIR_CONF, folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of `job`."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
