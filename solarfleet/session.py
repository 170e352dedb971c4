"""Spark session helpers: UTC time, adaptive execution and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def create_session(master: str | None = None, app_name: str = "solarfleet",
                   shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session configured the way the operators expect.

    All times in the fleet data are UTC, and clock-hour and week boundaries are UTC
    boundaries, so the session time zone is pinned to UTC.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Set what results depend on: times are UTC, and of a repeated JSON key the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach. Only a local-mode session without that setting gets a fresh
    private folder of its own (as in tests); a cluster session without it is an error.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_checkpoint_dir(spark, conf_dir)
        return conf_dir.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="solarfleet-")
    _ensure_checkpoint_dir(spark, _LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


_LOCAL_DIRS: dict[str, str] = {}


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder under the shared folder for one run of a job's outputs."""
    return os.path.join(shared_dir(spark), "runs", f"{job_name}-{uuid.uuid4().hex[:12]}")
