"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every paceline job relies on: wall-clock dates are computed in
#: UTC, adaptive execution re-plans joins and coalesces small shuffles, and
#: skewed join partitions (one athlete may hold a large share of rows) are
#: split at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "paceline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for paceline jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for tables this library writes.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else the SQL
    warehouse folder, which is shared storage on a real cluster.  Never a
    machine-local temporary folder.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        if is_local(root) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/paceline/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, keeping any folder the cluster set."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    root = _conf(spark, "spark.checkpoint.dir") or f"{shared_root(spark)}/paceline/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
