"""Session helpers: sane defaults for the pipelines and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every pipeline relies on. Times are zone-less (timestamp_ntz) but a
# few built-ins still go through the session zone, so it is pinned to UTC.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Strict casts fail on values they cannot represent only in ANSI mode.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Join sides estimated below this size are broadcast; larger ones shuffle.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "taxilake") -> SparkSession:
    """Create (or reuse) a session configured for the pipelines."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in PIPELINE_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipelines need to a session handed in."""
    for key, value in PIPELINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must point at storage every executor can reach;
    it is only filled in here for a local-mode session that lacks it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="taxilake-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
