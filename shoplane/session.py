"""Session settings and the shared work folder.

Jobs never create their own session; callers pass one in.  ``build_session``
is a convenience for command-line runs and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (runtime broadcast of small sides, skew-join splitting, partition coalescing).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Request bodies are small but costly to parse; keep post-shuffle tasks
    # from being merged below this size so parsing stays parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shoplane") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("SHOPLANE_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, streaming state and intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only when that setting is absent and Spark runs in local mode does the job
    make a private folder of its own (and records it in the session).
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplane-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location below the work folder."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
