"""Session settings and the shared working folder.

Jobs that persist tables or cut lineage write under the shared folder that the
cluster names in ``spark.checkpoint.dir``. The library never invents a local
folder: when the setting is absent it refuses to write rather than guess.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings a cluster running the lead jobs should carry. Adaptive execution
# re-plans joins from measured sizes, splits skewed join partitions (one lead in
# the stage history can hold a tenth of all rows) and coalesces small shuffles
# toward the advisory size. Scan splits and shuffle targets of 256 MB keep a
# task's input well inside executor memory; set spark.sql.shuffle.partitions to
# about the largest shuffled input divided by 256 MB (adaptive execution
# coalesces it down for the small aggregates).
# Spark removes the checkpoint files of ranking and audit steps once their
# DataFrames are no longer referenced.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "leadflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session; raises if the cluster names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        sc.setCheckpointDir(configured)
    return configured or posixpath.dirname(sc.getCheckpointDir())


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs under the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "leadflow", *parts)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")
