"""Session settings the warehouse jobs rely on, and where they may write.

All business time in the warehouse is UTC, so every job pins the session time zone.
Adaptive execution is what turns shuffled joins against small lookups (rates, MCC
directory) into broadcasts at run time, after the real sizes are known, and what splits
skewed join partitions (one business account can own a large share of transactions).
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a session (idempotent, runtime settings only)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the context),
    else a folder under the catalog's warehouse directory. Jobs never fall back to a
    machine-local temporary folder: on a cluster such a folder is not visible to the
    other executors and is lost with its machine.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        current = jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = posixpath.dirname(current.get().rstrip("/"))
    if not root:
        # The catalog's warehouse folder is the other location a cluster configures
        # as shared storage; intermediate tables go beside the managed tables there.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
