"""Spark session settings the jobs are written for, and shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans rely on: adaptive execution (runtime broadcast choice,
# partition coalescing, skew splitting) and wall-clock timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "ordermart") -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a local master without one, a fresh temporary folder is set, since
    there the machine's own disk is the shared storage.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="ordermart-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def saved(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``rows``, computed once, kept as Parquet in ``folder``, by default a new one below the checkpoint root, and read from there.

    Packed columns take a fraction of a checkpoint's space, and later plans
    read only those that they need.
    """
    folder = folder or scratch_location(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)  # halves ids in hexadecimal digits
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
