"""Session helpers: a local session for command-line runs and tests, the shared work
folder, and a broadcast that is only taken behind a size check."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size of a dimension-like side that is sent to every task.
BROADCAST_MAX_BYTES = 64 << 20


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "leadfunnel") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.scheduler.mode", "FAIR")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    On a local master without one, a fresh folder is made and set as the checkpoint dir;
    a cluster must name a shared folder, since a machine-local one would not survive
    the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = os.path.join(tempfile.gettempdir(), f"leadfunnel-work-{os.getuid()}")
    os.makedirs(folder, exist_ok=True)
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables the jobs write between stages."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:") :]
    return os.path.join(base, "leadfunnel", *parts)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is proven small; otherwise let Spark decide.

    The size is the optimizer's own upper estimate in bytes, so no job runs for it. Without
    the hint, adaptive execution still broadcasts a side whose measured size allows it.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= max_bytes else df
