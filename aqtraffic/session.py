"""Session helpers: a tuned SparkSession and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "aqtraffic") -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It is read from the session. Only a local session without the setting gets a fresh
    folder of its own; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc.getCheckpointDir()
        if current:
            configured = current.rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="aqtraffic-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused output folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    path = f"{base}/aqtraffic-out/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def default_buckets(spark: SparkSession) -> int:
    """Number of order-preserving buckets for ordered scans: one per shuffle partition."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
