"""Session helpers: table access, recommended settings and shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins at run time: it turns
# a sort-merge join into a broadcast only when the measured side is below
# spark.sql.adaptive.autoBroadcastJoinThreshold, and splits skewed join
# partitions. Timestamps are wall-clock (TIMESTAMP_NTZ), UTC for any cast.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Text jobs spend CPU per row, not per byte: let AQE keep small shuffle
    # outputs in several partitions instead of merging them into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sondeo", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def spread(df: DataFrame, key: str = "path") -> DataFrame:
    """Deal rows out by ``key``, so that CPU-heavy work per row (parsing text) runs in
    parallel however few files the table has. Adaptive execution sizes the partitions."""
    return df.repartition(key)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def stream_source(base: str, name: str) -> str:
    """Where a stream reads the table ``<base>/<name>.parquet``, be it one file or a folder of them.

    A stream takes a plain path for a folder, so this is a pattern that only the table matches.
    """
    return os.path.join(base, f"{name}.parque[t]")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The SparkContext's checkpoint directory wins; otherwise
    ``spark.checkpoint.dir`` from the session configuration is applied to
    the context. Where neither is set, a ``_checkpoints`` folder inside the
    session's warehouse directory (``spark.sql.warehouse.dir``, the storage
    where the cluster keeps its tables) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for job outputs."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/sondeo-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read back: its lineage ends there, and a lost executor repeats none of it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
