"""Spark session defaults and shared-folder helpers.

Every job in this package is a DataFrame plan; this module only holds the
configuration those plans assume (UTC session time zone, adaptive query
execution with skew-join splitting) and the one place where a job asks the
session for its shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins from real
# shuffle sizes, coalesces small partitions and splits skewed join partitions
# (one product may hold a large share of all reviews).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state may outgrow an executor's memory, so it is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "reviewscope",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, local_fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``local_fallback`` only when unset.

    Meant for single-machine runs and tests; on a cluster the setting is
    always provided by the deployment.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if "://" not in local_fallback or local_fallback.startswith("file:"):
            os.makedirs(local_fallback.removeprefix("file:"), exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", local_fallback)
        spark.sparkContext.setCheckpointDir(local_fallback)
        value = local_fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    When the session names none, a ``_checkpoints`` folder under the
    session's warehouse directory (shared storage on a cluster) is set as the
    checkpoint folder and used.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return ensure_checkpoint_dir(spark, f"{warehouse}/_checkpoints")


def run_scoped_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back, which cuts its lineage."""
    path = run_scoped_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
