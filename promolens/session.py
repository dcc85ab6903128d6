"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "promolens") -> SparkSession:
    """A session with adaptive execution on, streaming state on disk, the web UI off and UTC as session time zone."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, or one we set for local runs.

    A folder is only created here when the session names none and runs on one machine, as
    in tests; on a cluster `spark.checkpoint.dir` must point at shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="promolens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and read it back.

    Later steps start from the files: a lost executor costs no recomputation, and
    values such as partition numbers stay what they were.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Cache a small or narrow frame that several actions reuse; recomputed from lineage if lost."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def data_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")
