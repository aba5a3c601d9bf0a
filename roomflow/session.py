"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all event times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streams hold their state in RocksDB, beyond the executors' memory, unless the session names another store."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None):
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints, sink folders and lineage cuts live below it, so they
    survive the loss of any executor.  When the setting is absent and the
    session runs in local mode, a private temporary folder is created and
    recorded in the session; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="roomflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/roomflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df, job: str = "intermediate"):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    Used where one expensive intermediate (parsed, validated events) feeds
    several branches of a plan: each branch then reads the narrow stored
    rows instead of scanning and parsing the raw input again, and a lost
    executor recomputes from the stored rows, not from the raw messages.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
