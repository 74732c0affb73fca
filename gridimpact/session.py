"""Session settings the jobs rely on, and shared storage locations."""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.minPartitionNum"
# Readings that one task groups or sorts: some 100 MB of memory.
ROWS_PER_TASK = 400_000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC session clock and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Files read twice in one job must split alike even if executors come or go in between.
    if spark.conf.get(SPLIT_CONF, None) is None:
        spark.conf.set(SPLIT_CONF, str(spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stores, stream checkpoints and written summaries live below it, so they survive the loss
    of any executor. The setting is read from the session and never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/gridimpact/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned as it is and the join stays a shuffle join, which
    adaptive execution can still turn into a broadcast or split when skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(df: DataFrame) -> int:
    """How many tasks share the rows of ``df`` so that one never gets more of them as tables grow.

    A session's number of shuffle partitions is fixed, so shares grow with the data. Give this the
    rows as stored, before any filter: counting them reads no column.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint writes its files in a second job; keeping the frame while that job
    runs saves recomputing the whole lineage for it.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
