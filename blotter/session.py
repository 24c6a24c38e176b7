"""Session helpers: table loading and shared scratch locations.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep state between runs
need a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; this module reads that setting and never invents a
machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """The session's shared checkpoint folder, or None when it names none."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: scratch data must live on storage the
    whole cluster shares, so the caller (or the cluster configuration) has to
    provide it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once so later jobs reuse it.

    With a shared checkpoint folder configured, the result is written there
    and its lineage cut, so losing an executor afterwards does not force
    recomputation from the source.  Without one it is persisted (memory,
    spilling to disk); lost blocks are then recomputed from lineage.
    """
    if configured_checkpoint_root(df.sparkSession):
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions`` as an int."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
