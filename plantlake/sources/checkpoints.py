"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from plantlake.config import estimate_partitions


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="plantlake-")
    if urlparse(checkpoint_dir).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for results that are reused or iterated on."""
    get_checkpoint_dir(rows.sparkSession)
    return _reset_size_estimate(rows.checkpoint())


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disk until exit, preserving its partitioning. Lost partitions are recomputed."""
    cached_df = rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark uses the cached partitioning only after the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def checkpoint_partitioned_by(
    rows: DataFrame, *keys: str
) -> AbstractContextManager[DataFrame]:
    """Checkpoint a DataFrame and cache it partitioned and sorted by ``keys``, so joins and windows skip the shuffle.

    A checkpoint alone loses its partitioning. The cache preserves it and can be rebuilt from the checkpoint.
    """
    checkpointed_df = materialize(rows)
    num_partitions = estimate_partitions(rows.sparkSession, checkpointed_df.count())
    return kept(
        checkpointed_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Discard a checkpointed DataFrame's size estimate if it exceeds the range of a long.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint inherits that estimate. In a
    loop, its digit count multiplies with every iteration, until computing it takes minutes and exhausts the heap.
    """
    query_execution = df._jdf.queryExecution()
    spark = df.sparkSession
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)
