"""Job defaults and Spark settings for tuning the library to a cluster."""

from datetime import datetime

from pyspark.sql import SparkSession

# Default reporting time. Jobs never read the system clock.
AS_OF = datetime(2026, 4, 15, 12)

HOT_GROUP_ROWS = "spark.plantlake.hotGroupRows"
BROADCAST_BYTES = "spark.plantlake.broadcastBytes"

_LEAST_TASK_ROWS = 10_000
_MOST_TASK_ROWS = 250_000


def get_hot_group_rows(spark: SparkSession) -> int:
    """Return the row count at which an ordered group is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "250000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a catalog or derived lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that caps the rows per partition and uses all cores unless the input is small."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _LEAST_TASK_ROWS)
    return max(parallelism, rows // _MOST_TASK_ROWS + 1)
