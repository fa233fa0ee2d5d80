"""Session settings for partitioning and join performance. None of them affects results."""

import math

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tallyline.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.tallyline.rowsPerTask"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may join for one key or hold in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def compute_task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the minimum number of tasks needed for ``num_rows`` under the per-task row limit."""
    return max(math.ceil(num_rows / rows_per_task(spark)), 1)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def get_skew_split_count(spark: SparkSession) -> int:
    """Return the number of splits for skewed groups: several per task, so hashing balances load."""
    return 4 * get_shuffle_partitions(spark)
