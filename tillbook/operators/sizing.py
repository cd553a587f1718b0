"""Scale partition counts with data volume, so that per-task memory stays bounded."""

import math

from pyspark.sql import SparkSession

# Sorting or grouping this many narrow rows takes a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed for each to fit in memory, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
