"""Exact medians from value counts, which avoids shuffling all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's frequency distribution, with one row per distinct value.

    ``n_equal`` counts the rows with this value, ``n_below`` those with a smaller value and
    ``n_all`` all rows in the group. ``median`` is the group's lower median.
    """
    window = Window.partitionBy(*keys)
    running_count = F.sum("n_equal").over(window.orderBy(value_column))
    value_counts = (
        df.groupBy(*keys, value_column)
        .agg(F.count("*").alias("n_equal"))
        .withColumns(
            {
                "n_below": running_count - F.col("n_equal"),
                "n_all": F.sum("n_equal").over(window),
            }
        )
    )
    in_lower_half = F.col("n_below") * 2 < F.col("n_all")
    return value_counts.withColumn(
        "median", F.max(F.when(in_lower_half, F.col(value_column))).over(window)
    )


def compute_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return ``median`` and ``n_all`` for each group, as defined in ``compute_distribution``."""
    median_rows = compute_distribution(df, keys, value_column).filter(
        F.col(value_column) == F.col("median")
    )
    return median_rows.select(*keys, "median", "n_all")
