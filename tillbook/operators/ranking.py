"""Top-N rows per group.

Spark applies a limit on ``row_number`` within every task before the shuffle, so only a few rows
per group and task are shuffled, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def top_n_with_total(
    df: DataFrame, keys: Sequence[str], measure_col: str, tiebreaker_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` distinct rows by measure, with ``group_total`` over all rows.

    The total is included in the ranking as an extra row, so the input is computed only once.
    """
    with_totals_df = df.groupingSets([df.columns, list(keys)], *df.columns).agg(
        F.sum(measure_col).alias("_sum"),
        (F.grouping(tiebreaker_col) == 1).alias("_is_total"),
    )
    ranked_df = top_n_per_group(
        with_totals_df,
        keys,
        [F.desc("_is_total"), F.desc(measure_col), tiebreaker_col],
        n + 1,
    )
    total = F.max(F.when(F.col("_is_total"), F.col("_sum"))).over(
        Window.partitionBy(*keys)
    )
    return (
        ranked_df.withColumn("group_total", total)
        .filter(~F.col("_is_total"))
        .select(*df.columns, (F.col("rank") - 1).alias("rank"), "group_total")
    )
