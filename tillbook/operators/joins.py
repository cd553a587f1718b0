"""Joins that let adaptive query execution (AQE) split a skewed key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary aggregated by ``keys`` back to ``df``.

    AQE splits a skewed partition only when both sides come directly from a shuffle, which is not
    true of an aggregate on the join key. Rebalancing the small side restores that condition.
    Spark still broadcasts the summary instead if its runtime size allows.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)
