"""Sessionization: group consecutive events that are at most an inactivity gap apart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import duration, time_bucket


def build_event_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Aggregate events into one span (``first_ts`` to ``last_ts``) per group and time bucket.

    A bucket is as wide as the session gap, so its events always belong to one session. A group's
    output is bounded by the number of buckets in its time range, regardless of its event count.
    """
    return (
        events.groupBy(*keys, time_bucket(F.col(time_col), gap_seconds).alias("_slice"))
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("_slice")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge a group's spans that overlap or are at most the gap apart, summing ``sum_cols``."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    max_prior_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_after_pause", F.col("first_ts") - max_prior_end > duration(gap_seconds)
        )
        .withColumn("_session", F.count_if("_after_pause").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("_session")
    )
