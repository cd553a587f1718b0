"""Operators on the export run log, which can contain duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators.ordered import as_of_join
from tillbook.storage.folders import materialize


def deduplicate_runs(runs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct rows of ``run_id``, ``device_id``, ``ts`` and the given columns."""
    return runs.select("run_id", "device_id", "ts", *columns).distinct()


def last_successful_run_value(value: Column | str) -> Column:
    """Aggregate to the value from the latest successful run, or null if there is none."""
    return F.max_by(value, F.when(outcomes.is_ok(), outcomes.run_order()))


def minute_slices() -> list[Column]:
    """Return the one-minute slices by which the ordered operators partition a till's log."""
    return [clock.time_bucket(F.col("ts"), clock.MINUTE)]


def filter_candidate_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Prune the log to the runs that could be the latest as of one of the ``events``.

    For each till, these range from the last run at or before its first event to its last event.
    """
    event_bounds_df = events.groupBy("device_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    start = F.coalesce(
        F.max(F.when(F.col("ts") <= F.col("first"), F.col("ts"))), F.min("first")
    )
    run_bounds_df = (
        runs.join(materialize(event_bounds_df, "spans"), "device_id")
        .groupBy(F.col("device_id").alias("till"))
        .agg(start.alias("earliest"), F.max("last").alias("latest"))
    )
    join_condition = F.expr(
        "device_id = till AND (ts BETWEEN earliest AND latest OR ts IS NULL)"
    )
    return runs.join(materialize(run_bounds_df, "reach"), join_condition, "semi")


def with_last_run(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``last_run`` from the till's latest run at or before the row's ``ts``."""
    run_summaries_df = runs.select(
        "device_id", "ts", "run_id", outcomes.last_run_text().alias("last_run")
    )
    return as_of_join(
        events, run_summaries_df, ["device_id"], "ts", minute_slices()
    ).select(
        *events.columns,
        "match.run_id",
        F.coalesce("match.last_run", F.lit(outcomes.NEVER)).alias("last_run"),
    )
