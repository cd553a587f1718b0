"""Liveness monitoring based on the status messages that tills publish."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.functions.outcomes import NEVER, parse_last_run
from tillbook.operators import messages
from tillbook.operators.settings import resolve_settings
from tillbook.parameters import (
    DEFAULT_HEARTBEAT_SECONDS,
    MIN_HEARTBEAT_SECONDS,
    TimestampLike,
)
from tillbook.plans import defaults
from tillbook.sources.tables import Source, open_tables

# A till counts as silent after more than this many heartbeat intervals without a status message.
MAX_MISSED_HEARTBEATS = 3


def fleet_presence(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.PRESENCE_AS_OF
) -> DataFrame:
    """Classify each registered till as online, stopped, silent or unseen, with its clock offset."""
    tables = open_tables(spark, source)
    now = clock.timestamp_literal(as_of)
    latest_status = (
        messages.parse_status_messages(tables.status.filter(F.col("ts") < now))
        .groupBy("device_id")
        .agg(F.max(F.struct("ts", "message_id", "state", "timestamp")).alias("last"))
        .select("device_id", "last.*")
    )
    last_seen = F.col("ts")
    presence = (
        F.when(last_seen.isNull(), "unseen")
        .when(F.col("state") == messages.STOPPED, "stopped")
        .when(now - last_seen > _heartbeat_timeout(), "silent")
        .otherwise("online")
    )
    broker_ts = clock.parse_timestamp_seconds(clock.format_timestamp_seconds(last_seen))
    till_ts = clock.parse_timestamp_seconds(F.col("timestamp"))
    return (
        resolve_settings(tables.devices)
        .join(latest_status, "device_id", "left")
        .select(
            "device_id",
            presence.alias("presence"),
            "state",
            last_seen.alias("last_seen"),
            clock.seconds_between(broker_ts, till_ts).alias("clock_offset_seconds"),
        )
    )


def heartbeat_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each till's heartbeats and classify them as a clean stop, a restart or unknown.

    An outage cannot fit within a time bucket as long as the minimum heartbeat timeout, so only the
    first and last status of each bucket need to be sorted.
    """
    tables = open_tables(spark, source)
    status = F.struct(
        "ts", "message_id", "state", F.col("last_run").eqNullSafe(NEVER).alias("new")
    )
    min_timeout_seconds = MAX_MISSED_HEARTBEATS * MIN_HEARTBEAT_SECONDS
    gap_duration = F.col("after.ts") - F.col("before.ts")
    gaps = (
        messages.parse_status_messages(tables.status)
        .groupBy(
            "device_id",
            clock.time_bucket(F.col("ts"), min_timeout_seconds).alias("slice"),
        )
        .agg(F.min(status).alias("after"), F.max(status).alias("last"))
        .withColumn(
            "before",
            F.lag("last").over(Window.partitionBy("device_id").orderBy("slice")),
        )
        .filter(gap_duration > clock.duration(min_timeout_seconds))
    )
    cause = (
        F.when(F.col("before.state") == messages.STOPPED, "stopped")
        .when(F.col("after.new") & ~F.col("before.new"), "restarted")
        .otherwise("unknown")
    )
    return (
        gaps.join(resolve_settings(tables.devices), "device_id", "left")
        .filter(gap_duration > _heartbeat_timeout())
        .select(
            "device_id",
            F.col("before.ts").alias("silent_from"),
            F.col("after.ts").alias("back_at"),
            clock.seconds_between(F.col("before.ts"), F.col("after.ts")).alias(
                "silent_seconds"
            ),
            cause.alias("cause"),
        )
    )


def reported_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the export outcomes reported in status messages, with first and last seen times.

    These messages are the only record of a failed daily run outside the till.
    """
    reports = (
        messages.parse_status_messages(open_tables(spark, source).status)
        .filter(F.col("last_run") != NEVER)
        .groupBy("device_id", "last_run")
        .agg(
            F.count_distinct("message_id").alias("n_messages"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    parsed_columns = (
        value.alias(name) for name, value in parse_last_run(F.col("last_run")).items()
    )
    return reports.select(*reports.columns[:2], *parsed_columns, *reports.columns[2:])


def _heartbeat_timeout() -> Column:
    interval = F.coalesce("heartbeat_seconds", F.lit(DEFAULT_HEARTBEAT_SECONDS))
    return clock.duration(interval) * MAX_MISSED_HEARTBEATS
