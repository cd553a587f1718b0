"""Parsing and serialization of till messages: inbound commands and outbound status records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.functions.json_objects import (
    to_ascii_json,
    extract_field_as_text,
    extract_string_fields,
)
from tillbook.functions.outcomes import RECONCILE, SYNC
from tillbook.parameters import DEFAULT_BACKFILL_DAYS

STATUS, UNKNOWN = "status", "unknown"
WAITING = "waiting"
RUNNING = "running"
STOPPED = "stopped"
UNKNOWN_COMMAND_REPLY = "unknown command: "


def commands(requests: DataFrame) -> DataFrame:
    """Parse each request, replacing its payload with ``cmd`` and ``action``.

    A malformed payload yields an empty ``cmd``, and a non-string ``cmd`` is formatted as the till
    prints it. Redelivered rows are not deduplicated.
    """
    non_string_cmd = extract_field_as_text(
        F.when(F.col("cmd").isNull(), F.col("payload")), "cmd"
    )
    cmd = F.coalesce("cmd", non_string_cmd, F.lit("")).alias("cmd")
    action = F.when(F.col("cmd").isin(STATUS, SYNC, RECONCILE), F.col("cmd")).otherwise(
        UNKNOWN
    )
    decoded = requests.select("*", extract_string_fields(F.col("payload"), ["cmd"]))
    return decoded.select("request_id", "device_id", "ts", cmd).withColumn(
        "action", action
    )


def with_requested_date_range(commands: DataFrame) -> DataFrame:
    """Add each command's export range as ``first_day`` and ``last_day``; null if it has none."""
    day = clock.to_day("ts")
    is_sync = F.col("action") == SYNC
    is_reconcile = F.col("action") == RECONCILE
    backfill_start = F.date_sub(day, DEFAULT_BACKFILL_DAYS)
    return commands.withColumns(
        {
            "first_day": F.when(is_sync, day).when(is_reconcile, backfill_start),
            "last_day": F.when(is_sync, day).when(is_reconcile, F.date_sub(day, 1)),
        }
    )


def unknown_command_reply() -> Column:
    """Build the reply to an unknown command; null for recognized commands."""
    return F.when(
        F.col("action") == UNKNOWN, F.concat(F.lit(UNKNOWN_COMMAND_REPLY), "cmd")
    )


def parse_status_messages(messages: DataFrame) -> DataFrame:
    """Parse published status messages into ``state``, ``last_run`` and ``timestamp``.

    Replies and malformed messages are dropped. Duplicate rows are kept.
    """
    fields = extract_string_fields(F.col("payload"), ["state", "last_run", "timestamp"])
    decoded = messages.select("message_id", "device_id", "ts", fields)
    return decoded.filter(F.col("state").isin(WAITING, RUNNING, STOPPED))


def status_json(schedule: Column, last_run: Column, ts: Column) -> Column:
    """Build the JSON status record that the row's till publishes between runs."""
    return to_ascii_json(
        {
            "device_id": F.col("device_id"),
            "state": F.lit(WAITING),
            "schedule": schedule,
            "last_run": last_run,
            "timestamp": clock.format_timestamp_seconds(ts),
        }
    )
