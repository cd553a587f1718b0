"""Remote commands and their responses. Redelivered requests are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import messages
from tillbook.operators.ordered import as_of_join
from tillbook.operators.runs import minute_slices, with_last_run
from tillbook.operators.settings import resolve_settings
from tillbook.schemas import EXPORT_DAY_KEY
from tillbook.sources.tables import Source, open_tables


def decode_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each request into its command and action, with its export date range or its reply."""
    commands = messages.commands(open_tables(spark, source).requests).distinct()
    return messages.with_requested_date_range(commands).withColumn(
        "reply", messages.unknown_command_reply()
    )


def status_request_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the response to each status request: the registered till's status at request time."""
    tables = open_tables(spark, source)
    schedules = resolve_settings(tables.devices).select(
        "device_id", F.col("typed_schedule").alias("schedule")
    )
    requests = _filter_requests_by_action(tables.requests, messages.STATUS).join(
        schedules, "device_id"
    )
    state = F.lit(messages.WAITING).alias("state")
    return with_last_run(requests, tables.runs).select(
        "request_id", "device_id", "ts", state, "schedule", "run_id", "last_run"
    )


def sync_request_latency(
    spark: SparkSession, source: Source, timeout_seconds: int = clock.HOUR
) -> DataFrame:
    """Match each sync request to its day's next sync run within the timeout and report the latency."""
    tables = open_tables(spark, source)
    requests = _filter_requests_by_action(tables.requests, outcomes.SYNC)
    sync_runs = tables.runs.filter(F.col("kind") == outcomes.SYNC).select(
        *EXPORT_DAY_KEY, "ts", "run_id", outcomes.is_ok().alias("is_ok")
    )
    dated_requests = requests.withColumn("export_date", clock.to_day("ts"))
    matched = as_of_join(
        dated_requests, sync_runs, EXPORT_DAY_KEY, "ts", minute_slices(), forward=True
    )
    within_timeout = F.col("match.ts") - F.col("ts") <= clock.duration(timeout_seconds)
    matched_run = F.when(within_timeout, F.col("match"))
    return matched.select(
        "request_id",
        "device_id",
        F.col("ts").alias("requested_at"),
        matched_run["run_id"].alias("run_id"),
        matched_run["is_ok"].alias("is_ok"),
        clock.seconds_between(F.col("ts"), matched_run["ts"]).alias("wait_seconds"),
    )


def _filter_requests_by_action(requests: DataFrame, action: str) -> DataFrame:
    filtered = messages.commands(requests).filter(F.col("action") == action)
    return filtered.select("request_id", "device_id", "ts").distinct()
