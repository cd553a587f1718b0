"""Hourly fleet-wide health metrics: command channel load and receiver outages.

Distinct counts are not additive across batches, so both jobs append the columns they need to a
log table and recompute only the hours affected by each batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import messages
from tillbook.operators.joins import join_summary
from tillbook.parameters import DEFAULT_BACKFILL_DAYS
from tillbook.schemas import DATE, BOOLEAN, LONG, TIMESTAMP_NTZ, STRING, record
from tillbook.sources.streams import replay
from tillbook.sources.tables import Source, open_tables
from tillbook.streaming.job import StreamJob, build_day_filter

_HOUR_ACTION_KEYS = ["hour_start", "action"]

_REQUEST_LOG_SCHEMA = record(
    day=DATE,
    hour_start=TIMESTAMP_NTZ,
    action=STRING,
    device_id=STRING,
    request_id=LONG,
    copies=LONG,
)
_HOURLY_REQUESTS_SCHEMA = record(
    hour_start=TIMESTAMP_NTZ,
    action=STRING,
    n_requests=LONG,
    n_redelivered=LONG,
    n_tills=LONG,
    days_asked=LONG,
)
_UPLOAD_LOG_SCHEMA = record(
    day=DATE, hour_start=TIMESTAMP_NTZ, device_id=STRING, run_id=LONG, failed=BOOLEAN
)
_ALERTS_SCHEMA = record(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    n_runs=LONG,
    n_failed=LONG,
    n_tills=LONG,
    n_tills_failing=LONG,
)


class RequestRates(StreamJob):
    """Aggregates requests into ``hours``: hourly request, redelivery and till counts by action."""

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        super().__init__(spark, output)
        self.log = self.table("log", _REQUEST_LOG_SCHEMA)
        self.hours = self.table("hours", _HOURLY_REQUESTS_SCHEMA, _HOUR_ACTION_KEYS)

    def apply(self, batch: DataFrame, version: int) -> None:
        requests_df = (
            _with_day_and_hour(messages.commands(batch))
            .groupBy("day", *_HOUR_ACTION_KEYS, "device_id", "request_id")
            .agg(F.count("*").alias("copies"))
        )
        self.log.append(requests_df, version)
        appended_df = self.log.written_at(version)
        affected_keys_df = appended_df.select(*_HOUR_ACTION_KEYS).distinct()
        action = F.col("action")
        n_requests = F.sum("n_requests")
        days_per_request = (
            F.when(action == outcomes.SYNC, 1)
            .when(action == outcomes.RECONCILE, DEFAULT_BACKFILL_DAYS)
            .otherwise(0)
        )
        hourly_df = (
            join_summary(
                self.log.read(version).filter(build_day_filter(appended_df)),
                affected_keys_df,
                _HOUR_ACTION_KEYS,
            )
            .groupBy(*_HOUR_ACTION_KEYS, "device_id")
            .agg(
                F.count_distinct("request_id").alias("n_requests"),
                F.sum("copies").alias("copies"),
            )
            .groupBy(*_HOUR_ACTION_KEYS)
            .agg(
                n_requests.alias("n_requests"),
                (F.sum("copies") - n_requests).alias("n_redelivered"),
                F.count("*").alias("n_tills"),
                (n_requests * days_per_request).alias("days_asked"),
            )
        )
        self.hours.upsert(hourly_df, version)

    def result(self) -> DataFrame:
        return self.hours.read()


def request_rate_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all stored requests and return hourly counts and days requested, by action."""
    job = RequestRates(spark, output)
    return job.catch_up(replay(open_tables(spark, source), "requests", job.folder))


class FailureAlerts(StreamJob):
    """Aggregates runs into ``alerts``: windows in which most uploading tills had a failure.

    This indicates a receiver outage rather than a problem at one shop. Windows slide hourly,
    starting on the hour. An alert is retracted if late runs leave failing tills without a majority.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        window_hours: int = 3,
        min_tills_failing: int = 3,
    ) -> None:
        super().__init__(spark, output)
        self.window_hours = window_hours
        self.min_tills_failing = min_tills_failing
        self.log = self.table("log", _UPLOAD_LOG_SCHEMA)
        self.alerts = self.table("alerts", _ALERTS_SCHEMA, ["window_start"])

    def apply(self, batch: DataFrame, version: int) -> None:
        uploads_df = _with_day_and_hour(batch.filter(F.col("n_rows").isNotNull()))
        self.log.append(uploads_df.withColumn("failed", ~outcomes.is_ok()), version)
        appended_df = self.log.written_at(version)
        affected_windows_df = (
            self._in_windows(appended_df.select("hour_start"))
            .select("window_start")
            .distinct()
        )
        candidate_runs_df = self.log.read(version).filter(
            build_day_filter(appended_df, margin=self.window_hours // 24 + 1)
        )
        till_counts_df = (
            self._in_windows(candidate_runs_df.distinct())
            .groupBy("window_start", "device_id")
            .agg(F.count("*").alias("n_runs"), F.count_if("failed").alias("n_failed"))
        )
        n_failing = F.col("n_tills_failing")
        alerts_df = (
            till_counts_df.groupBy("window_start")
            .agg(
                F.sum("n_runs").alias("n_runs"),
                F.sum("n_failed").alias("n_failed"),
                F.count("*").alias("n_tills"),
                F.count_if(F.col("n_failed") > 0).alias("n_tills_failing"),
            )
            .filter(
                (n_failing >= self.min_tills_failing)
                & (n_failing * 2 > F.col("n_tills"))
            )
            .join(affected_windows_df, "window_start", "semi")
        )
        window_end = F.col("window_start") + clock.duration(
            self.window_hours * clock.HOUR
        )
        self.alerts.upsert(
            alerts_df.withColumn("window_end", window_end),
            version,
            clear=affected_windows_df,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window_starts = (
            F.col("hour_start") - clock.duration(offset_hours * clock.HOUR)
            for offset_hours in range(self.window_hours)
        )
        return df.withColumn("window_start", F.explode(F.array(*window_starts)))


def failure_alert_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all stored runs and return the alerts that have not been retracted."""
    job = FailureAlerts(spark, output)
    return job.catch_up(replay(open_tables(spark, source), "runs", job.folder))


def _with_day_and_hour(df: DataFrame) -> DataFrame:
    ts = F.col("ts")
    return df.withColumns({"day": clock.to_day(ts), "hour_start": clock.hour_start(ts)})
