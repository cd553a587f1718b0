"""Streaming jobs that track each till's status record and online sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import messages
from tillbook.operators.sessions import build_event_spans, merge_spans
from tillbook.operators.settings import resolve_settings
from tillbook.parameters import TimestampLike
from tillbook.plans import defaults
from tillbook.schemas import DATE, LONG, TIMESTAMP_NTZ, STRING, record
from tillbook.sources.streams import replay
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.streaming.job import StreamJob, build_day_filter

OFFLINE_AFTER_SECONDS = 20 * clock.MINUTE

_STATUS_RECORDS_SCHEMA = record(
    device_id=STRING,
    state=STRING,
    schedule=STRING,
    last_run=STRING,
    status_ts=TIMESTAMP_NTZ,
    status_json=STRING,
)
_LAST_RUNS_SCHEMA = record(device_id=STRING, ts=TIMESTAMP_NTZ, last_run=STRING)
_SEEN_MESSAGES_SCHEMA = record(
    day=DATE, message_id=LONG, device_id=STRING, ts=TIMESTAMP_NTZ
)
_SESSIONS_SCHEMA = record(
    device_id=STRING,
    online_from=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    n_messages=LONG,
)


class StatusBoard(StreamJob):
    """Consumes runs and maintains a status record for every registered till in ``records``.

    Each till's latest run is held in streaming state, which is bounded at one row per till. It is
    also persisted to ``last_runs``, which is used at startup to rebuild the records of the
    currently registered tills.
    """

    output_mode = "update"

    def __init__(
        self, tables: Tables, started_at: TimestampLike, output: str | None = None
    ) -> None:
        super().__init__(tables.spark, output)
        self.tables = tables
        self.started_at = clock.timestamp_literal(started_at)
        self.last_runs = self.table("last_runs", _LAST_RUNS_SCHEMA, ["device_id"])
        self.records = self.table("records", _STATUS_RECORDS_SCHEMA, ["device_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tills = resolve_settings(self.tables.devices)
        joined_df = tills.join(self.last_runs.read(), "device_id", "left")
        fill_values = {"last_run": F.lit(outcomes.NEVER), "ts": self.started_at}
        filled_df = joined_df.withColumns(
            {name: F.coalesce(name, value) for name, value in fill_values.items()}
        )
        self.records.replace(_build_status_records(filled_df))
        run_struct = F.struct(
            "ts", "run_id", outcomes.last_run_text().alias("last_run")
        )
        return (
            stream_df.groupBy("device_id")
            .agg(F.max(run_struct).alias("run"))
            .select("device_id", "run.*")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if self.last_runs.version >= version:
            # State is committed only when the batch is consumed, so scan it even if the upsert is skipped.
            batch_df.write.format("noop").mode("append").save()
        self.last_runs.upsert(batch_df, version)
        tills = resolve_settings(self.tables.devices)
        updated_tills = self.last_runs.written_at(version).join(tills, "device_id")
        self.records.upsert(_build_status_records(updated_tills))

    def result(self) -> DataFrame:
        return self.records.read()


def _build_status_records(tills: DataFrame) -> DataFrame:
    schedule = F.col("typed_schedule")
    last_run = F.col("last_run")
    ts = F.col("ts")
    return tills.select(
        "device_id",
        F.lit(messages.WAITING).alias("state"),
        schedule.alias("schedule"),
        last_run,
        ts.alias("status_ts"),
        messages.status_json(schedule, last_run, ts).alias("status_json"),
    )


def device_status_stream(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    started_at: TimestampLike = defaults.SERVICE_START,
) -> DataFrame:
    """Replay all stored runs and return the status record of every registered till."""
    tables = open_tables(spark, source)
    job = StatusBoard(tables, started_at, output)
    return job.catch_up(replay(tables, "runs", job.folder))


class OnlineSessions(StreamJob):
    """Sessionizes published messages per till into ``sessions``, regardless of their payload.

    A late message can extend a stored session or merge two; the result replaces the originals.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        gap_seconds: int = OFFLINE_AFTER_SECONDS,
    ) -> None:
        super().__init__(spark, output)
        self.pause_seconds = gap_seconds
        self.seen = self.table("seen", _SEEN_MESSAGES_SCHEMA)
        self.sessions = self.table(
            "sessions", _SESSIONS_SCHEMA, ["device_id", "online_from"]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_messages = batch_df.select(
            clock.to_day("ts").alias("day"), "message_id", "device_id", "ts"
        )
        seen_messages = self.seen.read(version - 1).filter(
            build_day_filter(batch_messages)
        )
        self.seen.append(
            batch_messages.distinct().join(seen_messages, "message_id", "anti"), version
        )

        key_cols = ["device_id"]
        sum_cols = ["n_messages"]
        gap = clock.duration(self.pause_seconds)
        new_messages = self.seen.written_at(version).withColumn("n_messages", F.lit(1))
        time_bounds = new_messages.groupBy(*key_cols).agg(
            (F.min("ts") - gap).alias("earliest"), (F.max("ts") + gap).alias("latest")
        )
        overlapping_sessions = (
            self.sessions.read(version - 1)
            .join(time_bounds, key_cols)
            .filter("last_seen >= earliest AND online_from <= latest")
            .drop("earliest", "latest")
        )
        spans = build_event_spans(
            new_messages, key_cols, "ts", self.pause_seconds, sum_cols
        )
        merged_sessions = merge_spans(
            spans.union(overlapping_sessions), key_cols, self.pause_seconds, sum_cols
        )
        self.sessions.upsert(
            merged_sessions.toDF(*overlapping_sessions.columns),
            version,
            clear=overlapping_sessions,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


def online_sessions_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all stored messages and return each till's online sessions."""
    job = OnlineSessions(spark, output)
    return job.catch_up(replay(open_tables(spark, source), "status", job.folder))
