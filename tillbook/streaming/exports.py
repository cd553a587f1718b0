"""Handle remote commands: export and upload the requested data, and generate replies."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import messages
from tillbook.operators.runs import filter_candidate_runs, with_last_run
from tillbook.operators.settings import NO_OVERRIDES, Overrides, resolve_settings
from tillbook.plans import defaults
from tillbook.schemas import (
    DATE,
    EXPORT_DAY_KEY,
    LONG,
    TIMESTAMP_NTZ,
    MONEY_TOTAL,
    STRING,
    record,
)
from tillbook.sinks.day_files import FILES_SCHEMA, describe_failed_writes
from tillbook.sinks.delivery import Courier
from tillbook.sinks.outbox import Outbox
from tillbook.sources.streams import replay
from tillbook.sources.tables import SchemaMismatch, Source, Tables, open_tables
from tillbook.storage.folders import materialize, new_scratch_path, scratch_scope
from tillbook.storage.table import Table, create_empty_df
from tillbook.streaming.job import StreamJob, build_day_filter

log = logging.getLogger(__name__)

_REQUEST_KEYS = ["request_id", "device_id", "ts", "action"]

_COMMANDS_SCHEMA = record(
    day=DATE,
    request_id=LONG,
    device_id=STRING,
    ts=TIMESTAMP_NTZ,
    cmd=STRING,
    action=STRING,
    typed_schedule=STRING,
)
_REPLIES_SCHEMA = record(
    request_id=LONG,
    device_id=STRING,
    ts=TIMESTAMP_NTZ,
    action=STRING,
    reply=STRING,
    message=STRING,
)
_LAST_RUNS_SCHEMA = record(device_id=STRING, last_run=STRING)
_SERVED_EXPORTS_SCHEMA = record(
    device_id=STRING,
    export_date=DATE,
    batch=LONG,
    n_requests=LONG,
    last_request_ts=TIMESTAMP_NTZ,
    n_rows=LONG,
    gross=MONEY_TOTAL,
)


class RemoteCommands(StreamJob):
    """Processes requests, ignoring redeliveries and requests for unregistered tills.

    Requests in a batch share one export per till and day. ``replies`` stores each reply and its
    ``message`` payload to publish, ``served`` records each batch's requested and written exports,
    and ``outbox`` holds the files and run log. Status replies report this job's latest run for the
    till or, if ``run_history`` is given, the latest run in that history before the request.
    """

    def __init__(
        self,
        tables: Tables,
        uploader: Courier,
        output: str | None = None,
        overrides: Overrides = NO_OVERRIDES,
        run_history: DataFrame | None = None,
    ) -> None:
        self.outbox = Outbox.at(tables.spark, output, uploader)
        super().__init__(tables.spark, self.outbox.folder)
        self.tables = tables
        self.courier = uploader
        self.overrides = overrides
        self.run_history = run_history
        self.commands = self.table("commands", _COMMANDS_SCHEMA)
        self.last_runs = self.table("last_runs", _LAST_RUNS_SCHEMA, ["device_id"])
        self.replies = self.table("replies", _REPLIES_SCHEMA, compacted=False)
        self.served = self.table("served", _SERVED_EXPORTS_SCHEMA, compacted=False)
        self._shared_files: Table | None = None

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process pending requests, writing each daily file once and uploading it once per batch.

        All pending requests predate this call, so files written during it are fresh enough to reuse.
        """
        with scratch_scope(self.spark):
            self._shared_files = Table(
                self.spark, new_scratch_path(self.spark, "shared"), FILES_SCHEMA
            )
            try:
                return super().catch_up(stream)
            finally:
                self._shared_files = None

    def apply(self, batch: DataFrame, version: int) -> None:
        if self.served.version >= version:
            return
        settings_df = resolve_settings(self.tables.devices, self.overrides)
        commands_df = self._new_commands(batch, settings_df, version)
        export_requests_df = messages.with_requested_date_range(commands_df).select(
            *_REQUEST_KEYS,
            F.explode(F.sequence("first_day", "last_day")).alias("export_date"),
        )
        shared_files_df = (
            self._shared_files.read()
            if self._shared_files
            else create_empty_df(self.spark, FILES_SCHEMA)
        )
        requested_days_df = _get_requested_days(export_requests_df, shared_files_df)
        kind = F.when(F.col("is_sync"), outcomes.SYNC).otherwise(outcomes.RECONCILE)
        export_tasks_df = materialize(
            requested_days_df.withColumn("kind", kind).join(settings_df, "device_id"),
            "work",
        )
        files_df = self._export(export_tasks_df.filter(~F.col("has_file")))
        if self._shared_files:
            self._shared_files.append(files_df.filter(F.col("error").isNull()))
        attempts_df = self.outbox.send(
            export_tasks_df, files_df.unionByName(shared_files_df), self.courier
        ).attempts

        replies_df = self._other_replies(commands_df, attempts_df, version)
        self.replies.append(
            _with_message(
                replies_df.union(_build_export_replies(export_requests_df, attempts_df))
            ),
            version,
        )
        served_df = export_tasks_df.join(attempts_df, EXPORT_DAY_KEY).withColumn(
            "batch", F.lit(version)
        )
        self.served.append(served_df, version)

    def result(self) -> DataFrame:
        """Summarize requests per till and day. A failed export retains the previous file's totals."""
        written_batch = F.when(F.col("n_rows").isNotNull(), F.col("batch"))
        return (
            self.served.read()
            .groupBy(*EXPORT_DAY_KEY)
            .agg(
                F.sum("n_requests").alias("n_requests"),
                F.max("last_request_ts").alias("last_request_ts"),
                *(
                    F.max_by(column, written_batch).alias(column)
                    for column in ("n_rows", "gross")
                ),
            )
        )

    def _new_commands(
        self, requests_df: DataFrame, settings_df: DataFrame, version: int
    ) -> DataFrame:
        day = clock.to_day("ts")
        processed_df = self.commands.read(version - 1).filter(
            build_day_filter(requests_df.withColumn("day", day))
        )
        new_commands_df = messages.commands(
            requests_df.join(processed_df, "request_id", "anti").distinct()
        )
        self.commands.append(
            new_commands_df.join(settings_df, "device_id").withColumn("day", day),
            version,
        )
        return self.commands.written_at(version)

    def _export(self, export_tasks_df: DataFrame) -> DataFrame:
        """Export the requested files, reporting a schema mismatch as failed writes.

        Other errors may be transient, so they fail the batch, which is retried on restart.
        """
        try:
            return self.outbox.export(self.tables, export_tasks_df)
        except SchemaMismatch as exc:
            log.exception("The export failed for all tills")
            return describe_failed_writes(export_tasks_df, str(exc))

    def _other_replies(
        self, commands_df: DataFrame, attempts_df: DataFrame, version: int
    ) -> DataFrame:
        non_export_df = commands_df.filter(
            F.col("action").isin(messages.STATUS, messages.UNKNOWN)
        )
        if self.run_history is None:
            last_run_agg = F.max_by(
                outcomes.last_run_text(), outcomes.run_order()
            ).alias("last_run")
            self.last_runs.upsert(
                attempts_df.groupBy("device_id").agg(last_run_agg), version
            )
            non_export_df = non_export_df.join(
                self.last_runs.read(version), "device_id", "left"
            )
        else:
            non_export_df = with_last_run(
                non_export_df, filter_candidate_runs(non_export_df, self.run_history)
            )
        last_run = F.coalesce("last_run", F.lit(outcomes.NEVER))
        status = messages.status_json(F.col("typed_schedule"), last_run, F.col("ts"))
        reply = F.coalesce(messages.unknown_command_reply(), status).alias("reply")
        return non_export_df.select(*_REQUEST_KEYS, reply)


def _get_requested_days(
    export_requests_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Aggregate requests per till and day, setting ``has_file`` if ``files_df`` has a match."""
    existing_files_df = files_df.select(*EXPORT_DAY_KEY, F.lit(True).alias("is_file"))
    return (
        export_requests_df.unionByName(existing_files_df, allowMissingColumns=True)
        .groupBy(*EXPORT_DAY_KEY)
        .agg(
            F.count("action").alias("n_requests"),
            F.max("ts").alias("last_request_ts"),
            F.bool_or(F.col("action") == outcomes.SYNC).alias("is_sync"),
            (F.count("is_file") > 0).alias("has_file"),
        )
        .filter(F.col("n_requests") > 0)
    )


def _build_export_replies(
    export_requests_df: DataFrame, attempts_df: DataFrame
) -> DataFrame:
    reply = F.when(
        F.col("action") == outcomes.SYNC, F.max(outcomes.result_text())
    ).otherwise(outcomes.backfill_report())
    return (
        export_requests_df.join(attempts_df.drop("ts"), EXPORT_DAY_KEY)
        .groupBy(*_REQUEST_KEYS)
        .agg(reply.alias("reply"))
    )


def _with_message(replies_df: DataFrame) -> DataFrame:
    return replies_df.withColumn(
        "message", F.to_json(F.struct(F.col("reply").alias("response")))
    )


def request_stream_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER,
    overrides: Overrides = defaults.UNIFORM_OVERRIDES,
) -> DataFrame:
    """Replay all stored requests and return request counts and file totals per till and day."""
    tables = open_tables(spark, source)
    job = RemoteCommands(tables, uploader, output, overrides)
    return job.catch_up(replay(tables, "requests", job.folder))


def command_replies(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER_WITH_AUTH,
    overrides: Overrides = NO_OVERRIDES,
) -> DataFrame:
    """Replay all stored requests using per-till settings and return the reply to each.

    A reply is a sync result, a backfill report, a status based on the tills' run log as of the
    request time, or an unknown-command message.
    """
    tables = open_tables(spark, source)
    job = RemoteCommands(tables, uploader, output, overrides, run_history=tables.runs)
    job.catch_up(replay(tables, "requests", job.folder))
    return job.replies.read().drop("message")
