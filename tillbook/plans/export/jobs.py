"""Export jobs that return their results as DataFrames.

Day files and the run log are written to ``output``. Unless an ``uploader`` is given, the upload is
a dry run that writes only under ``<output>/dry-run``.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import work_lists
from tillbook.operators.settings import NO_OVERRIDES, Overrides, resolve_settings
from tillbook.parameters import (
    DEFAULT_BACKFILL_DAYS,
    DateLike,
    TimestampLike,
    as_moment,
)
from tillbook.plans import defaults
from tillbook.plans.export.exporter import Exporter
from tillbook.schemas import EXPORT_DAY_KEY
from tillbook.sinks.day_files import read_day_files, require_written
from tillbook.sinks.delivery import Courier, Delivery
from tillbook.sinks.outbox import Outbox
from tillbook.sources.tables import Source, open_tables

_OUTCOME_COLUMNS = ["export_date", "n_rows", "http_status", "outcome"]


def export_day_files(
    spark: SparkSession,
    source: Source,
    day: DateLike = defaults.EXPORT_DATE,
    output: str | None = None,
    overrides: Overrides = defaults.UNIFORM_OVERRIDES,
) -> DataFrame:
    """Write every registered till's file for one day and return the written records."""
    tables = open_tables(spark, source)
    work_list = work_lists.for_day(resolve_settings(tables.devices, overrides), day)
    return read_day_files(
        require_written(Outbox.at(spark, output).export(tables, work_list))
    )


def export_and_deliver(
    spark: SparkSession,
    source: Source,
    day: DateLike = defaults.EXPORT_DATE,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER_WITH_AUTH,
    overrides: Overrides = NO_OVERRIDES,
) -> DataFrame:
    """Export and upload one day using each till's own settings, and return one outcome per till."""
    delivery = _build_exporter(spark, source, output, uploader, overrides).export_day(
        day
    )
    return delivery.attempts.select("device_id", *_OUTCOME_COLUMNS)


def sync_today(
    spark: SparkSession,
    source: Source,
    timestamps: Sequence[TimestampLike] = defaults.SYNC_TIMESTAMPS,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER,
    overrides: Overrides = defaults.UNIFORM_OVERRIDES,
) -> DataFrame:
    """Run an intraday sync at each of the ``timestamps`` and summarize every file as uploaded.

    Each file is cumulative for the day and overwrites the previous one.
    """
    exporter = _build_exporter(spark, source, output, uploader, overrides)
    syncs = _run_at_timestamps(timestamps, exporter.sync, "synced_at")
    return syncs.select(
        "device_id", "synced_at", "export_date", "n_rows", "gross", "http_status"
    )


def scheduled_export(
    spark: SparkSession,
    source: Source,
    run_date: DateLike = defaults.RUN_DATE,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER_WITH_AUTH,
    overrides: Overrides = NO_OVERRIDES,
) -> DataFrame:
    """Run the daily export and return one outcome per scheduled till, with its due time ``fire_at``."""
    delivery = _build_exporter(spark, source, output, uploader, overrides).scheduled(
        run_date
    )
    return delivery.attempts.select("device_id", "fire_at", *_OUTCOME_COLUMNS)


def due_exports(
    spark: SparkSession,
    source: Source,
    timestamps: Sequence[TimestampLike] = defaults.DUE_TIMESTAMPS,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER_WITH_AUTH,
    overrides: Overrides = NO_OVERRIDES,
) -> DataFrame:
    """Run the daily exports that are due and not yet attempted at each of the ``timestamps``."""
    exporter = _build_exporter(spark, source, output, uploader, overrides)
    runs = _run_at_timestamps(timestamps, exporter.due, "started_at")
    return runs.select("device_id", "started_at", "fire_at", *_OUTCOME_COLUMNS)


def reconcile_backfill(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = defaults.RUN_DATE,
    n_days: int = DEFAULT_BACKFILL_DAYS,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER_WITH_AUTH,
    overrides: Overrides = NO_OVERRIDES,
) -> DataFrame:
    """Resend the last ``n_days`` and return one outcome per till and day, with per-till counts."""
    delivery = _build_exporter(spark, source, output, uploader, overrides).backfill(
        as_of, n_days
    )
    till_window = Window.partitionBy("device_id")
    return delivery.attempts.select(
        "device_id",
        *_OUTCOME_COLUMNS,
        F.count_if(outcomes.is_ok()).over(till_window).alias("days_ok"),
        F.count_if(~outcomes.is_ok()).over(till_window).alias("days_failed"),
    )


def undelivered_days_resume(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = defaults.RUN_DATE,
    n_days: int = DEFAULT_BACKFILL_DAYS,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER,
    overrides: Overrides = defaults.UNIFORM_OVERRIDES,
) -> DataFrame:
    """Upload only recent undelivered days and report the number of prior failures for each."""
    delivery = _build_exporter(spark, source, output, uploader, overrides).resume(
        as_of, n_days
    )
    return delivery.attempts.select(
        *EXPORT_DAY_KEY, "failed_attempts", "n_rows", "gross", "http_status"
    )


def _run_at_timestamps(
    timestamps: Sequence[TimestampLike],
    run_export: Callable[[TimestampLike], Delivery],
    ts_column: str,
) -> DataFrame:
    """Run an export per timestamp, earliest first, and union the attempts, tagged with ``ts_column``."""
    attempts = [
        run_export(ts).attempts.withColumn(ts_column, clock.timestamp_literal(ts))
        for ts in sorted(map(as_moment, timestamps))
    ]
    return reduce(DataFrame.unionByName, attempts)


def _build_exporter(
    spark: SparkSession,
    source: Source,
    output: str | None,
    uploader: Courier,
    overrides: Overrides,
) -> Exporter:
    outbox = Outbox.at(spark, output, uploader)
    return Exporter(open_tables(spark, source), outbox, uploader, overrides)
