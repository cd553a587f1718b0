"""The outbox: export a work list to day files, upload them and log the attempts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import sales, work_lists
from tillbook.operators.settings import can_export
from tillbook.parameters import TimestampLike
from tillbook.schemas import EXPORT_DAY_KEY
from tillbook.sinks.day_files import (
    FILES_SCHEMA,
    describe_failed_writes,
    write_day_files,
)
from tillbook.sinks.delivery import Courier, Delivery, deliver_files
from tillbook.sinks.receivers import DryRunReceiver
from tillbook.sinks.run_log import read_run_log
from tillbook.sources.tables import Tables
from tillbook.storage.folders import resolve_output_folder
from tillbook.storage.table import create_empty_df

INVALID_SETTINGS = "invalid settings"
INVALID_DAY = "invalid day"


@dataclass(frozen=True)
class Outbox:
    """Stores day files under ``<folder>/files`` and the run log under ``<folder>/runs``."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(
        cls, spark: SparkSession, output: str | None, uploader: Courier | None = None
    ) -> "Outbox":
        """Return the outbox at ``output``, or in scratch space if no folder is given.

        A dry-run ``uploader`` uses the ``dry-run`` subfolder. In the real run log, its attempts
        would cause later runs to treat those days as delivered.
        """
        folder = resolve_output_folder(spark, output)
        is_dry_run = uploader is not None and isinstance(
            uploader.receiver, DryRunReceiver
        )
        return cls(spark, f"{folder}/dry-run" if is_dry_run else folder)

    @property
    def files_folder(self) -> str:
        return f"{self.folder}/files"

    @property
    def run_log_folder(self) -> str:
        return f"{self.folder}/runs"

    def runs(self) -> DataFrame:
        """Return all attempts logged in this outbox."""
        return read_run_log(self.spark, self.run_log_folder)

    def export(
        self,
        tables: Tables,
        work_list_df: DataFrame,
        until: TimestampLike | None = None,
    ) -> DataFrame:
        """Write a file for each exportable day in ``work_list_df`` and return the file metadata.

        Tickets created after ``until`` are excluded. If a till's sales cannot be read, its existing
        files are preserved and its metadata rows have an ``error``.
        """
        work_list_df = work_list_df.filter(work_lists.is_exportable())
        if not (days := work_lists.collect_requested_days(work_list_df)):
            return create_empty_df(self.spark, FILES_SCHEMA)
        tables = tables.covering(days, work_list_df.select("device_id").distinct())
        as_of_tickets_df = (
            tables.tickets
            if until is None
            else sales.filter_created_as_of(tables.tickets, until)
        )
        tickets_df = sales.with_cashier(
            work_lists.get_requested_tickets(work_list_df, days, as_of_tickets_df),
            tables.users,
        )
        lines_df = sales.join_prefiltered_lines(
            tickets_df.drop("user_id"), tables.lines
        )
        if tables.unreadable is None:
            return write_day_files(lines_df, work_list_df, self.files_folder)
        readable_df = work_list_df.join(tables.unreadable, "device_id", "anti")
        failed_df = describe_failed_writes(
            work_list_df.join(tables.unreadable, "device_id"), F.col("error")
        )
        return write_day_files(lines_df, readable_df, self.files_folder).unionByName(
            failed_df
        )

    def send(
        self, work_list_df: DataFrame, files_df: DataFrame, uploader: Courier
    ) -> Delivery:
        """Upload the exported files and log every day in ``work_list_df`` with its ``kind``."""
        error = (
            F.when(work_lists.is_exportable(), F.col("error"))
            .when(can_export(), INVALID_DAY)
            .otherwise(INVALID_SETTINGS)
        )
        queue_df = work_list_df.join(files_df, EXPORT_DAY_KEY, "left").withColumn(
            "error", error
        )
        return deliver_files(queue_df, uploader, self.run_log_folder)
