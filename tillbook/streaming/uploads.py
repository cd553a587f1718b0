"""Streaming job that keeps the latest export for each till and day as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions import money
from tillbook.operators import uploads
from tillbook.schemas import (
    DATE,
    EXPORT_SCHEMA,
    EXPORT_DAY_KEY,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    UPLOADS_SCHEMA,
    record,
)
from tillbook.sources.streams import replay
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize
from tillbook.streaming.job import StreamJob, read_previous_rows

_TILL_DAY_KEYS = ["device_id", "day"]

_QUARANTINE_SCHEMA = StructType([*UPLOADS_SCHEMA, *record(reason=STRING)])
_LATEST_UPLOADS_SCHEMA = record(
    device_id=STRING,
    day=DATE,
    upload_id=LONG,
    received_at=TIMESTAMP_NTZ,
    n_versions=LONG,
)
_RECORDS_SCHEMA = StructType(
    [
        *record(device_id=STRING, export_date=DATE, upload_id=LONG, record_no=LONG),
        *EXPORT_SCHEMA,
    ]
)


class UploadStore(StreamJob):
    """Consumes uploads and stores the contents of the latest file per till and day in ``records``.

    ``days`` tracks which file was received last, and ``damaged`` quarantines invalid files. A file
    with no records has no export date, so it replaces nothing.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        super().__init__(spark, output)
        self.damaged = self.table("damaged", _QUARANTINE_SCHEMA, compacted=False)
        self.days = self.table("days", _LATEST_UPLOADS_SCHEMA, _TILL_DAY_KEYS)
        self.records = self.table("records", _RECORDS_SCHEMA, EXPORT_DAY_KEY)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        validation_results = materialize(uploads.validate_uploads(batch_df), "uploads")
        self.damaged.append(uploads.damaged(validation_results), version)

        valid_uploads = uploads.filter_valid_nonempty(validation_results)
        new_uploads = valid_uploads.withColumns(
            {"day": F.col("export_date"), "n_versions": F.lit(1)}
        )
        previous_uploads = read_previous_rows(self.days, version, new_uploads)
        latest_upload_expr = F.max(F.struct("received_at", "upload_id")).alias("newest")
        updated_days = (
            previous_uploads.unionByName(new_uploads.select(*previous_uploads.columns))
            .groupBy(*_TILL_DAY_KEYS)
            .agg(latest_upload_expr, F.sum("n_versions").alias("n_versions"))
            .select(*_TILL_DAY_KEYS, "newest.*", "n_versions")
        )
        self.days.upsert(updated_days, version)
        latest_uploads = valid_uploads.join(
            self.days.written_at(version), "upload_id", "semi"
        )
        self.records.upsert(uploads.records(latest_uploads), version)

    def result(self) -> DataFrame:
        version = self.records.version
        daily_totals = (
            self.records.read(version)
            .groupBy(*EXPORT_DAY_KEY)
            .agg(F.count("*").alias("n_rows"), money.total("TOTAL_TTC").alias("gross"))
        )
        latest_uploads = self.days.read(version).withColumnRenamed("day", "export_date")
        return latest_uploads.join(daily_totals, EXPORT_DAY_KEY)


def upload_replace_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all stored uploads and return the latest valid file per till and day, with totals."""
    job = UploadStore(spark, output)
    return job.catch_up(replay(open_tables(spark, source), "uploads", job.folder))
