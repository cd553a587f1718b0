"""Upload day files from the executors and log the outcome of each attempt.

Delivery is at-least-once: a retried task uploads its files again.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillbook.calls import TimeoutExecutor, format_redacted_error
from tillbook.functions import outcomes
from tillbook.operators.settings import upload_form_columns
from tillbook.schemas import (
    EXPORT_DAY_KEY,
    BOOLEAN,
    LONG,
    MONEY_TOTAL,
    RUNS_SCHEMA,
    STRING,
    record,
)
from tillbook.sinks import receivers
from tillbook.sinks.arrow_rows import map_partition_rows
from tillbook.sinks.receivers import Receiver, Upload
from tillbook.sinks.run_log import RunJournal
from tillbook.storage.folders import materialize, qualify_path
from tillbook.storage.task_files import TaskFileSystem, read_chunks

MISSING_URL_ERROR = "[api] url is not configured"
INVALID_TIMEOUT_ERROR = "[api] timeout is not a positive whole number"

_FORM_COLUMNS = ("form_field", "file_name", "timeout_seconds")
# Metadata of the upload passed to the receiver; null if nothing was sent.
_POST_SCHEMA = record(
    url=STRING,
    sender=STRING,
    has_key=BOOLEAN,
    form_field=STRING,
    file_name=STRING,
    timeout_seconds=DoubleType(),
    n_bytes=LONG,
)
ATTEMPTS_SCHEMA = StructType(
    [*RUNS_SCHEMA, *record(gross=MONEY_TOTAL, file_sha256=STRING, post=_POST_SCHEMA)]
)


@dataclass(frozen=True)
class Courier:
    """Upload configuration. ``connections`` limits concurrent uploads (default: one per core).

    ``per_till`` holds optional unparsed overrides of ``field``, ``output`` (a path whose basename
    is the file name) and ``timeout``. Null values fall back to the uploader's defaults.
    """

    receiver: Receiver
    form_field: str = receivers.FORM_FIELD
    file_name: str = receivers.FILE_NAME
    timeout_seconds: float = receivers.TIMEOUT_SECONDS
    connections: int | None = None
    per_till: DataFrame | None = None

    def with_forms(self, files_df: DataFrame) -> DataFrame:
        """Add the ``form_field``, ``file_name`` and ``timeout_seconds`` of each row's till."""
        defaults = [F.lit(getattr(self, name)) for name in _FORM_COLUMNS]
        if self.per_till is None:
            return files_df.withColumns(dict(zip(_FORM_COLUMNS, defaults)))
        overrides_df = self.per_till.select("device_id", "field", "output", "timeout")
        joined_df = files_df.join(
            overrides_df.dropDuplicates(["device_id"]), "device_id", "left"
        )
        return joined_df.withColumns(
            dict(zip(_FORM_COLUMNS, upload_form_columns(*defaults)))
        )


class DeliveryFailed(RuntimeError):
    """At least one day file was not delivered to the receiver."""


@dataclass(frozen=True)
class Delivery:
    """The materialized results of a job's upload attempts. Reading them triggers no uploads."""

    attempts: DataFrame

    def n_failed(self) -> int:
        return self.attempts.filter(~outcomes.is_ok()).count()

    def raise_for_failures(self) -> None:
        """Raise ``DeliveryFailed`` unless every attempt was accepted."""
        if n_failed := self.n_failed():
            raise DeliveryFailed(f"{n_failed} till days were not delivered")

    def reports(self) -> DataFrame:
        """Return, per till, whether all its days ``succeeded`` and a ``report`` listing them."""
        return self.attempts.groupBy("device_id").agg(
            F.bool_and(outcomes.is_ok()).alias("succeeded"),
            outcomes.backfill_report().alias("report"),
        )


def deliver_files(files_df: DataFrame, uploader: Courier, run_log: str) -> Delivery:
    """Upload each file once and log the attempt. A failure does not block other files.

    ``files_df`` holds the day file metadata plus ``kind``, ``api_url`` and ``api_key``. A row with
    null ``n_rows`` represents a failed export, which is logged but not uploaded.
    """
    spark = files_df.sparkSession
    n_partitions = uploader.connections or spark.sparkContext.defaultParallelism
    metadata_columns = [
        "kind",
        "path",
        "n_rows",
        "gross",
        "file_sha256",
        "error",
        "api_url",
        "api_key",
    ]
    # Pass dates as epoch days, since a requested date may be outside Python's date range.
    epoch_day = F.unix_date("export_date").alias("export_date")
    queue_df = uploader.with_forms(files_df).select(
        "device_id", epoch_day, *metadata_columns, *_FORM_COLUMNS
    )
    queue_df = queue_df.repartition(n_partitions, *EXPORT_DAY_KEY)
    send_partition = partial(
        _send_partition,
        receiver=uploader.receiver,
        run_log=qualify_path(spark, run_log),
    )
    attempts_df = materialize(
        map_partition_rows(queue_df, send_partition, ATTEMPTS_SCHEMA), "attempts"
    )
    return Delivery(attempts_df.withColumn("outcome", outcomes.outcome()))


def _send_partition(
    queue: Iterator[dict], receiver: Receiver, run_log: str
) -> Iterator[dict]:
    fs = TaskFileSystem()
    with RunJournal(run_log, fs) as journal, closing(
        TimeoutExecutor()
    ) as timeout_executor:
        for day_file in queue:
            result = (
                {}
                if day_file["n_rows"] is None
                else _send_day_file(day_file, receiver, fs, timeout_executor)
            )
            yield journal.record({**day_file, **result})


def _send_day_file(
    day_file: dict,
    receiver: Receiver,
    fs: TaskFileSystem,
    timeout_executor: TimeoutExecutor,
) -> dict:
    if day_file["api_url"] is None:
        return {"error": MISSING_URL_ERROR}
    if day_file["timeout_seconds"] is None:
        return {"error": INVALID_TIMEOUT_ERROR}
    headers = {
        receivers.DEVICE_HEADER: day_file["device_id"],
        receivers.KEY_HEADER: day_file["api_key"],
    }
    result = {}
    try:
        with fs.open(day_file["path"]) as file:
            upload = Upload(
                url=day_file["api_url"],
                headers={
                    name: value for name, value in headers.items() if value is not None
                },
                n_bytes=file.size(),
                chunks=partial(read_chunks, file, 0, file.size()),
                **{name: day_file[name] for name in _FORM_COLUMNS},
            )
            result["post"] = _get_upload_metadata(upload)
            result["http_status"] = int(
                timeout_executor.within(upload.timeout_seconds, receiver, upload)
            )
    except Exception as error:
        result["error"] = format_redacted_error(error, day_file["api_key"])
    return result


def _get_upload_metadata(upload: Upload) -> dict:
    return {
        "sender": upload.headers[receivers.DEVICE_HEADER],
        "has_key": receivers.KEY_HEADER in upload.headers,
        **{name: getattr(upload, name) for name in ("url", "n_bytes", *_FORM_COLUMNS)},
    }
