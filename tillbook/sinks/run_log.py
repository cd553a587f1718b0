"""The jobs' log of export attempts: a folder of Parquet files with the ``runs`` schema.

Tasks append to it as they upload rather than at job commit. An interrupted job therefore still
records its progress, and an upload repeated by a retried task appears as a second attempt.
"""

import time
import uuid
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import RUNS_SCHEMA
from tillbook.sinks.arrow_rows import to_batches
from tillbook.storage.folders import glob_paths
from tillbook.storage.table import create_empty_df
from tillbook.storage.task_files import TaskFileSystem

FLUSH_SECONDS = 30


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return all logged attempts, or an empty DataFrame if the log does not exist yet."""
    if not glob_paths(spark, folder):
        return create_empty_df(spark, RUNS_SCHEMA)
    return spark.read.schema(RUNS_SCHEMA).parquet(folder)


class RunJournal:
    """A buffered, per-task run log writer. Flushes periodically and on context manager exit."""

    def __init__(self, folder: str, fs: TaskFileSystem) -> None:
        self._folder = folder
        self._files = fs
        self._unwritten: list[dict] = []
        self._written_at = time.monotonic()

    def __enter__(self) -> "RunJournal":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._flush()

    def record(self, attempt: dict) -> dict:
        """Log a finished attempt with a run ID and timestamp, and return the log entry."""
        entry = {**attempt, "run_id": uuid.uuid4().int % 2**62, "ts": datetime.now()}
        self._unwritten.append(entry)
        if time.monotonic() - self._written_at >= FLUSH_SECONDS:
            self._flush()
        return entry

    def _flush(self) -> None:
        if self._unwritten:
            with self._files.publish(
                f"{self._folder}/runs-{uuid.uuid4().hex}.parquet"
            ) as file:
                pq.write_table(
                    pa.Table.from_batches(to_batches(self._unwritten, RUNS_SCHEMA)),
                    file,
                )
        self._unwritten, self._written_at = [], time.monotonic()
