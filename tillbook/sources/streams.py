"""Input tables as streams of Parquet files."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import INPUT_SCHEMAS
from tillbook.sources.listings import Listing
from tillbook.sources.tables import Tables
from tillbook.storage.folders import glob_paths, move

REPLAY_BATCHES = 3

_FILES_PER_BATCH = 4
_MANIFEST_FILE = "_listing.json"


def read_folder_stream(
    spark: SparkSession, name: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the input table ``name`` from Parquet files as they arrive in ``folder``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    tables: Tables, name: str, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table's historical data as a stream of about ``n_batches`` micro-batches.

    With ``tables.staged``, the stream reads a staging copy under ``<folder>/replay``, and new
    source rows are appended to it on each start. Otherwise it reads the table's folder directly.
    """
    path = (
        _stage_input_files(tables, name, folder, n_batches)
        if tables.staged
        else tables.path(name)
    )
    files = tables.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path).inputFiles()
    return read_folder_stream(
        tables.spark, name, path, max(1, math.ceil(len(files) / n_batches))
    )


def _stage_input_files(tables: Tables, name: str, folder: str, n_batches: int) -> str:
    """Atomically stage new rows with a source file manifest and return a glob for all loads."""
    spark = tables.spark
    prefix = f"{folder}/replay/{name}/load"
    load_paths = glob_paths(spark, f"{prefix}-*")
    listing = Listing.of(tables, name)
    df = listing.pinned(tables).table(name)
    if load_paths:
        previous_listing = Listing.read(spark, f"{max(load_paths)}/{_MANIFEST_FILE}")
        if listing.is_same_as(previous_listing):
            return f"{prefix}-*"
        if listing.only_adds_to(previous_listing):
            df = listing.rows_added(tables, name, previous_listing)
        else:
            staged_df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(*load_paths)
            df = df.select(*staged_df.columns).exceptAll(staged_df)
    temp_path = f"{folder}/replay/drafts/{uuid.uuid4().hex}"
    rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_path)
    listing.write(spark, f"{temp_path}/{_MANIFEST_FILE}")
    move(spark, temp_path, f"{prefix}-{len(load_paths):010d}")
    return f"{prefix}-*"
