"""Write one sorted CSV file per till and day.

Sales are range-partitioned on the full export sort key, so sorting and formatting a chain's daily
sales scales across tasks. Each task serializes its rows into byte *fragments*. A second stage
concatenates each file's fragments after the header. That copy, done a few megabytes at a time,
is the only step that must run in a single task per file.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from datetime import date
from decimal import Decimal
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tillbook.functions import money
from tillbook.functions.csv_format import HEADER, RECORD_END, record_text
from tillbook.operators import sales
from tillbook.operators.ordered import sort_with_range_partitioning
from tillbook.schemas import DATE, EXPORT_DAY_KEY, LONG, MONEY_TOTAL, STRING, record
from tillbook.sinks.arrow_rows import map_partition_rows, to_batches
from tillbook.storage.folders import materialize, qualify_path, new_scratch_path
from tillbook.storage.table import create_empty_df
from tillbook.storage.task_files import TaskFileSystem, read_chunks

# Larger fragments are spooled to scratch space, so only references to them are shuffled.
MAX_INLINE_FRAGMENT_BYTES = 64 * 1024
# Approximate size of the splits used to read a file back in parallel.
SPLIT_BYTES = 16 * 1024 * 1024

_MAX_FILENAME_LENGTH = 200

_FRAGMENTS_SCHEMA = record(
    device_id=STRING,
    export_date=DATE,
    position=LONG,
    n_records=LONG,
    gross=MONEY_TOTAL,
    data=BinaryType(),
    spooled=record(path=STRING, offset=LONG, n_bytes=LONG),
)
FILES_SCHEMA = record(
    device_id=STRING,
    export_date=DATE,
    path=STRING,
    n_rows=LONG,
    gross=MONEY_TOTAL,
    file_sha256=STRING,
    splits=ArrayType(record(offset=LONG, n_bytes=LONG, first_record_no=LONG)),
    error=STRING,
)
RECORDS_SCHEMA = record(
    device_id=STRING, export_date=DATE, record_no=LONG, record_text=STRING
)


def day_file_path(folder: str, device_id: str, day: date) -> str:
    """Return ``<folder>/<day>/till-<id>.csv``, unique per device ID on any file system.

    Everything except lower-case ASCII letters, digits and hyphens is percent-encoded. An ID too
    long for one file name is split across subfolders.
    """
    encoded_id = re.sub(
        rb"[^a-z0-9-]", lambda match: b"%%%02X" % match[0][0], device_id.encode()
    ).decode()
    parts = re.findall(f".{{1,{_MAX_FILENAME_LENGTH}}}", encoded_id)
    return f"{folder}/{day.isoformat()}/till-{'/'.join(parts)}.csv"


def write_day_files(lines: DataFrame, days: DataFrame, folder: str) -> DataFrame:
    """Write one file per till and day in ``days`` and return their metadata (``FILES_SCHEMA``).

    ``lines`` is the output of ``join_lines`` for those days' tickets, with ``export_date``,
    ``login`` and ``vat_rate``. A day with no lines gets a header-only file. Each file is replaced
    atomically, and other files are untouched. A failed write has an ``error`` and null ``n_rows``.
    """
    spark = lines.sparkSession
    build_fragments = partial(
        _build_fragments, spool_folder=new_scratch_path(spark, "pieces")
    )
    assemble_files = partial(_assemble_files, folder=qualify_path(spark, folder))
    fragments_df = (
        sort_with_range_partitioning(lines, [*EXPORT_DAY_KEY, *sales.EXPORT_ORDER])
        .select(
            *EXPORT_DAY_KEY,
            F.monotonically_increasing_id().alias("position"),
            *_format_record_columns(),
        )
        .mapInArrow(build_fragments, _FRAGMENTS_SCHEMA)
    )
    headers_df = (
        days.select(*EXPORT_DAY_KEY).distinct().withColumns(_build_header_fragment())
    )
    files_df = map_partition_rows(
        fragments_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition(*EXPORT_DAY_KEY)
        .sortWithinPartitions(*EXPORT_DAY_KEY, "position"),
        assemble_files,
        FILES_SCHEMA,
    )
    return materialize(files_df, "files")


def describe_failed_writes(days: DataFrame, error: Column | str) -> DataFrame:
    """Return metadata rows for files that could not be written."""
    failed_df = days.select(*EXPORT_DAY_KEY, F.lit(error).alias("error"))
    return create_empty_df(days.sparkSession, FILES_SCHEMA).unionByName(
        failed_df, allowMissingColumns=True
    )


def require_written(files_df: DataFrame) -> DataFrame:
    """Return ``files_df``, or raise if any write failed. For jobs that do not log outcomes."""
    if failed_row := files_df.filter(F.col("error").isNotNull()).first():
        raise OSError(
            f"no file for {failed_row.device_id} on {failed_row.export_date}: {failed_row.error}"
        )
    return files_df


def read_day_files(files_df: DataFrame) -> DataFrame:
    """Read the files from ``write_day_files`` as one row per record. The header is record 0."""
    splits_df = files_df.select(*EXPORT_DAY_KEY, "path", F.inline("splits"))
    n_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return splits_df.repartition(n_partitions, "path", "offset").mapInArrow(
        _read_records, RECORDS_SCHEMA
    )


@cache
def _format_record_columns() -> tuple[Column, Column]:
    """Return ``record`` and ``gross`` for a single projection, so timestamps are formatted once."""
    text = F.concat(record_text(sales.export_columns()), F.lit(RECORD_END))
    gross = money.gross_amount(F.col("mtt_total")).cast(MONEY_TOTAL)
    return text.alias("record"), gross.alias("gross")


def _build_header_fragment() -> dict:
    return {
        "position": F.lit(-1).cast(LONG),
        "n_records": F.lit(1).cast(LONG),
        "gross": F.lit(0).cast(MONEY_TOTAL),
        "data": F.lit(HEADER + RECORD_END).cast("binary"),
    }


def _build_fragments(
    batches: Iterator[pa.RecordBatch], spool_folder: str
) -> Iterator[pa.RecordBatch]:
    fragments = (
        fragment for batch in batches for fragment in _batch_to_fragments(batch)
    )
    return to_batches(
        _spool_large_fragments(fragments, f"{spool_folder}/{uuid.uuid4().hex}"),
        _FRAGMENTS_SCHEMA,
    )


def _batch_to_fragments(batch: pa.RecordBatch) -> list[dict]:
    """Concatenate records into one fragment per file. The batch must be in export order."""
    aggregations = [
        ("position", "min"),
        ("record", "count"),
        ("gross", "sum"),
        ("record", "list"),
    ]
    by_file = (
        pa.table(batch)
        .group_by(EXPORT_DAY_KEY, use_threads=False)
        .aggregate(aggregations)
    )
    records = by_file["record_list"]
    data = pc.binary_join(records, pa.scalar("", records.type.value_type)).cast(
        pa.large_binary()
    )
    columns = {
        **{key: by_file[key] for key in EXPORT_DAY_KEY},
        "position": by_file["position_min"],
        "n_records": by_file["record_count"],
        "gross": by_file["gross_sum"],
        "data": data,
    }
    return pa.table(columns).to_pylist()


def _spool_large_fragments(pieces: Iterable[dict], path: str) -> Iterator[dict]:
    with ExitStack() as stack:
        spool = None
        for fragment in pieces:
            if len(fragment["data"]) > MAX_INLINE_FRAGMENT_BYTES:
                if spool is None:
                    spool = stack.enter_context(TaskFileSystem().create(path))
                data = fragment.pop("data")
                fragment["spooled"] = {
                    "path": path,
                    "offset": spool.tell(),
                    "n_bytes": len(data),
                }
                spool.write(data)
            yield fragment


def _assemble_files(pieces: Iterator[dict], folder: str) -> Iterator[dict]:
    fs = TaskFileSystem()
    for (device_id, day), file_fragments in groupby(
        pieces, itemgetter(*EXPORT_DAY_KEY)
    ):
        try:
            metadata = _write_file(
                fs, day_file_path(folder, device_id, day), file_fragments
            )
        except OSError as error:
            metadata = {"error": str(error)}
        yield {"device_id": device_id, "export_date": day, **metadata}


def _write_file(fs: TaskFileSystem, path: str, pieces: Iterable[dict]) -> dict:
    n_records = 0
    gross = Decimal(0)
    splits = []
    digest = hashlib.sha256()
    with fs.publish(path) as file:
        for fragment in pieces:
            if not splits or splits[-1]["n_bytes"] >= SPLIT_BYTES:
                splits.append(
                    {"offset": file.tell(), "n_bytes": 0, "first_record_no": n_records}
                )
            for chunk in _iter_fragment_bytes(fs, fragment):
                splits[-1]["n_bytes"] += file.write(chunk)
                digest.update(chunk)
            n_records += fragment["n_records"]
            gross += fragment["gross"]
    stats = {"n_rows": n_records - 1, "gross": gross, "file_sha256": digest.hexdigest()}
    return {"path": path, "splits": splits, **stats}


def _iter_fragment_bytes(fs: TaskFileSystem, fragment: dict) -> Iterator[bytes]:
    if spooled := fragment["spooled"]:
        with fs.open(spooled["path"]) as spool:
            yield from read_chunks(spool, spooled["offset"], spooled["n_bytes"])
    else:
        yield fragment["data"]


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem()
    for split in (split for batch in batches for split in batch.to_pylist()):
        with fs.open(split["path"]) as file:
            records = _split_records(
                b"".join(read_chunks(file, split["offset"], split["n_bytes"]))
            )
        columns = [
            pa.repeat(split["device_id"], len(records)),
            pa.repeat(split["export_date"], len(records)),
            pa.array(
                split["first_record_no"] + np.arange(len(records), dtype=np.int64)
            ),
            records,
        ]
        yield pa.record_batch(columns, names=RECORDS_SCHEMA.names)


def _split_records(data: bytes) -> pa.StringArray:
    """Split CSV bytes into records at unquoted line feeds (after an even number of quotes)."""
    byte_values = np.frombuffer(data, np.uint8)
    in_quotes = np.logical_xor.accumulate(byte_values == ord('"'))
    record_ends = np.flatnonzero((byte_values == ord("\n")) & ~in_quotes) + 1
    offsets = pa.py_buffer(np.concatenate([[0], record_ends]).astype(np.int32))
    records = pa.Array.from_buffers(
        pa.binary(), len(record_ends), [None, offsets, pa.py_buffer(data)]
    )
    return pc.binary_slice(records, 0, -len(RECORD_END)).cast(pa.string())
