"""Streaming reads and writes of standard WARC files within Spark tasks.

A record is represented by its ``head`` (the raw bytes of the WARC header and any HTTP header) and
its ``payload``. In a file, each record is terminated by two CRLFs.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillbook.schemas import LONG, STRING, record
from tillbook.sinks.arrow_rows import map_partition_rows
from tillbook.storage.folders import materialize, qualify_path
from tillbook.storage.task_files import CHUNK_BYTES, TaskFileSystem

RECORD_END = b"\r\n\r\n"
WARC_RECORD_SCHEMA = record(head=BinaryType(), payload=BinaryType())

_FILES_SCHEMA = record(path=STRING, n_records=LONG, n_bytes=LONG)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 31
_GZIP_LEVEL = 1
_CONTENT_LENGTH_RE = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_RE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")


def write_warc_files(
    records: DataFrame, folder: str, name: str = "records"
) -> DataFrame:
    """Write ``<name>-<partition>.warc.gz`` files into a folder, with one gzip member per record.

    Returns each file's ``path``, ``n_records`` and ``n_bytes``. Files are written atomically, and
    a retried task overwrites its own output. Empty partitions produce no files.
    """
    write_partition = partial(
        _write_file, prefix=f"{qualify_path(records.sparkSession, folder)}/{name}"
    )
    return materialize(
        map_partition_rows(
            records.select(*WARC_RECORD_SCHEMA.names), write_partition, _FILES_SCHEMA
        ),
        "warc-files",
    )


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select(
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path")
    )


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from the files at ``path``; fail if corrupt."""
    paths = files.select("path").repartition(max(1, files.count()))
    return paths.mapInArrow(_read_files, WARC_RECORD_SCHEMA)


def _write_file(records: Iterator[dict], prefix: str) -> Iterator[dict]:
    if (first := next(records, None)) is None:
        return
    path = f"{prefix}-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = n_bytes = 0
    with TaskFileSystem().publish(path) as file:
        for warc_record in chain([first], records):
            record_bytes = (
                warc_record["head"] + (warc_record["payload"] or b"") + RECORD_END
            )
            n_bytes += file.write(
                zlib.compress(record_bytes, _GZIP_LEVEL, _GZIP_FORMAT)
            )
            n_records += 1
    yield {"path": path, "n_records": n_records, "n_bytes": n_bytes}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield records batched by byte size rather than row count, since any record may be huge."""
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    buffer, n_bytes = [], 0
    for warc_record in chain.from_iterable(map(_iter_records, paths)):
        buffer.append(warc_record)
        n_bytes += len(warc_record["head"]) + len(warc_record["payload"])
        if n_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _iter_records(path: str) -> Iterator[dict]:
    with TaskFileSystem().open(path) as file:
        stream = _maybe_decompress(file)
        while header := _read_header(stream):
            length_match = _CONTENT_LENGTH_RE.search(header)
            if not header.startswith(b"WARC/") or length_match is None:
                raise ValueError(f"{path} holds something that is not a WARC record")
            block = io.BytesIO(stream.read(int(length_match[1])))
            if stream.read(len(RECORD_END)) != RECORD_END:
                raise ValueError(f"a record in {path} does not end where it says")
            http_header = (
                _read_header(block) if _HTTP_CONTENT_TYPE_RE.search(header) else b""
            )
            yield {"head": header + http_header, "payload": block.read()}


def _maybe_decompress(file: pa.NativeFile) -> BinaryIO:
    stream = io.BufferedReader(file, CHUNK_BYTES)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def _read_header(stream: BinaryIO) -> bytes:
    """Read up to and including the first blank line."""
    lines = [stream.readline()]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    return b"".join(lines)
