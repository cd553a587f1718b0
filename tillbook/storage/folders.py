"""Hadoop file system helpers and scratch storage that survives executor loss.

Scratch space is a per-application directory under ``spark.checkpoint.dir``. It is deleted when
the application exits.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, without glob expansion."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def validate_literal_path(path: str) -> str:
    """Return ``path`` unchanged, or raise ``ValueError`` if Spark would read it as a glob."""
    if re.search(r"[*?\[\]{}\\]", path):
        raise ValueError(
            f"a path must not hold any of * ? [ ] {{ }} \\, but got {path}"
        )
    return path


def list_data_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Map each file that Spark reads at ``path`` to its size and modification time."""
    files_df = spark.read.format("binaryFile").load(path)
    metadata_df = files_df.selectExpr(
        "path", "array(length, unix_micros(modificationTime))"
    )
    return {
        unquote(file_path): metadata for file_path, metadata in metadata_df.collect()
    }


def move(spark: SparkSession, source_path: str, path: str) -> None:
    """Rename a file or directory to ``path``, which must not already exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    if file_system.exists(hadoop_path) or not file_system.rename(
        _get_filesystem_and_path(spark, source_path)[1], hadoop_path
    ):
        raise OSError(f"could not create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in scratch space."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the qualified ``output`` path, or a scratch path for a trial run if it is None."""
    if output is None:
        return new_scratch_path(spark, "output")
    return validate_literal_path(qualify_path(spark, str(output)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit. Required for long-running streams."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Write the DataFrame to Parquet in scratch space and read it back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        folder = qualify_path(spark, f"{shared_folder}/tillbook-{uuid.uuid4().hex}")
        file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
        _application_folders[key] = folder
    return _application_folders[key]


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
