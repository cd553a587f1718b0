"""A versioned Parquet table with atomic replace, append and upsert.

Each write is a regular Spark write to a new versioned directory, and is committed only once the
layout file is written there. Existing data is never rewritten or deleted, so an interrupted write
leaves the table unchanged, and upsert cost scales with the change rather than the table size.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillbook.schemas import LONG, STRING
from tillbook.storage.folders import (
    validate_literal_path,
    glob_paths,
    read_text,
    write_text,
)

_WHOLE, _CHANGE = "whole", "change"
_LAYOUT_FILE = "_layout.json"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).filter(F.lit(False))


class _Commit(NamedTuple):
    version: int
    is_whole: bool
    folder: str


_commit_cache: ContextVar[dict[str, list[_Commit]]] = ContextVar("listed")


@contextmanager
def as_sole_writer() -> Iterator[None]:
    """Cache each table's commit listing within this context. Assumes no concurrent writers."""
    token = _commit_cache.set({})
    try:
        yield
    finally:
        _commit_cache.reset(token)


@dataclass(frozen=True)
class Table:
    """A table at ``path`` that supports upserts on non-null ``keys``, or appends if it has none.

    A write may specify a ``version`` and is skipped if the table has already reached it, which
    makes micro-batch replays idempotent. Set ``gathered`` to skip the shuffle on write when the
    input is already evenly range-partitioned by ``partition_by``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    gathered: bool = False
    compression: str | None = None

    def __post_init__(self) -> None:
        validate_literal_path(self.path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open the existing table at ``path`` using its latest layout file."""
        layout_files = glob_paths(
            spark, f"{validate_literal_path(path)}/commit=*/{_LAYOUT_FILE}"
        )
        if not layout_files:
            raise FileNotFoundError(f"no table has been written at {path}")
        layout = json.loads(read_text(spark, max(layout_files)))
        return cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first write."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). A table with no commits is empty."""
        commits = self._current(version)
        if not commits:
            return create_empty_df(self.spark, self.schema)
        df = self._scan(commits)
        if self.keys and len(commits) > 1:
            latest_df = (
                self._scan(commits[1:])
                .groupBy(*(F.col(key).alias(f"_newest_{key}") for key in self.keys))
                .agg(F.max("_version").alias("_newest"))
            )
            keys_match = [F.col(key) == F.col(f"_newest_{key}") for key in self.keys]
            df = df.join(
                latest_df,
                [*keys_match, F.col("_version") < F.col("_newest")],
                "left_anti",
            )
        return self._without_tombstones(df)

    def written_at(self, version: int) -> DataFrame:
        """Return only the rows written by the commit that created ``version``."""
        commit = next(commit for commit in self._commits() if commit.version == version)
        return self._without_tombstones(self._scan([commit]))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(self._conformed(df), _WHOLE, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to a table without keys."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; upsert into it instead")
        self._write(self._conformed(df), _CHANGE, version)

    def upsert(
        self, df: DataFrame, version: int | None = None, clear: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Existing rows for keys in ``clear`` are also deleted, whether or not ``df`` replaces them.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys; append to it instead")
        changes_df = self._conformed(df)
        if clear is not None:
            tombstones_df = clear.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, _CHANGE, version)

    def compact(self) -> None:
        """Compact the active commits into one snapshot so that reads are plain scans."""
        commits = self._current()
        if len(commits) > 1:
            df = self.read(commits[-1].version).hint("rebalance", *self.sort_by[:1])
            self._save(df, _WHOLE, commits[-1].version)

    def superseded(self, min_version: int | None = None) -> list[str]:
        """Return commit directories that are safe to delete when retaining ``min_version`` onward.

        Defaults to the version before the latest, which a replayed batch reads from.
        """
        retained = self._current(
            self.version - 1 if min_version is None else min_version
        )
        return [
            commit.folder
            for commit in self._commits()
            if retained and commit < retained[0]
        ]

    def _without_tombstones(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("_deleted").isNull()).select(*self.schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _write(self, df: DataFrame, commit_type: str, version: int | None) -> None:
        latest_version = self.version
        if version is None or version > latest_version:
            self._save(
                df, commit_type, latest_version + 1 if version is None else version
            )

    def _save(self, df: DataFrame, commit_type: str, version: int) -> None:
        if self.partition_by and not self.gathered:
            # Rebalance to coalesce small partitions into fewer files and split large ones.
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        folder = f"{self.path}/commit={version:010d}-{commit_type}-{uuid.uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(
            folder, compression=self.compression
        )
        layout = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
        }
        write_text(self.spark, f"{folder}/{_LAYOUT_FILE}", json.dumps(layout))
        if not (new_commits := self._commits_in(folder)):
            raise OSError(f"what was written to {folder} cannot be found there")
        if (cached_commits := _commit_cache.get({}).get(self.path)) is not None:
            cached_commits += new_commits

    def _commits(self) -> list[_Commit]:
        cache = _commit_cache.get({})
        if self.path not in cache:
            cache[self.path] = self._commits_in(f"{self.path}/commit=*")
        return sorted(cache[self.path])

    def _commits_in(self, folder_pattern: str) -> list[_Commit]:
        commits = []
        for layout_file in glob_paths(self.spark, f"{folder_pattern}/{_LAYOUT_FILE}"):
            folder = layout_file.removesuffix(f"/{_LAYOUT_FILE}")
            version, commit_type, _ = folder.rpartition("commit=")[2].split("-")
            commits.append(_Commit(int(version), commit_type == _WHOLE, folder))
        return commits

    def _current(self, version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot and subsequent deltas up to ``version``, one per version."""
        active_commits: dict[int, _Commit] = {}
        for commit in self._commits():
            if version is not None and commit.version > version:
                break
            if commit.is_whole:
                active_commits.clear()
            active_commits[commit.version] = commit
        return list(active_commits.values())

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        fields = [
            *self.schema,
            StructField("_deleted", BooleanType()),
            StructField("commit", STRING),
        ]
        reader = self.spark.read.schema(StructType(fields)).option(
            "basePath", self.path
        )
        df = reader.parquet(*(commit.folder for commit in commits))
        return df.withColumn("_version", F.substring_index("commit", "-", 1).cast(LONG))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return Table.open(spark, path).read()


def publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    gathered: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(
        df.sparkSession,
        path,
        df.schema,
        (),
        partition_by,
        sort_by,
        gathered,
        compression,
    )
    table.replace(df)
    return table.read()
