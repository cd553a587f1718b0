"""File listings of input tables, used to detect new files for incremental loads."""

import json
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import INPUT_SCHEMAS
from tillbook.sources.tables import Tables
from tillbook.storage.folders import list_data_files, exists, read_text, write_text
from tillbook.storage.table import create_empty_df


@dataclass(frozen=True)
class Listing:
    """The size and modification time of each file, by table. ``files`` is ``None`` if unknown."""

    files: dict[str, dict[str, list[int]]] | None

    @classmethod
    def of(cls, tables: Tables, *names: str) -> "Listing":
        """List the current files. The listing is unknown if any table was given as a DataFrame."""
        if any(name in tables.given for name in names):
            return cls(None)
        return cls(
            {name: list_data_files(tables.spark, tables.path(name)) for name in names}
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Listing":
        return cls(json.loads(read_text(spark, path)) if exists(spark, path) else None)

    def write(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps(self.files))

    def is_same_as(self, previous: "Listing") -> bool:
        return self.files is not None and self.files == previous.files

    def only_adds_to(self, previous: "Listing") -> bool:
        """Return whether all files in ``previous`` are known to be present and unchanged."""
        if self.files is None or previous.files is None:
            return False
        return all(
            previous.files[name].items() <= current.items()
            for name, current in self.files.items()
        )

    def rows_added(self, tables: Tables, name: str, previous: "Listing") -> DataFrame:
        """Read the files added to a table since the ``previous`` listing."""
        return _read_table_files(
            tables, name, sorted(self.files[name].keys() - previous.files[name].keys())
        )

    def pinned(self, tables: Tables) -> Tables:
        """Return the tables pinned to this listing, ignoring files added since."""
        files_by_table = (self.files or {}).items()
        return tables.using(
            **{
                name: _read_table_files(tables, name, [*files])
                for name, files in files_by_table
            }
        )


def _read_table_files(tables: Tables, name: str, paths: list[str]) -> DataFrame:
    if not paths:
        return create_empty_df(tables.spark, INPUT_SCHEMAS[name])
    reader = tables.spark.read.schema(INPUT_SCHEMAS[name])
    base_path = tables.path(name)
    is_single_file = paths[0].endswith(f"/{posixpath.basename(base_path)}")
    return (reader if is_single_file else reader.option("basePath", base_path)).parquet(
        *paths
    )
