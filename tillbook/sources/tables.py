"""The fleet's input tables, which every job takes as its ``source``."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook.parameters import Days
from tillbook.schemas import INPUT_SCHEMAS, SALES_TABLES


class SchemaMismatch(ValueError):
    """A declared column is missing from an input table or has the wrong type."""


class SalesArchive(Protocol):
    """A store that can return the sales for selected days without a full scan."""

    def fetch(
        self, days: Mapping[str, Days], tills: DataFrame | None
    ) -> dict[str, DataFrame]:
        """Return the ``tickets`` matching ``days``, their ``lines``, and ``users``.

        ``days`` maps date columns to the requested days; a ticket may match on any column. If
        ``tills`` is given, only their sales are required. Tills whose sales cannot be read are
        returned under ``unreadable``, with ``device_id`` and ``error``.
        """


def _table(name: str) -> property:
    return property(lambda tables: tables.table(name), doc=f"The ``{name}`` table.")


@dataclass(frozen=True)
class Tables:
    """DataFrames by table name. Tables not in ``given`` are read from ``folder/pos_<name>.parquet``.

    If an ``archive`` is set, such as a snapshot or a database, exports read their sales from it.
    With ``staged``, a table is copied before it is replayed as a stream. Disable it to skip the
    copy for append-only folders, and leave it disabled for the lifetime of the stream.
    """

    spark: SparkSession
    folder: str | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    archive: SalesArchive | None = None
    staged: bool = True
    unreadable: DataFrame | None = None

    tickets = _table("tickets")
    lines = _table("lines")
    users = _table("users")
    devices = _table("devices")
    ticket_updates = _table("ticket_updates")
    requests = _table("requests")
    runs = _table("runs")
    status = _table("status")
    uploads = _table("uploads")
    received_files = _table("received_files")

    def table(self, name: str) -> DataFrame:
        """Return a table by name. Files are read with the declared schema."""
        if name in self.given:
            return self.given[name]
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        if unknown_names := sorted(overrides.keys() - INPUT_SCHEMAS.keys()):
            raise ValueError(f"no such input table: {', '.join(unknown_names)}")
        return replace(self, given={**self.given, **overrides})

    def covering(
        self, days: Mapping[str, Days], tills: DataFrame | None = None
    ) -> "Tables":
        """Return tables with at least the ``tills``' sales that match ``days`` on any date column.

        Raises ``SchemaMismatch`` if a column is missing, as the sales would silently be wrong.
        """
        if self.archive is None:
            self.check(*SALES_TABLES, thorough=False)
            return self
        fetched = self.archive.fetch(days, tills)
        return replace(self, unreadable=fetched.pop("unreadable", None)).using(
            **fetched
        )

    def all_readable(self) -> "Tables":
        """Return ``self``, or raise if any till's sales are unreadable.

        Intended for jobs that cannot report per-till failures.
        """
        if self.unreadable is not None and (failed_row := self.unreadable.first()):
            raise OSError(
                f"the sales of {failed_row.device_id} cannot be read: {failed_row.error}"
            )
        return self

    def path(self, name: str) -> str:
        if self.folder is None:
            raise ValueError(
                f"the {name} table was not given, and there is no folder to read"
            )
        return f"{self.folder}/pos_{name}.parquet"

    def check(self, *names: str, thorough: bool = True) -> None:
        """Raise ``SchemaMismatch`` unless the tables contain all declared columns.

        Reading with a declared schema silently fills missing columns with nulls. A ``thorough``
        check merges the schemas of all files instead of sampling one, and requires exact types.
        """
        errors = []
        reader = self.spark.read.option("mergeSchema", thorough)
        for name in names:
            df = (
                self.given[name]
                if name in self.given
                else reader.parquet(self.path(name))
            )
            actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
            for column in INPUT_SCHEMAS[name]:
                actual = actual_types.get(column.name, "missing")
                expected = column.dataType.simpleString()
                if actual == "missing" or (thorough and actual != expected):
                    errors.append(
                        f"{name}.{column.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SchemaMismatch("; ".join(errors))


Source = Tables | str | PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables for ``source``: a folder of Parquet tables or an existing ``Tables``."""
    return source if isinstance(source, Tables) else Tables(spark, str(source))
