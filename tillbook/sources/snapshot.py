"""A snapshot of the sales tables, partitioned by sale date.

Source lines have no date column, so exporting one day requires a full scan. The snapshot
partitions lines by their ticket's date once; exports then read only the partitions they need.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillbook.functions import clock
from tillbook.parameters import Days
from tillbook.schemas import INPUT_SCHEMAS, SALES_TABLES, STRING
from tillbook.sources.listings import Listing
from tillbook.sources.tables import Tables
from tillbook.storage.folders import materialize, scratch_scope
from tillbook.storage.table import Table

UNDATED, ORPHAN, ALL = "undated", "orphan", "all"

_SORT_KEYS = {"tickets": "id", "lines": "mvm_caisse_id", "users": "id"}


@dataclass(frozen=True)
class Snapshot:
    """The snapshot at ``folder``, partitioned by ``section``: a date, undated, orphan or all.

    Tables are written sequentially and readers use the last table's version, so they never see
    a mix of two loads.
    """

    spark: SparkSession
    folder: str

    def load(self, tables: Tables) -> None:
        """Sync the snapshot with the source tables, preserving every row unchanged.

        Only changed partitions are written. If the source files are unchanged since the last load,
        no data is read. If files were only added, previously loaded source lines are not reread.
        """
        listing = Listing.of(tables, *SALES_TABLES)
        loaded_version = self._version()
        previous_listing = Listing.read(self.spark, self._listing_path(loaded_version))
        if listing.is_same_as(previous_listing):
            return
        tables.check(*SALES_TABLES)
        tables = listing.pinned(tables)
        version = self._table(SALES_TABLES[0]).version + 1
        # An interrupted load leaves the table versions out of sync, which forces a full reload.
        is_in_sync = loaded_version >= 0 and version == loaded_version + 1
        for name in SALES_TABLES:
            with scratch_scope(self.spark):
                if not is_in_sync:
                    self._table(name).replace(
                        _assign_sections(name, tables.table(name), tables), version
                    )
                elif listing.only_adds_to(previous_listing):
                    self._add(
                        name,
                        listing.rows_added(tables, name, previous_listing),
                        tables,
                        version,
                    )
                else:
                    self._match(
                        name,
                        _assign_sections(name, tables.table(name), tables),
                        version,
                    )
        listing.write(self.spark, self._listing_path(version))

    def read(self, name: str) -> DataFrame:
        """Read a stored table as of the last complete load."""
        if (version := self._version()) < 0:
            raise FileNotFoundError(f"no snapshot has been loaded into {self.folder}")
        return self._table(name).read(version)

    def fetch(
        self, days: Mapping[str, Days], tills: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Return the sales tables, pruned to the partitions that contain tickets for ``days``.

        Tickets are partitioned by creation date, so filtering on ``date_update`` requires looking
        up their partitions first.
        """
        partitions = [ALL]
        if creation_days := days.get("date_creation"):
            partitions += [
                str(day) for period in creation_days.periods for day in period.dates()
            ]
        if update_days := days.get("date_update"):
            tickets_df = self.read("tickets").filter(
                clock.is_in_days(F.col("date_update"), update_days)
            )
            partitions += _collect_sections(tickets_df)
        return {
            name: _filter_by_sections(self.read(name), partitions).drop("section")
            for name in SALES_TABLES
        }

    def compact(self) -> None:
        """Compact the partitions written by successive loads into a single copy of each table."""
        if self._table(SALES_TABLES[0]).version == self._version():
            for name in SALES_TABLES:
                self._table(name).compact()

    def superseded(self) -> list[str]:
        """Return the folders of superseded loads, which a retention job may remove."""
        version = self._version()
        return [
            path
            for name in SALES_TABLES
            for path in self._table(name).superseded(version)
        ]

    def _add(self, name: str, df: DataFrame, tables: Tables, version: int) -> None:
        """Rewrite partitions with new rows. Reassign orphans, as their ticket may have arrived."""
        stored_df = self.read(name)
        is_orphan = F.col("section") == ORPHAN
        df = df.unionByName(stored_df.filter(is_orphan).drop("section"))
        new_df = materialize(_assign_sections(name, df, tables), "filed")
        existing_df = _filter_by_sections(
            stored_df.filter(~is_orphan), _collect_sections(new_df)
        )
        self._rewrite(name, existing_df.unionByName(new_df), [ORPHAN], version)

    def _match(self, name: str, source_df: DataFrame, version: int) -> None:
        """Rewrite changed partitions, detected by comparing the sums of their row hashes."""
        row_hash = F.xxhash64(
            *(expr for c in source_df.columns for expr in (F.isnull(c), F.col(c)))
        )
        signed_hash_dfs = [
            df.select(
                "section", (row_hash.cast("decimal(20,0)") * sign).alias("digest")
            )
            for df, sign in ((source_df, 1), (self.read(name), -1))
        ]
        hash_diff_df = (
            DataFrame.union(*signed_hash_dfs)
            .groupBy("section")
            .agg(F.sum("digest").alias("balance"))
        )
        changed_partitions = _collect_sections(hash_diff_df.filter("balance != 0"))
        self._rewrite(
            name,
            _filter_by_sections(source_df, changed_partitions),
            changed_partitions,
            version,
        )

    def _rewrite(
        self, name: str, df: DataFrame, partitions_to_clear: list[str], version: int
    ) -> None:
        delete_keys_df = self.spark.range(1).select(
            F.explode(F.lit(partitions_to_clear).cast("array<string>"))
        )
        self._table(name).upsert(df, version, delete_keys_df.toDF("section"))

    def _version(self) -> int:
        return self._table(SALES_TABLES[-1]).version

    def _listing_path(self, version: int) -> str:
        return f"{self.folder}/listings/{version}.json"

    def _table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            StructType([*INPUT_SCHEMAS[name], StructField("section", STRING)]),
            keys=["section"],
            partition_by=["section"],
            sort_by=["device_id", _SORT_KEYS[name]],
        )


def _assign_sections(name: str, df: DataFrame, tables: Tables) -> DataFrame:
    if name == "users":
        return df.withColumn("section", F.lit(ALL))
    partition_key = F.coalesce(
        clock.to_day("date_creation").cast(STRING), F.lit(UNDATED)
    ).alias("section")
    if name == "tickets":
        return df.select("*", partition_key)
    ticket_partitions_df = tables.tickets.select(
        "device_id", F.col("id").alias("mvm_caisse_id"), partition_key
    )
    return df.join(ticket_partitions_df, ["device_id", "mvm_caisse_id"], "left").fillna(
        {"section": ORPHAN}
    )


def _collect_sections(df: DataFrame) -> list[str]:
    return [row.section for row in df.select("section").distinct().collect()]


def _filter_by_sections(df: DataFrame, partitions: list[str]) -> DataFrame:
    return df.filter(F.col("section").isin(partitions))
