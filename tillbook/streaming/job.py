"""Base class and shared helpers for streaming jobs.

Till data can arrive days late and must never be dropped, so watermarks cannot evict state. Jobs
therefore keep unbounded state in Parquet tables rather than executor state stores, and each batch
reads only the days or ticket blocks that it affects.

Batch ``n`` reads version ``n`` of a job's tables and writes version ``n + 1``. A batch replayed
after a restart sees the same input and skips writes that were already committed.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.sources.listings import Listing
from tillbook.sources.tables import Tables
from tillbook.storage.folders import glob_paths, resolve_output_folder, scratch_scope
from tillbook.storage.table import Table, as_sole_writer

# Number of hash buckets (blocks). Each device's ticket IDs are hashed in ranges of 1,024.
N_BLOCKS = 4096


class StreamJob(ABC):
    """Base streaming job. Its checkpoint and tables share ``output`` and must be kept together."""

    output_mode = "append"
    batches_per_compaction = 100

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_output_folder(spark, output)
        self._compacted: list[Table] = []

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch, advancing the tables from ``version - 1`` to ``version``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Load any static inputs and return the stream to consume. Called on every start."""
        return stream

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        checkpoint = f"{self.folder}/checkpoint"
        has_run = any(table.version > 0 for table in self._compacted)
        if has_run and not glob_paths(self.spark, checkpoint):
            raise ValueError(
                f"{checkpoint} is missing; new batches would be taken for old ones"
            )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._run_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact small per-batch commits to keep reads fast."""
        for table in self._compacted:
            table.compact()

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        compacted: bool = True,
    ) -> Table:
        """Declare a job table. Use ``compacted=False`` for large outputs that no batch reads.

        Writes are sorted by ``day`` and ``block``, where present, to enable data skipping.
        """
        sort_by = [column for column in ("day", "block") if column in schema.names]
        table = Table(
            self.spark, f"{self.folder}/{name}", schema, keys, sort_by=sort_by
        )
        if compacted:
            self._compacted.append(table)
        return table

    def refresh(
        self, tables: Tables, table_names: Sequence[str], build: Callable[[], None]
    ) -> None:
        """Call ``build`` unless the named tables' files are unchanged since it last succeeded."""
        listing = Listing.of(tables, *table_names)
        listing_paths = glob_paths(self.spark, f"{self.folder}/built/*.json")
        if not listing_paths or not listing.is_same_as(
            Listing.read(self.spark, max(listing_paths))
        ):
            build()
            listing.write(
                self.spark, f"{self.folder}/built/{len(listing_paths):010d}.json"
            )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with scratch_scope(self.spark), as_sole_writer():
            self.apply(batch, version)
        if version % self.batches_per_compaction == 0:
            self.compact()


def build_day_filter(df: DataFrame, margin: int = 0) -> Column:
    """Build an ``IN`` predicate for the ``day`` values in ``df``, plus or minus ``margin`` days.

    Using literals allows predicate pushdown to skip row groups for other days. Only distinct days
    are collected to the driver.
    """
    expanded_day = F.explode(
        F.sequence(F.date_sub("day", margin), F.date_add("day", margin))
    )
    days_df = (
        df.select("day")
        .distinct()
        .select(expanded_day.alias("day"))
        .selectExpr("string(day)")
    )
    literals = sorted({f"DATE '{row.day}'" for row in days_df.collect()})
    return F.expr(f"day IN ({', '.join(literals)})") if literals else F.lit(False)


def with_block(df: DataFrame) -> DataFrame:
    """Add a ``block`` column with the hash bucket of each row's device and ticket ID range."""
    range_hash = F.xxhash64("device_id", F.shiftright("ticket_id", 10))
    return df.withColumn("block", F.pmod(range_hash, N_BLOCKS).cast("int"))


def generate_all_blocks(spark: SparkSession) -> DataFrame:
    """Return one row for each possible ``block`` value."""
    return spark.range(N_BLOCKS, numPartitions=1).selectExpr("int(id) AS block")


def build_block_filter(
    df: DataFrame, during: Callable[[DataFrame], None] | None = None
) -> Column:
    """Build an ``IN`` predicate for the ``block`` values in ``df``, like ``build_day_filter``.

    If given, ``during`` receives the DataFrame and must run an action that reads every row, such
    as a write. The blocks are then collected by an ``Observation``, avoiding an extra scan.
    """
    distinct_blocks = F.collect_set("block").alias("blocks")
    if during is None:
        metrics = df.agg(distinct_blocks).first()
    else:
        observation = Observation()
        during(df.observe(observation, distinct_blocks))
        metrics = observation.get
    blocks = sorted(metrics["blocks"])
    return (
        F.expr(f"block IN ({', '.join(map(str, blocks))})") if blocks else F.lit(False)
    )


def read_previous_rows(table: Table, version: int, df: DataFrame) -> DataFrame:
    """Read rows at ``version - 1`` whose keys match ``df``. The table keys must include ``day``."""
    return (
        table.read(version - 1)
        .filter(build_day_filter(df))
        .join(df, list(table.keys), "semi")
    )
