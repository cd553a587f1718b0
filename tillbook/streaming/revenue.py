"""Streaming jobs that keep sales and revenue totals up to date between nightly exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.corrections import get_latest_updates
from tillbook.parameters import DEFAULT_VAT_RATE, RateLike, as_rate
from tillbook.schemas import (
    AMOUNT,
    DATE,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    MONEY,
    MONEY_TOTAL,
    STRING,
    TICKET_KEY,
    record,
)
from tillbook.sources.streams import replay
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.storage.folders import cached, materialize
from tillbook.streaming.job import (
    StreamJob,
    generate_all_blocks,
    build_block_filter,
    read_previous_rows,
    with_block,
)

_TILL_DAY_KEYS = ["device_id", "day"]
_TILL_HOUR_KEYS = [*_TILL_DAY_KEYS, "hour_start"]

_KNOWN_TICKETS_SCHEMA = record(
    block=INT, device_id=STRING, ticket_id=LONG, sold_at=TIMESTAMP_NTZ
)
_PENDING_LINES_SCHEMA = record(
    block=INT,
    device_id=STRING,
    ticket_id=LONG,
    idx_element=INT,
    article_id=LONG,
    mtt_total=AMOUNT,
)
_SALES_SCHEMA = record(
    device_id=STRING,
    ticket_id=LONG,
    date_creation=TIMESTAMP_NTZ,
    idx_element=INT,
    article_id=LONG,
    gross=MONEY,
    net=MONEY,
    vat=MONEY,
)
_HOURLY_TOTALS_SCHEMA = record(
    device_id=STRING,
    day=DATE,
    hour_start=TIMESTAMP_NTZ,
    n_lines=LONG,
    gross=MONEY_TOTAL,
    net=MONEY_TOTAL,
    vat=MONEY_TOTAL,
)
_TICKET_TOTALS_SCHEMA = record(
    block=INT,
    device_id=STRING,
    ticket_id=LONG,
    update_id=LONG,
    counted_on=DATE,
    n_lines=LONG,
    gross=MONEY_TOTAL,
)
_DAILY_TOTALS_SCHEMA = record(
    device_id=STRING, day=DATE, n_tickets=LONG, n_lines=LONG, gross=MONEY_TOTAL
)


class SaleMatcher(StreamJob):
    """Consumes ``union_tickets_and_lines`` and appends valid, matched lines to ``sales``.

    A stream-stream join would keep every line in state indefinitely, as it cannot know that each
    ticket arrives only once. This job buffers lines in ``waiting`` only until their ticket arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        vat_rate: RateLike = DEFAULT_VAT_RATE,
    ) -> None:
        super().__init__(spark, output)
        self.vat_rate = money.rate_literal(vat_rate)
        self.tickets = self.table("tickets", _KNOWN_TICKETS_SCHEMA)
        self.waiting = self.table("waiting", _PENDING_LINES_SCHEMA, ["block"])
        self.sales = self.table("sales", _SALES_SCHEMA, compacted=False)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        block_filter = self._take_in(batch_df, version)
        lines = with_block(
            sales.get_sale_lines(_extract_struct_rows(batch_df, "line"))
        ).select(*_PENDING_LINES_SCHEMA.names)
        pending_lines = self.waiting.read(version - 1).filter(block_filter)
        known_tickets = (
            self.tickets.read(version)
            .filter(block_filter)
            .withColumnRenamed("block", "found")
        )
        with cached(
            lines.union(pending_lines).join(known_tickets, TICKET_KEY, "left")
        ) as joined_df:
            sale_lines = sales.with_vat_split(
                joined_df.filter(F.col("sold_at").isNotNull()), self.vat_rate
            )
            self.sales.append(
                sale_lines.withColumnRenamed("sold_at", "date_creation"), version
            )
            affected_blocks = generate_all_blocks(self.spark).filter(block_filter)
            self.waiting.upsert(
                joined_df.filter(F.col("found").isNull()),
                version,
                clear=affected_blocks,
            )

    def result(self) -> DataFrame:
        return self.sales.read()

    def _take_in(self, batch_df: DataFrame, version: int) -> Column:
        """Store the batch's tickets and return a filter for the blocks of its tickets and lines.

        Every scan of a batch reads both inputs in full, so the two steps share a single scan.
        """

        def store_tickets(df: DataFrame) -> None:
            # Store cancelled and undated tickets with a null sold_at so their lines leave the buffer.
            sold_at = F.when(sales.is_live(), F.col("date_creation"))
            tickets = with_block(
                sales.with_ticket_id(_extract_struct_rows(df, "ticket"))
            )
            self.tickets.append(tickets.withColumn("sold_at", sold_at), version)

        key_columns = {
            "device_id": F.coalesce("ticket.device_id", "line.device_id"),
            "ticket_id": F.coalesce("ticket.id", "line.mvm_caisse_id"),
        }
        incoming_df = with_block(batch_df.withColumns(key_columns)).select(
            "block", "ticket"
        )
        is_stored = self.tickets.version >= version
        return build_block_filter(
            incoming_df, during=None if is_stored else store_tickets
        )


def _extract_struct_rows(batch_df: DataFrame, struct_col: str) -> DataFrame:
    return batch_df.filter(F.col(struct_col).isNotNull()).select(f"{struct_col}.*")


def union_tickets_and_lines(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the two streams so that each row holds either a ``ticket`` or a ``line`` struct."""
    return tickets.select(F.struct("*").alias("ticket")).unionByName(
        lines.select(F.struct("*").alias("line")), allowMissingColumns=True
    )


def sale_join_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join the ticket and line streams and return all valid lines with their VAT split."""
    tables = open_tables(spark, source)
    job = SaleMatcher(spark, output)
    tickets, lines = (replay(tables, name, job.folder) for name in ("tickets", "lines"))
    return job.catch_up(union_tickets_and_lines(tickets, lines))


class HourlyRevenue(StreamJob):
    """Consumes lines of known tickets and aggregates them by till and ticket hour in ``hours``.

    ``tickets`` holds a snapshot of the source tickets taken at startup, ordered by block.
    """

    def __init__(
        self,
        tables: Tables,
        output: str | None = None,
        vat_rate: RateLike = DEFAULT_VAT_RATE,
    ) -> None:
        super().__init__(tables.spark, output)
        self.tables = tables
        self.vat_rate = as_rate(vat_rate)
        self.tickets = self.table("tickets", _KNOWN_TICKETS_SCHEMA, compacted=False)
        self.hours = self.table("hours", _HOURLY_TOTALS_SCHEMA, _TILL_HOUR_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.refresh(self.tables, ["tickets"], self._file_tickets)
        return stream_df

    def _file_tickets(self) -> None:
        self.tickets.replace(with_block(sales.get_sale_tickets(self.tables.tickets)))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        known_tickets = self.tickets.read().filter(
            build_block_filter(with_block(sales.get_sale_lines(batch_df)))
        )
        ticket_totals = sales.compute_line_totals(batch_df, self.vat_rate).join(
            known_tickets, TICKET_KEY
        )
        time_columns = {
            "day": clock.to_day("sold_at"),
            "hour_start": clock.hour_start(F.col("sold_at")),
        }
        batch_totals = materialize(
            _aggregate_hourly_totals(ticket_totals.withColumns(time_columns)), "hours"
        )
        previous_totals = read_previous_rows(self.hours, version, batch_totals)
        self.hours.upsert(
            _aggregate_hourly_totals(previous_totals.unionByName(batch_totals)), version
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("day")


def _aggregate_hourly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_TILL_HOUR_KEYS).agg(
        F.sum("n_lines").alias("n_lines"),
        *sales.sum_money_columns("gross", "net", "vat"),
    )


def hourly_revenue_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all stored lines and return each till's revenue per wall-clock hour."""
    tables = open_tables(spark, source)
    job = HourlyRevenue(tables, output)
    return job.catch_up(replay(tables, "lines", job.folder))


class CorrectedTotals(StreamJob):
    """Consumes ticket updates and applies them to each till's daily totals in ``days``.

    ``tickets`` holds the line totals for each ticket key and the day they count towards, if any.
    An update only moves totals between days, so lines are reread only at startup, and only if the
    source lines or tickets have changed. That rebuild also writes a version, so batches derive
    their version from the tables. Replaying a batch is idempotent: known updates are skipped.
    """

    def __init__(self, tables: Tables, output: str | None = None) -> None:
        super().__init__(tables.spark, output)
        self.tables = tables
        self.tickets = self.table(
            "tickets", _TICKET_TOTALS_SCHEMA, ["block", *TICKET_KEY]
        )
        self.days = self.table("days", _DAILY_TOTALS_SCHEMA, _TILL_DAY_KEYS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.refresh(self.tables, ["tickets", "lines"], self._count_afresh)
        return stream_df

    def _count_afresh(self) -> None:
        """Rebuild the totals from the current source, preserving the updates applied so far."""
        source_tickets = sales.get_sale_tickets(self.tables.tickets)
        updated_tickets = self.tickets.read().filter(F.col("update_id").isNotNull())
        counted_on = F.nvl2("update_id", "counted_on", clock.to_day("sold_at"))
        ticket_totals = (
            sales.compute_line_totals(self.tables.lines)
            .join(source_tickets, TICKET_KEY, "left")
            .join(
                updated_tickets.select(*TICKET_KEY, "update_id", "counted_on"),
                TICKET_KEY,
                "full",
            )
        )
        version = self.tickets.version + 1
        self.tickets.replace(
            with_block(ticket_totals).withColumn("counted_on", counted_on), version
        )
        self.days.replace(
            _aggregate_daily_totals(
                _build_daily_deltas(self.tickets.read(), "counted_on", 1)
            ),
            version,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        version = self.days.version + 1
        counted_on = F.when(sales.is_live(), clock.to_day("date_creation")).alias(
            "counted_on"
        )
        latest_updates = sales.with_ticket_id(get_latest_updates(batch_df)).select(
            *TICKET_KEY, "update_id", counted_on
        )
        previous_tickets = (
            self.tickets.read(version - 1)
            .filter(build_block_filter(with_block(sales.with_ticket_id(batch_df))))
            .withColumnsRenamed({"update_id": "known", "counted_on": "was_on"})
        )
        updated_tickets = materialize(
            with_block(
                latest_updates.join(previous_tickets, TICKET_KEY, "left")
            ).filter(F.col("known").isNull() | (F.col("known") < F.col("update_id"))),
            "moves",
        )
        self.tickets.upsert(updated_tickets, version)

        deltas = _build_daily_deltas(updated_tickets, "was_on", -1).unionByName(
            _build_daily_deltas(updated_tickets, "counted_on", 1)
        )
        daily_totals = _aggregate_daily_totals(
            read_previous_rows(self.days, version, deltas).unionByName(deltas)
        )
        is_empty = F.col("n_tickets") == 0
        self.days.upsert(
            daily_totals.filter(~is_empty), version, clear=daily_totals.filter(is_empty)
        )

    def result(self) -> DataFrame:
        return self.days.read().withColumnRenamed("day", "sale_date")


def _build_daily_deltas(tickets: DataFrame, day_col: str, sign: int) -> DataFrame:
    """Return each ticket's delta for the day in ``day_col``: ``sign`` 1 adds, -1 subtracts."""
    return tickets.dropna(subset=[day_col, "n_lines"]).select(
        "device_id",
        F.col(day_col).alias("day"),
        F.lit(sign).alias("n_tickets"),
        (F.col("n_lines") * sign).alias("n_lines"),
        (F.col("gross") * sign).alias("gross"),
    )


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_TILL_DAY_KEYS).agg(
        F.sum("n_tickets").alias("n_tickets"),
        F.sum("n_lines").alias("n_lines"),
        *sales.sum_money_columns("gross"),
    )


def corrected_totals_stream(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all stored ticket updates and return each till's daily totals, omitting empty days."""
    tables = open_tables(spark, source)
    job = CorrectedTotals(tables, output)
    return job.catch_up(replay(tables, "ticket_updates", job.folder))
