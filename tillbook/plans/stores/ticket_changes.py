"""Propagate ticket updates to the stored tickets and the daily export files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions import money
from tillbook.operators import sales
from tillbook.operators.corrections import (
    SOURCE_TICKET_KEY,
    upsert_tickets,
    get_latest_updates,
)
from tillbook.parameters import DEFAULT_DATE_COLUMN, DEFAULT_VAT_RATE, RateLike
from tillbook.schemas import (
    EXPORT_COLUMNS,
    EXPORT_DAY_KEY,
    LONG,
    MONEY_TOTAL,
    STRING,
    TICKETS_SCHEMA,
    record,
)
from tillbook.sinks.day_files import require_written
from tillbook.sinks.outbox import Outbox
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.storage.folders import materialize, resolve_output_folder
from tillbook.storage.table import Table

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class TicketStore:
    """Current tickets, each with the ``update_id`` that last changed it and its ``origin``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType([*TICKETS_SCHEMA, *record(update_id=LONG, origin=STRING)])
        self.table = Table(spark, path, schema, SOURCE_TICKET_KEY)

    def start_from(self, tickets: DataFrame) -> None:
        """Upsert new or changed tickets from a snapshot, preserving updates already applied."""
        snapshot = tickets.withColumns(
            {"update_id": F.lit(None).cast(LONG), "origin": F.lit(KEPT)}
        )
        if self.table.version < 0:
            self.table.replace(snapshot)
            return
        incoming, stored = (
            df.select(
                *SOURCE_TICKET_KEY, F.struct(*self.table.schema.names).alias(name)
            )
            for name, df in (("given", snapshot), ("stored", self.table.read()))
        )
        updated_row = F.col("stored").withField("origin", F.lit(UPDATED))
        current_row = F.when(
            F.col("stored.update_id").isNull(), F.col("given")
        ).otherwise(updated_row)
        joined = incoming.join(stored, SOURCE_TICKET_KEY, "left").withColumn(
            "current", current_row
        )
        self.table.upsert(
            joined.filter("current IS DISTINCT FROM stored").select("current.*")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates that are newer than the stored ones, regardless of arrival order."""
        stored = self.table.read().select(
            *SOURCE_TICKET_KEY, F.col("update_id").alias("known"), "origin"
        )
        origin = F.when(F.col("origin").isin(KEPT, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        self.table.upsert(
            get_latest_updates(updates)
            .join(stored, SOURCE_TICKET_KEY, "left")
            .filter(F.col("known").isNull() | (F.col("known") < F.col("update_id")))
            .withColumn("origin", origin)
        )


def ticket_updates_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Seed ``current_tickets`` from the source tickets, upsert the updates and return the table."""
    tables = open_tables(spark, source)
    store = TicketStore(
        spark, f"{resolve_output_folder(spark, output)}/current_tickets"
    )
    store.start_from(tables.tickets)
    store.merge(tables.ticket_updates)
    return store.table.read()


def changed_days_reexport(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    vat_rate: RateLike = DEFAULT_VAT_RATE,
    date_column: str = DEFAULT_DATE_COLUMN,
) -> DataFrame:
    """Rewrite only the daily export files whose contents are changed by the ticket updates.

    Returns the row count and revenue before and after for each affected till and day. Only the
    updated tickets' lines are compared, since all other lines are unchanged.
    """
    tables = open_tables(spark, source)
    latest_updates = materialize(get_latest_updates(tables.ticket_updates), "updates")
    changed_days = materialize(
        _find_changed_days(tables, latest_updates, vat_rate, date_column),
        "changed-days",
    )
    work_list = changed_days.withColumns(
        {"vat_rate": money.rate_literal(vat_rate), "date_column": F.lit(date_column)}
    )
    # Bypass the archive, which would return stale tickets without the updates.
    updated_tables = replace(tables, archive=None).using(
        tickets=upsert_tickets(tables.tickets, latest_updates)
    )
    files = require_written(Outbox.at(spark, output).export(updated_tables, work_list))
    return changed_days.join(files, EXPORT_DAY_KEY).select(
        *EXPORT_DAY_KEY,
        (F.col("n_rows") - F.col("rows_added")).alias("rows_before"),
        F.col("n_rows").alias("rows_after"),
        (F.col("gross") - F.col("gross_added")).cast(MONEY_TOTAL).alias("gross_before"),
        F.col("gross").alias("gross_after"),
    )


def _find_changed_days(
    tables: Tables, latest_updates: DataFrame, vat_rate: RateLike, date_column: str
) -> DataFrame:
    """Return row count and gross deltas for each till and day whose export has changed.

    Old export rows are weighted -1 and new rows +1. A day has changed if any distinct row has a
    non-zero net weight.
    """
    old_tickets, new_tickets = (
        sales.get_export_tickets(tickets, tables.users, vat_rate, date_column)
        for tickets in (
            tables.tickets.join(latest_updates, SOURCE_TICKET_KEY, "semi"),
            latest_updates,
        )
    )
    signed_tickets = old_tickets.withColumn("sign", F.lit(-1)).unionByName(
        new_tickets.withColumn("sign", F.lit(1))
    )
    count_delta = F.col("surplus")
    return (
        sales.join_prefiltered_lines(signed_tickets, tables.lines)
        .select(*EXPORT_DAY_KEY, *sales.export_columns(), "sign")
        .groupBy(*EXPORT_DAY_KEY, *EXPORT_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .filter(count_delta != 0)
        .groupBy(*EXPORT_DAY_KEY)
        .agg(
            F.sum(count_delta).alias("rows_added"),
            money.total(F.col("TOTAL_TTC") * count_delta).alias("gross_added"),
        )
    )
