"""Individual export steps run over full tables, for tracing a line through the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money, outcomes
from tillbook.operators import sales, work_lists
from tillbook.operators.settings import NO_OVERRIDES, resolve_settings
from tillbook.parameters import (
    DEFAULT_BACKFILL_DAYS,
    DEFAULT_DATE_COLUMN,
    DEFAULT_VAT_RATE,
    DateLike,
    Period,
    RateLike,
    as_date_column,
)
from tillbook.plans import defaults
from tillbook.plans.export.exporter import Exporter
from tillbook.plans.export.jobs import export_day_files
from tillbook.schemas import EXPORT_DAY_KEY, TICKET_KEY
from tillbook.sinks.delivery import Courier
from tillbook.sinks.outbox import Outbox
from tillbook.sources.tables import Source, open_tables


def pos_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Validate the schemas of the three sales tables and count their rows per till."""
    tables = open_tables(spark, source)
    table_names = ("tickets", "lines", "users")
    tables.check(*table_names)
    tickets, lines, users = (
        tables.table(name).select("device_id", F.lit(name).alias("table"))
        for name in table_names
    )
    counts = (
        F.count_if(F.col("table") == name).alias(f"n_{name}") for name in table_names
    )
    return (
        tickets.unionByName(lines).unionByName(users).groupBy("device_id").agg(*counts)
    )


def filter_day(
    spark: SparkSession,
    source: Source,
    day: DateLike = defaults.EXPORT_DATE,
    date_column: str = DEFAULT_DATE_COLUMN,
) -> DataFrame:
    """Return the tickets for one calendar day, including cancelled ones."""
    return sales.filter_by_period(
        open_tables(spark, source).tickets, Period.of(day), date_column
    )


def live_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the tickets that are not cancelled."""
    return sales.filter_not_cancelled(open_tables(spark, source).tickets)


def live_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines that are not cancelled, regardless of their ticket's status."""
    return sales.filter_not_cancelled(open_tables(spark, source).lines)


def nonzero_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines with a non-null, nonzero amount."""
    return sales.filter_nonzero_amount(open_tables(spark, source).lines)


def join_ticket_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join unfiltered lines to their tickets, dropping orphan lines and empty tickets."""
    tables = open_tables(spark, source)
    tickets = sales.with_ticket_id(tables.tickets).withColumnRenamed(
        "is_annule", "ticket_flag"
    )
    lines = sales.with_line_ticket_id(tables.lines).withColumnRenamed(
        "is_annule", "line_flag"
    )
    line_columns = [column for column in lines.columns if column not in TICKET_KEY]
    return lines.join(tickets, TICKET_KEY).select(*tickets.columns, *line_columns)


def join_cashier(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket with its cashier's login, which is null if the till has no such user."""
    tables = open_tables(spark, source)
    tickets_with_login = sales.with_cashier(
        sales.with_ticket_id(tables.tickets), tables.users
    )
    return tickets_with_login.select(*TICKET_KEY, "user_id", "login")


def time_of_day(
    spark: SparkSession, source: Source, date_column: str = DEFAULT_DATE_COLUMN
) -> DataFrame:
    """Return each ticket's time of day in the export format."""
    sold_at = F.col(as_date_column(date_column))
    return sales.with_ticket_id(open_tables(spark, source).tickets).select(
        *TICKET_KEY,
        sold_at.alias("VTE_DATE_HEURE"),
        clock.format_time_of_day(sold_at).alias("VTE_HEURE"),
    )


def unit_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's unit price."""
    price = money.unit_price(F.col("mtt_total"), F.col("quantite"))
    return _select_line_columns(
        spark, source, F.col("quantite"), price.alias("VTE_PRIX_DE_VENTE")
    )


def gross_amount(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's gross total, rounded to cents."""
    return _select_line_columns(
        spark, source, money.gross_amount(F.col("mtt_total")).alias("TOTAL_TTC")
    )


def net_amount(
    spark: SparkSession, source: Source, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Return each line's total excluding VAT."""
    net = money.net_amount(F.col("mtt_total"), money.rate_literal(vat_rate))
    return _select_line_columns(spark, source, net.alias("TOTAL_HT"))


def vat_amount(
    spark: SparkSession, source: Source, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Return the VAT included in each line's total."""
    vat = money.vat_amount(F.col("mtt_total"), money.rate_literal(vat_rate))
    return _select_line_columns(spark, source, vat.alias("TOTAL_TVA"))


def export_columns(
    spark: SparkSession,
    source: Source,
    vat_rate: RateLike = DEFAULT_VAT_RATE,
    date_column: str = DEFAULT_DATE_COLUMN,
) -> DataFrame:
    """Return the valid lines for all days in the export schema, unordered."""
    tables = open_tables(spark, source)
    tickets = sales.get_export_tickets(
        tables.tickets, tables.users, vat_rate, date_column
    )
    return sales.join_lines(tickets, tables.lines).select(
        "device_id", *sales.export_columns()
    )


def export_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each valid line's row number in its day file, along with the sort keys."""
    tables = open_tables(spark, source)
    tickets = sales.get_sale_tickets(tables.tickets).withColumn(
        "export_date", clock.to_day("sold_at")
    )
    lines = sales.with_export_row_number(
        sales.join_lines(tickets.drop("user_id"), tables.lines)
    )
    return lines.select(*EXPORT_DAY_KEY, "row_no", *sales.EXPORT_ORDER)


def business_date(
    spark: SparkSession, source: Source, run_date: DateLike = defaults.RUN_DATE
) -> DataFrame:
    """Return each till's scheduled run time on ``run_date`` and the business date it exports."""
    settings = resolve_settings(open_tables(spark, source).devices)
    return work_lists.for_schedule(settings, run_date).select(
        "device_id", "schedule", "fire_at", "export_date"
    )


def trailing_days(
    spark: SparkSession,
    source: Source,
    as_of: DateLike = defaults.RUN_DATE,
    n_days: int = DEFAULT_BACKFILL_DAYS,
) -> DataFrame:
    """Return the (till, day) pairs that a backfill would export."""
    tills = open_tables(spark, source).devices.select("device_id")
    return work_lists.for_backfill(tills, as_of, n_days)


def csv_export(
    spark: SparkSession,
    source: Source,
    day: DateLike = defaults.EXPORT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write one day's files using each till's settings and return their records, without uploading."""
    return export_day_files(spark, source, day, output, NO_OVERRIDES)


def upload_export(
    spark: SparkSession,
    source: Source,
    day: DateLike = defaults.EXPORT_DATE,
    output: str | None = None,
    uploader: Courier = defaults.DRY_RUN_UPLOADER_WITH_AUTH,
) -> DataFrame:
    """Upload one day's files and return the outbox's run log entries for that day."""
    outbox = Outbox.at(spark, output, uploader)
    Exporter(open_tables(spark, source), outbox, uploader).export_day(day)
    day_runs = outbox.runs().filter(F.col("export_date") == clock.day_literal(day))
    return day_runs.select(
        *EXPORT_DAY_KEY, "kind", outcomes.result_text().alias("result")
    )


def run_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return every run log row, including duplicates, with its success flag and result text."""
    return open_tables(spark, source).runs.withColumns(
        {"ok": outcomes.is_ok(), "result": outcomes.result_text()}
    )


def _select_line_columns(
    spark: SparkSession, source: Source, *columns: Column
) -> DataFrame:
    lines = sales.with_line_ticket_id(open_tables(spark, source).lines)
    return lines.select(*TICKET_KEY, "idx_element", "mtt_total", *columns)
