"""Export rows for one day or the full history, plus row count and settings reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.operators import sales, work_lists
from tillbook.operators.settings import can_export, resolve_settings
from tillbook.parameters import (
    DEFAULT_DATE_COLUMN,
    DEFAULT_VAT_RATE,
    DateLike,
    Period,
    RateLike,
    as_date_column,
)
from tillbook.plans import defaults
from tillbook.schemas import EXPORT_DAY_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import resolve_output_folder
from tillbook.storage.table import publish


def daily_sales(
    spark: SparkSession,
    source: Source,
    day: DateLike = defaults.EXPORT_DATE,
    vat_rate: RateLike = DEFAULT_VAT_RATE,
    date_column: str = DEFAULT_DATE_COLUMN,
) -> DataFrame:
    """Return every till's valid lines for one day, with unit price, VAT breakdown and cashier.

    ``row_no`` is the line's position in its till's export. ``date_column`` determines the day, the
    exported time and the sort order.
    """
    period = Period.of(day)
    date_column = as_date_column(date_column)
    tables = open_tables(spark, source).covering({date_column: period}).all_readable()
    day_tickets = sales.filter_by_period(tables.tickets, period, date_column)
    tickets = sales.get_export_tickets(day_tickets, tables.users, vat_rate, date_column)
    lines = sales.with_export_row_number(
        sales.join_prefiltered_lines(tickets.drop("user_id"), tables.lines)
    )
    return lines.select("device_id", "row_no", *sales.export_columns())


def sales_history_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the export rows for all days, using each till's VAT rate and date column.

    Writes ``sales_history``, organized by day, and ``skipped_tills``: the tills excluded because
    they are not registered or their settings are invalid.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    settings = resolve_settings(tables.devices)
    valid_settings = settings.filter(can_export()).select(
        "device_id", "date_column", "vat_rate"
    )
    tickets = sales.get_sale_tickets_by_settings(tables.tickets, valid_settings)
    tickets = sales.with_cashier(tickets, tables.users)
    dated_tickets = tickets.withColumn("export_date", clock.to_day("sold_at"))
    numbered_lines = sales.with_export_row_number(
        sales.join_lines(dated_tickets.drop("user_id"), tables.lines)
    )
    history = numbered_lines.select(
        *EXPORT_DAY_KEY, "row_no", "vat_rate", *sales.export_columns()
    )

    publish(_get_skipped_tills(settings, tables.tickets), f"{folder}/skipped_tills")
    # Row numbering has already range-partitioned the rows evenly by day.
    path = f"{folder}/sales_history"
    sort_columns = ["device_id", "row_no"]
    return publish(
        history, path, ["export_date"], sort_columns, gathered=True, compression="zstd"
    )


def _get_skipped_tills(settings: DataFrame, tickets: DataFrame) -> DataFrame:
    invalid = settings.filter(~can_export()).select("device_id", "problems")
    unregistered = (
        tickets.select("device_id").distinct().join(settings, "device_id", "left_anti")
    )
    return invalid.unionByName(
        unregistered.withColumn("problems", F.lit("unregistered"))
    )


def daily_row_counts(
    spark: SparkSession, source: Source, period: Period = defaults.QUARTER
) -> DataFrame:
    """Count export rows per registered till and day, returning 0 for days without any."""
    tables = open_tables(spark, source)
    counts = sales.compute_daily_totals(
        sales.filter_by_period(tables.tickets, period), tables.lines
    )
    return (
        work_lists.for_period(tables.devices, period)
        .join(
            counts.withColumnRenamed("sale_date", "export_date"), EXPORT_DAY_KEY, "left"
        )
        .select(*EXPORT_DAY_KEY, F.coalesce("n_lines", F.lit(0)).alias("n_rows"))
    )


def settings_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each till's effective settings and the names of any invalid ones."""
    return resolve_settings(open_tables(spark, source).devices).select(
        "device_id",
        "vat_rate",
        "date_column",
        "schedule",
        "heartbeat_seconds",
        "problems",
    )
