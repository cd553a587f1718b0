"""Totals by ticket, day and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.parameters import DEFAULT_VAT_RATE, RateLike
from tillbook.schemas import MONEY_TOTAL, STRING, TICKET_KEY
from tillbook.sources.tables import Source, open_tables

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's ticket count.
QUANTILE_ACCURACY = 1000


def ticket_receipts(
    spark: SparkSession, source: Source, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Return one receipt per ticket with valid lines: totals, cashier and labels in print order."""
    tables = open_tables(spark, source)
    tickets = sales.get_export_tickets(tables.tickets, tables.users, vat_rate)
    # The sort-merge join's shuffle co-locates each ticket's lines, as the aggregation requires.
    lines = sales.get_sale_lines(tables.lines).join(tickets.hint("merge"), TICKET_KEY)
    sorted_lines = F.sort_array(F.collect_list(F.struct(*sales.LINE_ORDER)))
    return (
        sales.with_vat_split(lines.fillna({"libelle": ""}), F.col("vat_rate"))
        .groupBy(
            *TICKET_KEY,
            F.col("sold_at").alias("date_creation"),
            F.col("login").alias("cashier"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            *sales.sum_money_columns("gross", "net", "vat"),
            sorted_lines["libelle"].alias("labels"),
        )
    )


def day_close_totals(
    spark: SparkSession, source: Source, vat_rate: RateLike = DEFAULT_VAT_RATE
) -> DataFrame:
    """Return each till's end-of-day totals, with its cumulative gross as ``grand_total``."""
    tables = open_tables(spark, source)
    running_total = F.sum("gross").over(
        Window.partitionBy("device_id").orderBy("sale_date")
    )
    daily_totals = sales.compute_daily_totals(tables.tickets, tables.lines, vat_rate)
    return daily_totals.withColumn("grand_total", running_total.cast(MONEY_TOTAL))


def trading_hours_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each till's ticket count and revenue by weekday and wall-clock hour."""
    tables = open_tables(spark, source)
    sale_date = clock.to_day("sold_at")
    till_ticket_count = F.sum("n_tickets").over(Window.partitionBy("device_id"))
    return (
        sales.compute_ticket_totals(tables.tickets, tables.lines)
        .groupBy(
            "device_id",
            (F.weekday(sale_date) + 1).alias("iso_weekday"),
            F.hour("sold_at").alias("sale_hour"),
        )
        .agg(
            F.count("*").alias("n_tickets"),
            *sales.sum_money_columns("gross"),
            F.count_distinct(sale_date).alias("n_days"),
        )
        .withColumn(
            "ticket_share", money.safe_divide(F.col("n_tickets"), till_ticket_count)
        )
    )


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate p50, p90 and p99 ticket totals per till, and per day across the fleet.

    The quantiles come from mergeable sketches and are always actual ticket totals. Counts,
    minimums and maximums are exact.
    """
    tables = open_tables(spark, source)
    group_keys = F.create_map(
        F.lit("till"),
        F.col("device_id"),
        F.lit("day"),
        clock.to_day("sold_at").cast(STRING),
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "gross", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        sales.compute_ticket_totals(tables.tickets, tables.lines)
        .select(F.explode(group_keys).alias("group_kind", "group_name"), "gross")
        .groupBy("group_kind", "group_name")
        .agg(
            F.count("*").alias("n_tickets"),
            F.min("gross").alias("min_total"),
            F.max("gross").alias("max_total"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )
