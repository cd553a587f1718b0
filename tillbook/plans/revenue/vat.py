"""VAT return totals and rounding differences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.settings import can_export, resolve_settings
from tillbook.parameters import RateLike
from tillbook.schemas import AMOUNT_TOTAL, LONG, MONEY_TOTAL
from tillbook.sources.tables import Source, open_tables

COMMON_RATES = ("5.5", "10", "20")


def vat_return(spark: SparkSession, source: Source) -> DataFrame:
    """Sum VAT collected, refunded and due by month, quarter and year, using per-till settings."""
    tables = open_tables(spark, source)
    settings = resolve_settings(tables.devices).filter(can_export())
    tickets = sales.get_sale_tickets_by_settings(
        tables.tickets, settings.select("device_id", "date_column", "vat_rate")
    )
    is_sale = F.col("mtt_total") > 0
    monthly_totals = (
        sales.with_vat_split(sales.join_lines(tickets, tables.lines), F.col("vat_rate"))
        .groupBy("device_id", "vat_rate", clock.month_start("sold_at").alias("month"))
        .agg(
            F.count("*").alias("n_lines"),
            *sales.sum_money_columns("gross", "net"),
            money.total("vat", is_sale).alias("vat_collected"),
            money.total("vat", ~is_sale).alias("vat_refunded"),
        )
    )
    year = F.year("month")
    periods = F.array(
        F.format_string("%04d-%02d", year, F.month("month")),
        F.format_string("%04d-Q%d", year, F.quarter("month")),
        F.format_string("%04d", year),
    )
    return (
        monthly_totals.withColumn("period", F.explode(periods))
        .groupBy("device_id", "period", "vat_rate")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *sales.sum_money_columns("gross", "net", "vat_collected", "vat_refunded"),
            money.total(F.col("vat_collected") + F.col("vat_refunded")).alias(
                "vat_due"
            ),
        )
    )


def vat_rounding_drift(
    spark: SparkSession, source: Source, rates: Sequence[RateLike] = COMMON_RATES
) -> DataFrame:
    """Compute the differences caused by line-level rounding, per till, month and rate.

    ``imbalance`` is net plus VAT minus gross. ``drift`` is the sum of line-level VAT minus the VAT
    on the total. Each distinct amount is split once per rate and weighted by its line count.
    """
    tables = open_tables(spark, source)
    amount_counts = (
        sales.valid_lines(tables.tickets, tables.lines)
        .groupBy(
            "device_id", clock.month_start("sold_at").alias("sale_month"), "mtt_total"
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("vat_rate", F.explode(F.array(*map(money.rate_literal, rates))))
    )
    line_count = F.col("copies")
    rate = F.col("vat_rate")
    imbalance = F.col("net") + F.col("vat") - F.col("gross")
    exact_total = money.total(F.col("mtt_total") * line_count, kind=AMOUNT_TOTAL)
    return (
        sales.with_vat_split(amount_counts, rate)
        .groupBy("device_id", "sale_month", "vat_rate")
        .agg(
            F.sum(line_count).alias("n_lines"),
            money.total(line_count, imbalance != 0, LONG).alias("n_unbalanced"),
            money.total(imbalance * line_count).alias("imbalance"),
            money.total(F.col("vat") * line_count).alias("line_vat"),
            money.vat_on_total(exact_total, rate).alias("total_vat"),
        )
        .withColumn("drift", (F.col("line_vat") - F.col("total_vat")).cast(MONEY_TOTAL))
    )
