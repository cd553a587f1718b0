"""Data freshness checks: days where the receiver's data lags behind the till's source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.operators.runs import last_successful_run_value
from tillbook.operators.settings import resolve_settings
from tillbook.parameters import Period
from tillbook.plans import defaults
from tillbook.schemas import EXPORT_DAY_KEY, TICKET_KEY
from tillbook.sources.tables import Source, open_tables


def stale_export_days(
    spark: SparkSession, source: Source, period: Period = defaults.QUARTER
) -> DataFrame:
    """Find the days that need re-exporting because their line count has changed since delivery.

    Sales are dated by the till's configured date column, or by creation date if none is valid.
    """
    tables = open_tables(spark, source)
    in_period = F.col("export_date").between(period.first, period.last)
    delivered_counts = (
        tables.runs.filter(outcomes.is_ok() & in_period)
        .groupBy(*EXPORT_DAY_KEY)
        .agg(
            F.max("ts").alias("delivered_at"),
            last_successful_run_value("n_rows").alias("delivered_rows"),
        )
    )
    date_settings = resolve_settings(tables.devices).select("device_id", "date_column")
    current_counts = (
        sales.get_sale_tickets_by_settings(tables.tickets, date_settings, how="left")
        .withColumn("export_date", clock.to_day("sold_at"))
        .filter(in_period)
        .join(sales.compute_line_totals(tables.lines), TICKET_KEY)
        .groupBy(*EXPORT_DAY_KEY)
        .agg(F.sum("n_lines").alias("current_rows"))
    )
    return (
        delivered_counts.join(current_counts, EXPORT_DAY_KEY, "left")
        .fillna({"current_rows": 0})
        .withColumn("difference", F.col("current_rows") - F.col("delivered_rows"))
        .filter(F.col("difference") != 0)
    )


def sales_after_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Report sales made after their day's last scheduled export, and whether a later run sent them."""
    tables = open_tables(spark, source)
    cutoffs = (
        tables.runs.filter(outcomes.is_ok())
        .groupBy(*EXPORT_DAY_KEY)
        .agg(
            F.max(F.when(F.col("kind") == outcomes.SCHEDULED, F.col("ts"))).alias(
                "cutoff_ts"
            ),
            F.max("ts").alias("last_delivery_ts"),
        )
    )
    tickets = sales.get_sale_tickets(tables.tickets).withColumn(
        "export_date", clock.to_day("sold_at")
    )
    late_tickets = join_summary(tickets, cutoffs, EXPORT_DAY_KEY).filter(
        F.col("sold_at") > F.col("cutoff_ts")
    )
    return (
        sales.compute_line_totals(tables.lines)
        .join(late_tickets, TICKET_KEY)
        .groupBy(*EXPORT_DAY_KEY, "cutoff_ts")
        .agg(
            F.count("*").alias("n_tickets"),
            F.sum("n_lines").alias("n_lines"),
            *sales.sum_money_columns("gross"),
            F.max("sold_at").alias("last_sale_ts"),
            F.bool_and(F.col("last_delivery_ts") >= F.col("sold_at")).alias(
                "caught_up"
            ),
        )
    )
