"""Daily revenue trends. Window functions run over daily totals, one row per till and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.day_factors import fit_day_factors
from tillbook.parameters import Period
from tillbook.plans import defaults
from tillbook.schemas import LONG, MONEY_TOTAL, SALE_DAY_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize

DAYS_PER_WEEK = 7


def revenue_trend(
    spark: SparkSession, source: Source, period: Period = defaults.QUARTER
) -> DataFrame:
    """Return each active till's revenue for every day of the period.

    Includes the rolling 7-day sum, week-over-week growth and month-to-date total.
    """
    tables = open_tables(spark, source)
    till_window = Window.partitionBy("device_id").orderBy("sale_date")
    rolling_window = till_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    month_window = Window.partitionBy(
        "device_id", clock.month_start("sale_date")
    ).orderBy("sale_date")
    gross_7d = F.when(
        F.row_number().over(till_window) >= DAYS_PER_WEEK,
        F.sum("gross").over(rolling_window),
    )
    previous_7d = F.lag("gross_7d", DAYS_PER_WEEK).over(till_window)
    growth = F.when(
        previous_7d > 0, money.safe_divide(F.col("gross_7d") - previous_7d, previous_7d)
    )
    return (
        sales.compute_dense_daily_totals(tables.tickets, tables.lines, period)
        .drop("n_lines")
        .withColumn("gross_7d", gross_7d.cast(MONEY_TOTAL))
        .withColumn("weekly_growth", growth)
        .withColumn(
            "month_to_date", F.sum("gross").over(month_window).cast(MONEY_TOTAL)
        )
    )


def revenue_anomalies(
    spark: SparkSession,
    source: Source,
    n_weeks: int = 8,
    min_history: int = 4,
    factor: int = 3,
) -> DataFrame:
    """Return trading days with revenue at least ``factor`` times above or below the baseline.

    The baseline is the till's lower median for the same weekday over the previous ``n_weeks``.
    """
    tables = open_tables(spark, source)
    weekday_window = (
        Window.partitionBy("device_id", F.weekday("sale_date"))
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-n_weeks * DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    gross = F.col("gross")
    baseline = F.col("usual_gross")
    n_history = F.size("history")
    direction = F.when(gross >= baseline * factor, "high").when(
        gross * factor <= baseline, "low"
    )
    return (
        sales.compute_daily_totals(tables.tickets, tables.lines)
        .withColumn(
            "history", F.sort_array(F.collect_list("gross").over(weekday_window))
        )
        .withColumn(
            "usual_gross", F.get("history", F.floor((n_history - 1) / 2).cast("int"))
        )
        .filter((n_history >= min_history) & (baseline > 0) & direction.isNotNull())
        .select(
            *SALE_DAY_KEY,
            gross,
            baseline,
            n_history.cast(LONG).alias("n_history"),
            direction.alias("direction"),
        )
    )


def like_for_like_index(
    spark: SparkSession, source: Source, period: Period = defaults.QUARTER
) -> DataFrame:
    """Compute a daily fleet revenue index, adjusted for tills that open, close or are inactive.

    Each till's positive daily revenue is modelled as a till-specific level times the day's index.
    The index averages 1 over days that are connected through shared tills.
    """
    tables = open_tables(spark, source)
    daily_totals = sales.compute_daily_totals(
        sales.filter_by_period(tables.tickets, period), tables.lines
    )
    observations = materialize(
        daily_totals.filter(F.col("gross") > 0).select(*SALE_DAY_KEY, "gross"), "cells"
    )
    day_offset = F.datediff("sale_date", clock.day_literal(period.first))
    factors = fit_day_factors(
        observations.withColumn("day_no", day_offset), period.n_days
    )
    return (
        observations.groupBy("sale_date")
        .agg(F.count("*").alias("n_tills"), *sales.sum_money_columns("gross"))
        .withColumn("day_index", F.lit(factors.tolist())[day_offset])
    )
