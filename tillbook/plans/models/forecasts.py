"""Revenue and demand forecasts, reported alongside actuals.

Both models are recency-weighted averages, so fitting one per till or article is an aggregation.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.parameters import Period
from tillbook.schemas import ARTICLE_KEY, QUANTITY_TOTAL, SALE_DAY_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize

REVENUE_TRAINING = Period.of("2024-01-01", "2024-03-17")
DEMAND_TRAINING = Period.of("2024-01-01", "2024-03-24")

DAYS_PER_WEEK = 7
# Half-life of the exponential decay applied to each day's weight.
HALF_LIFE_DAYS = 42
# A till with no sales for this many days is considered closed.
CLOSED_AFTER_DAYS = DAYS_PER_WEEK


def revenue_forecast(
    spark: SparkSession,
    source: Source,
    training: Period = REVENUE_TRAINING,
    n_days: int = 14,
) -> DataFrame:
    """Forecast each till's daily revenue for the ``n_days`` after the training period.

    The forecast is the till's typical revenue for that weekday, shrunk towards its overall level
    when the weekday has few observations. It is 0 on weekdays when the till usually has no sales,
    and for closed tills. Typical revenue is the squared mean of square roots, which dampens outliers
    such as data entry errors and holidays. ``baseline`` is the unweighted mean per training day.
    """
    tables = open_tables(spark, source)
    full_period = Period(training.first, training.last + timedelta(n_days))
    by_till, by_weekday = (
        Window.partitionBy("device_id", *keys)
        for keys in ([], [F.weekday("sale_date")])
    )
    age = _age_in_days(F.col("sale_date"), training)
    gross = F.col("gross").cast("double")
    is_training = age >= 0
    is_trading_day = is_training & (gross > 0)
    weight = F.when(is_trading_day, _decay_weight(age))
    daily_totals = sales.compute_dense_daily_totals(
        tables.tickets, tables.lines, full_period
    ).withColumns(
        {
            "training_lines": F.sum(F.when(is_training, F.col("n_lines"))).over(
                by_till
            ),
            "training_gross": F.sum(F.when(is_training, F.col("gross"))).over(by_till),
            "opened_age": F.max(F.when(is_trading_day, age)).over(by_till),
            "idle_days": F.min(F.when(is_trading_day, age)).over(by_till),
            "level": F.sum(weight * F.sqrt(gross)).over(by_till)
            / F.sum(weight).over(by_till),
        }
    )
    weekday_weight = F.coalesce(F.sum(weight).over(by_weekday), F.lit(0))
    weekday_sum = F.coalesce(F.sum(weight * F.sqrt(gross)).over(by_weekday), F.lit(0))
    smoothed = ((weekday_sum + 2 * F.col("level")) / (weekday_weight + 2)) ** 2
    weight_since_opening = F.when(
        is_training & (age <= F.col("opened_age")), _decay_weight(age)
    ).otherwise(0)
    usually_open = weekday_weight * 2 >= F.sum(weight_since_opening).over(by_weekday)
    forecast = F.when(
        usually_open & (F.col("idle_days") < CLOSED_AFTER_DAYS), smoothed
    ).otherwise(0.0)
    return (
        daily_totals.withColumn("forecast", F.round(forecast, 2))
        .filter(~is_training & (F.col("training_lines") > 0))
        .select(
            *SALE_DAY_KEY,
            "forecast",
            F.col("gross").alias("actual"),
            money.safe_divide(F.col("training_gross"), F.lit(training.n_days)).alias(
                "baseline"
            ),
        )
    )


def article_demand_forecast(
    spark: SparkSession, source: Source, training: Period = DEMAND_TRAINING
) -> DataFrame:
    """Forecast the quantity sold per till and article in the week after the training period.

    The forecast is the article's recency-weighted weekly demand since its till opened, or 0 if
    the till has closed. ``last_week``, the demand in the final training week, is the baseline.
    """
    tables = open_tables(spark, source)
    full_period = Period(training.first, training.last + timedelta(DAYS_PER_WEEK))
    priced_lines = sales.get_priced_lines(
        tables.lines.filter(F.col("article_id").isNotNull())
    )
    age = _age_in_days(clock.to_day("sold_at"), training)
    is_training = age >= 0
    # A decimal weight keeps the sum exact, and therefore independent of row order.
    weighted_quantity = F.col("quantite") * _decay_weight(age).cast("decimal(7,6)")
    article_demand = materialize(
        sales.valid_lines(
            sales.filter_by_period(tables.tickets, full_period), priced_lines
        )
        .groupBy(*ARTICLE_KEY)
        .agg(
            F.sum(F.when(is_training, weighted_quantity))
            .cast("double")
            .alias("weighted_demand"),
            F.max(F.when(is_training, age)).alias("first_age"),
            F.min(F.when(is_training, age)).alias("last_age"),
            money.total("quantite", ~is_training, QUANTITY_TOTAL).alias("actual"),
            money.total(
                "quantite", is_training & (age < DAYS_PER_WEEK), QUANTITY_TOTAL
            ).alias("last_week"),
        )
        .filter(F.col("weighted_demand").isNotNull()),
        "demand",
    )
    till_activity = article_demand.groupBy("device_id").agg(
        F.max("first_age").alias("opened_age"), F.min("last_age").alias("idle_days")
    )
    weight_since_opening = (1 - _decay_weight(F.col("opened_age") + 1)) / (
        1 - _decay_weight(F.lit(1))
    )
    weekly_demand = F.col("weighted_demand") / weight_since_opening * DAYS_PER_WEEK
    forecast = F.when(F.col("idle_days") < CLOSED_AFTER_DAYS, weekly_demand).otherwise(
        0.0
    )
    return join_summary(article_demand, till_activity, ["device_id"]).select(
        *ARTICLE_KEY, F.round(forecast, 3).alias("forecast"), "actual", "last_week"
    )


def _age_in_days(day: Column, training: Period) -> Column:
    """Return the number of days before the last training day; negative in the forecast horizon."""
    return F.datediff(clock.day_literal(training.last), day)


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, age / HALF_LIFE_DAYS)
