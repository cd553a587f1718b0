"""Ticket cancellation risk model."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.parameters import DateLike
from tillbook.plans import defaults
from tillbook.schemas import CASHIER_KEY, TICKET_KEY
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.storage.folders import materialize

HOURS_PER_BAND = 2
# Prior strength: the expected cancellations at which a till's or cashier's history gets 50% weight.
TILL_PRIOR = 20
CASHIER_PRIOR = 2
REGULARISATION = 1e-3

_FEATURE_COLUMNS = ["hour_band", "log_lines", "log_amount"]


def cancellation_risk(
    spark: SparkSession,
    source: Source,
    score_from: DateLike = defaults.HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict cancellation probability for tickets from ``score_from`` on, training on earlier ones.

    A logistic regression estimates the fleet-wide risk from a ticket's hour, line count and amount.
    This is scaled by the smoothed ratio of observed to expected cancellations for the till, and
    within it the cashier, so an unseen cashier falls back to the till's risk. The flags and update
    time of a scored ticket are never used as features.
    """
    tickets = materialize(
        _build_ticket_features(open_tables(spark, source)), "ticket-shapes"
    )
    is_training = F.col("day") < clock.day_literal(score_from)
    tickets = tickets.withColumn("base", _fit_fleet_risk(tickets.filter(is_training)))
    # Sum as decimals so that the result does not depend on row order.
    expected = F.sum(F.col("base").cast("decimal(8,7)")).cast("double")
    observed = F.count_if("cancelled")
    till_factors = (
        tickets.filter(is_training)
        .groupBy("device_id")
        .agg(((observed + TILL_PRIOR) / (expected + TILL_PRIOR)).alias("till_factor"))
    )
    cashier_stats = (
        tickets.filter(is_training)
        .groupBy(*CASHIER_KEY)
        .agg(observed.alias("observed"), expected.alias("expected"))
    )
    holdout = join_summary(
        tickets.filter(~is_training), till_factors, ["device_id"], "left"
    )
    factor = (F.col("observed") + CASHIER_PRIOR * F.col("till_factor")) / (
        F.col("expected") + CASHIER_PRIOR
    )
    return (
        join_summary(holdout, cashier_stats, CASHIER_KEY, "left")
        .fillna({"till_factor": 1.0, "observed": 0, "expected": 0.0})
        .select(
            *TICKET_KEY,
            "cancelled",
            F.least(F.col("base") * factor, F.lit(1.0)).alias("risk"),
        )
    )


def _build_ticket_features(tables: Tables) -> DataFrame:
    """Build features for dated tickets, binned into a few thousand combinations fleet-wide."""
    line_totals = (
        sales.with_line_ticket_id(tables.lines)
        .groupBy(*TICKET_KEY)
        .agg(F.count("*").alias("n_lines"), F.sum(F.abs("mtt_total")).alias("amount"))
    )

    def log_bin(column: str) -> Column:
        return F.round(F.log1p(F.coalesce(column, F.lit(0))) * 4) / 4

    return (
        sales.with_ticket_id(tables.tickets)
        .filter(F.col("date_creation").isNotNull())
        .join(line_totals, TICKET_KEY, "left")
        .select(
            *TICKET_KEY,
            "user_id",
            clock.to_day("date_creation").alias("day"),
            (~sales.is_live()).alias("cancelled"),
            F.floor(F.hour("date_creation") / HOURS_PER_BAND).alias("hour_band"),
            log_bin("n_lines").alias("log_lines"),
            log_bin("amount").alias("log_amount"),
        )
    )


def _fit_fleet_risk(training: DataFrame) -> Column:
    """Fit a count-weighted logistic regression and return its probability as a column expression."""
    bands = (F.col("hour_band") == band for band in range(24 // HOURS_PER_BAND))
    features = [
        value.cast("double")
        for value in (F.col("log_lines"), F.col("log_amount"), *bands)
    ]
    feature_counts = materialize(
        training.groupBy(*_FEATURE_COLUMNS, "cancelled").count(), "shapes"
    )
    class_counts = dict(feature_counts.groupBy("cancelled").sum("count").collect())
    if len(class_counts) < 2:
        return F.lit(
            (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 1)
        )
    examples = feature_counts.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(examples)
    # Round for reproducibility: the last digits vary with task completion order.
    intercept, *coefficients = np.round(
        [model.intercept, *model.coefficients], 4
    ).tolist()
    logit = sum(
        (coef * feature for coef, feature in zip(coefficients, features)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-logit))
