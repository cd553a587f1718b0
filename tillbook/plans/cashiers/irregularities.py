"""Rank cashiers by how far their ticket patterns deviate from those of their peers.

A high score warrants a review but is not proof of fraud: a faulty clock or a poorly trained new
cashier triggers the same indicators.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.operators.medians import compute_distribution
from tillbook.operators.numbering import find_tickets_after_gaps, out_of_sequence
from tillbook.operators.ordered import with_row_number
from tillbook.operators.refunds import match_refunds
from tillbook.schemas import ARTICLE_KEY, CASHIER_KEY, TICKET_KEY
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.storage.folders import materialize

RISK_INDICATORS = (
    "cancelled",
    "unmatched_refund",
    "discounted",
    "backdated",
    "after_gap",
)

# A line is discounted at or below this percentage of its article's median price that month.
DISCOUNT_PERCENT = 95
# Minimum z-score for an indicator to be listed in ``reasons``.
Z_SCORE_THRESHOLD = 3.0


def cashier_fraud_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Assign every cashier a ``review_rank``, where 1 is the most anomalous across all tills.

    Five risk indicators are checked per ticket: it was cancelled, has an unmatched refund, has a
    discount, is dated before the previous ticket, or follows a gap in ticket numbers. Each rate is
    compared with that of the same till's other cashiers as a z-score, which controls for shop-wide
    practices and small samples. ``score`` is the L2 norm of the positive z-scores, and ``reasons``
    lists the indicators that reach ``Z_SCORE_THRESHOLD``, highest first.
    """
    tables = open_tables(spark, source)
    count_columns = ["n_tickets", *(f"n_{indicator}" for indicator in RISK_INDICATORS)]
    cashier_counts = materialize(_count_indicators_per_cashier(tables), "cashier-signs")
    till_counts = cashier_counts.groupBy("device_id").agg(
        *(F.sum(c).alias(f"till_{c}") for c in count_columns)
    )
    z_scores = join_summary(cashier_counts, till_counts, ["device_id"]).withColumns(
        {indicator: _excess_z_score(f"n_{indicator}") for indicator in RISK_INDICATORS}
    )
    score = F.round(
        F.sqrt(reduce(add, (F.col(indicator) ** 2 for indicator in RISK_INDICATORS))), 6
    )
    indicator_scores = F.array(
        *(
            F.struct(F.col(indicator).alias("z"), F.lit(indicator).alias("sign"))
            for indicator in RISK_INDICATORS
        )
    )
    significant_scores = F.filter(
        F.sort_array(indicator_scores, asc=False),
        lambda item: item["z"] >= Z_SCORE_THRESHOLD,
    )
    report = sales.with_cashier(z_scores, tables.users).select(
        *CASHIER_KEY,
        "login",
        score.alias("score"),
        F.array_join(significant_scores["sign"], ",").alias("reasons"),
        *count_columns,
    )
    with_sort_key = report.withColumn("_descending", -F.col("score"))
    ranked = with_row_number(
        with_sort_key, [], ["_descending", *CASHIER_KEY], "review_rank"
    )
    return ranked.select("review_rank", *report.columns)


def _count_indicators_per_cashier(tables: Tables) -> DataFrame:
    tickets = sales.with_ticket_id(tables.tickets)
    ticket_dates = tickets.select(*TICKET_KEY, "date_creation")
    lines = sales.article_lines(tables.tickets, tables.lines)
    refunds = match_refunds(lines)
    rows_by_indicator = {
        "cancelled": tickets.filter(~sales.is_live()),
        "unmatched_refund": refunds.filter(F.col("sale_ticket_id").isNull()),
        "discounted": _get_discounted_lines(lines),
        "backdated": out_of_sequence(ticket_dates),
        "after_gap": find_tickets_after_gaps(ticket_dates),
    }
    indicator_dfs = (
        rows_by_indicator[indicator].select(*TICKET_KEY, F.lit(indicator).alias("sign"))
        for indicator in RISK_INDICATORS
    )
    ticket_flags = (
        reduce(DataFrame.unionByName, indicator_dfs)
        .groupBy(*TICKET_KEY)
        .agg(
            *(
                F.bool_or(F.col("sign") == indicator).alias(indicator)
                for indicator in RISK_INDICATORS
            )
        )
    )
    return (
        tickets.filter(F.col("user_id").isNotNull())
        .join(ticket_flags, TICKET_KEY, "left")
        .groupBy(*CASHIER_KEY)
        .agg(
            F.count("*").alias("n_tickets"),
            *(F.count_if(c).alias(f"n_{c}") for c in RISK_INDICATORS),
        )
    )


def _get_discounted_lines(lines: DataFrame) -> DataFrame:
    lines = sales.get_priced_lines(lines).withColumn(
        "month", clock.month_start("sold_at")
    )
    median_price = F.col("median")
    discounted_prices = compute_distribution(
        lines, [*ARTICLE_KEY, "month"], "unit_price"
    ).filter(
        (median_price > 0)
        & (F.col("unit_price") * 100 <= median_price * DISCOUNT_PERCENT)
    )
    return join_summary(
        lines, discounted_prices, [*ARTICLE_KEY, "month", "unit_price"], "semi"
    )


def _excess_z_score(count_column: str) -> Column:
    """Return the z-score of the cashier's rate against the peer rate, floored at 0.

    The arcsine transform stabilizes the variance, even for rare indicators and small samples.
    """
    cashier_tickets = F.col("n_tickets")
    peer_tickets = F.col("till_n_tickets") - F.col("n_tickets")
    cashier_rate = money.safe_divide(F.col(count_column), cashier_tickets)
    peer_rate = money.safe_divide(
        F.col(f"till_{count_column}") - F.col(count_column), peer_tickets
    )
    effect_size = 2 * (F.asin(F.sqrt(cashier_rate)) - F.asin(F.sqrt(peer_rate)))
    standard_error = F.sqrt(1 / cashier_tickets + F.try_divide(F.lit(1), peer_tickets))
    return F.greatest(effect_size / standard_error, F.lit(0.0))
