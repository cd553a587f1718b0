"""Monthly activity, shift and refund reports for cashiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.operators.refunds import RETURN_PERIOD_DAYS, match_refunds
from tillbook.operators.sessions import build_event_spans, merge_spans
from tillbook.schemas import CASHIER_KEY, MONEY_TOTAL, TICKET_KEY
from tillbook.sources.tables import Source, Tables, open_tables


def cashier_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cashier's monthly revenue, refunds, and own and peer cancellation rates."""
    tables = open_tables(spark, source)
    month = clock.month_start("date_creation").alias("sale_month")
    n_tickets = F.col("n_tickets")
    n_cancelled = F.col("n_cancelled")
    cashier_totals = (
        _get_tickets_with_revenue(tables)
        .groupBy(*CASHIER_KEY, month)
        .agg(
            F.count("*").alias("n_tickets"),
            F.count_if(~sales.is_live()).alias("n_cancelled"),
            *sales.sum_money_columns("gross", "refunds"),
        )
    )
    till_totals = (
        _filter_attributed_tickets(tables.tickets)
        .groupBy("device_id", month)
        .agg(
            F.count("*").alias("all_tickets"),
            F.count_if(~sales.is_live()).alias("all_cancelled"),
        )
    )
    peer_rate = money.safe_divide(
        F.col("all_cancelled") - n_cancelled, F.col("all_tickets") - n_tickets
    )
    joined_totals = join_summary(
        cashier_totals, till_totals, ["device_id", "sale_month"]
    )
    return sales.with_cashier(joined_totals, tables.users).select(
        *CASHIER_KEY,
        "sale_month",
        "login",
        n_tickets,
        n_cancelled,
        money.safe_divide(n_cancelled, n_tickets).alias("cancel_rate"),
        peer_rate.alias("peer_cancel_rate"),
        "gross",
        "refunds",
    )


def cashier_shifts(
    spark: SparkSession, source: Source, max_gap_seconds: int = 4 * clock.HOUR
) -> DataFrame:
    """Sessionize tickets into cashier shifts with revenue. A gap over ``max_gap_seconds`` ends a shift."""
    tickets = _get_tickets_with_revenue(open_tables(spark, source)).withColumn(
        "n_tickets", F.lit(1)
    )
    sum_columns = ["n_tickets", "gross"]
    spans = build_event_spans(
        tickets, CASHIER_KEY, "date_creation", max_gap_seconds, sum_columns
    )
    return merge_spans(spans, CASHIER_KEY, max_gap_seconds, sum_columns).select(
        *CASHIER_KEY,
        F.col("first_ts").alias("shift_start"),
        F.col("last_ts").alias("shift_end"),
        "n_tickets",
        F.coalesce("gross", F.lit(0)).cast(MONEY_TOTAL).alias("gross"),
    )


def refund_matching(
    spark: SparkSession, source: Source, within_days: int = RETURN_PERIOD_DAYS
) -> DataFrame:
    """Match each refund to its likely original sale: the latest with the same article and amount.

    Refunds that match no recent sale are kept, with a null ``sale_ticket_id``.
    """
    tables = open_tables(spark, source)
    return match_refunds(sales.article_lines(tables.tickets, tables.lines), within_days)


def _filter_attributed_tickets(tickets: DataFrame) -> DataFrame:
    """Return tickets that have a cashier and a creation date, including cancelled ones."""
    return sales.with_ticket_id(tickets).filter(
        F.col("user_id").isNotNull() & F.col("date_creation").isNotNull()
    )


def _get_tickets_with_revenue(tables: Tables) -> DataFrame:
    tickets = _filter_attributed_tickets(tables.tickets).join(
        sales.compute_line_totals(tables.lines), TICKET_KEY, "left"
    )
    return tickets.withColumns(
        {name: F.when(sales.is_live(), F.col(name)) for name in ("gross", "refunds")}
    )
