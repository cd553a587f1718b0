"""Match refunds to their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.operators.ordered import as_of_join
from tillbook.schemas import ARTICLE_KEY, TICKET_KEY
from tillbook.storage.folders import materialize

RETURN_PERIOD_DAYS = 30

_REFUND_JOIN_KEY = [*ARTICLE_KEY, "mtt_total"]


def match_refunds(lines: DataFrame, within_days: int = RETURN_PERIOD_DAYS) -> DataFrame:
    """Match each ticket's refunds to the latest earlier sale of the same article and amount.

    ``lines`` is the output of ``sales.article_lines``. ``sale_ticket_id`` and ``sold_at`` are null
    if there is no such sale in the preceding ``within_days`` days.
    """
    amount = F.col("mtt_total")
    grouped_refunds = lines.filter(amount < 0).groupBy(
        *TICKET_KEY,
        "article_id",
        amount.alias("amount"),
        F.col("sold_at").alias("refunded_at"),
    )
    refunds_df = materialize(
        grouped_refunds.agg(F.count("*").alias("n_lines")), "refunds"
    ).withColumns(
        {
            "mtt_total": -F.col("amount"),
            # The sale must be strictly earlier, and timestamps have microsecond precision.
            "sold_at": F.col("refunded_at") - F.expr("INTERVAL 1 MICROSECOND"),
        }
    )
    candidates_df = (
        lines.filter(amount > 0)
        .join(refunds_df, _REFUND_JOIN_KEY, "semi")
        .select(
            *_REFUND_JOIN_KEY, "sold_at", F.col("ticket_id").alias("sale_ticket_id")
        )
    )
    hour_bucket = clock.time_bucket(F.col("sold_at"), clock.HOUR)
    sale_age = F.col("refunded_at") - F.col("match.sold_at")
    matched_sale = F.when(
        sale_age <= clock.duration(within_days * 24 * clock.HOUR), F.col("match")
    )
    return as_of_join(
        refunds_df, candidates_df, _REFUND_JOIN_KEY, "sold_at", [hour_bucket]
    ).select(
        *TICKET_KEY,
        "article_id",
        "amount",
        "n_lines",
        "refunded_at",
        matched_sale["sale_ticket_id"].alias("sale_ticket_id"),
        matched_sale["sold_at"].alias("sold_at"),
    )
