"""Month-over-month revenue bridge for each till."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.schemas import ARTICLE_KEY, MONEY_TOTAL
from tillbook.sources.tables import Source, open_tables


def revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each till's month-over-month revenue change into five effects.

    For articles sold in both months, the volume effect is the quantity change at the previous
    price, and the price effect is the remainder. Articles sold in only one month count as new or
    dropped. The other effect is the residual, such as refunds and open-price lines.
    """
    tables = open_tables(spark, source)
    gross = money.gross_amount(F.col("mtt_total"))
    is_sale = F.expr("article_id IS NOT NULL AND mtt_total > 0 AND quantite > 0")
    metrics = F.struct(
        money.total(gross).alias("gross"),
        money.total(gross, is_sale).alias("sold"),
        F.sum(F.when(is_sale, F.col("quantite"))).alias("quantity"),
    )
    monthly_metrics = (
        sales.valid_lines(tables.tickets, tables.lines)
        .groupBy(*ARTICLE_KEY, clock.month_start("sold_at").alias("month"))
        .agg(metrics.alias("figures"))
        .withColumn("age", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(*ARTICLE_KEY, F.add_months("month", "age").alias("sale_month"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("figures"))).alias("now"),
            F.max(F.when(F.col("age") == 1, F.col("figures"))).alias("before"),
        )
    )
    current, previous = F.col("now"), F.col("before")
    is_new = previous["quantity"].isNull()
    is_dropped = current["quantity"].isNull()
    quantity_delta = current["quantity"] - previous["quantity"]
    volume_effect = money.prorate(
        previous["sold"], quantity_delta, previous["quantity"]
    )
    other_effect = F.expr(
        "gross - previous_gross - continued - new_effect - dropped_effect"
    )
    return (
        monthly_metrics.groupBy("device_id", "sale_month")
        .agg(
            F.least(F.count(current), F.count(previous)).alias("fewest_articles"),
            money.total(previous["gross"]).alias("previous_gross"),
            money.total(current["gross"]).alias("gross"),
            money.total(volume_effect).alias("volume_effect"),
            money.total(
                current["sold"] - previous["sold"], ~is_new & ~is_dropped
            ).alias("continued"),
            money.total(current["sold"], is_new).alias("new_effect"),
            money.total(-previous["sold"], is_dropped).alias("dropped_effect"),
        )
        .filter("fewest_articles > 0")
        .select(
            "device_id",
            "sale_month",
            "previous_gross",
            "gross",
            "volume_effect",
            F.expr("continued - volume_effect").cast(MONEY_TOTAL).alias("price_effect"),
            "new_effect",
            "dropped_effect",
            other_effect.cast(MONEY_TOTAL).alias("other_effect"),
        )
    )
