"""Audits for discrepancies between exported revenue and actual sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, money
from tillbook.operators import sales
from tillbook.operators.ordered import with_recent_previous
from tillbook.schemas import CASHIER_KEY, SALE_DAY_KEY, TICKET_KEY
from tillbook.sources.tables import Source, open_tables

_LINE_CONTENT_COLUMNS = ["article_id", "libelle", "quantite", "mtt_total"]


def double_rung_tickets(
    spark: SparkSession, source: Source, within_seconds: int = clock.MINUTE
) -> DataFrame:
    """Find likely duplicate tickets: same cashier and basket within ``within_seconds``.

    Baskets are compared by line count, total and a 128-bit fingerprint. All three are sums over
    the lines, so line order does not matter and no basket is ever collected into a list.
    """
    tables = open_tables(spark, source)
    baskets = (
        sales.get_sale_lines(tables.lines)
        .groupBy(*TICKET_KEY)
        .agg(
            F.count("*").alias("n_lines"),
            money.total(money.gross_amount(F.col("mtt_total"))).alias("gross"),
            _basket_fingerprint(seed=1).alias("fingerprint_1"),
            _basket_fingerprint(seed=2).alias("fingerprint_2"),
        )
        .join(sales.get_sale_tickets(tables.tickets), TICKET_KEY)
    )
    basket_key = [*CASHIER_KEY, "fingerprint_1", "fingerprint_2", "n_lines", "gross"]
    duplicates = with_recent_previous(
        baskets, basket_key, "sold_at", "ticket_id", within_seconds
    )
    return duplicates.select(
        *TICKET_KEY,
        F.col("previous.ticket_id").alias("previous_ticket_id"),
        F.col("sold_at").alias("date_creation"),
        "n_lines",
        "gross",
    )


def _basket_fingerprint(seed: int) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    line_hash = F.xxhash64(
        F.lit(seed), *_LINE_CONTENT_COLUMNS, *map(F.isnull, _LINE_CONTENT_COLUMNS)
    )
    return F.sum(line_hash.cast("decimal(20,0)"))


def date_column_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how daily revenue would shift if sales were dated by last update instead of creation.

    ``lost`` is revenue that would have no date because its tickets were never updated.
    """
    tables = open_tables(spark, source)
    created_date = clock.to_day("date_creation")
    updated_date = clock.to_day("date_update")
    gross_by_date_pair = (
        sales.compute_line_totals(tables.lines)
        .join(
            sales.with_ticket_id(sales.filter_not_cancelled(tables.tickets)), TICKET_KEY
        )
        .groupBy(
            "device_id", created_date.alias("created"), updated_date.alias("updated")
        )
        .agg(*sales.sum_money_columns("gross"))
    )
    sale_dates = F.array_distinct(F.array_compact(F.array("created", "updated")))
    is_creation_day = F.col("created").eqNullSafe(F.col("sale_date"))
    is_update_day = F.col("updated").eqNullSafe(F.col("sale_date"))
    never_updated = F.col("updated").isNull()
    return (
        gross_by_date_pair.withColumn("sale_date", F.explode(sale_dates))
        .groupBy(*SALE_DAY_KEY)
        .agg(
            money.total("gross", is_creation_day).alias("gross_by_creation"),
            money.total("gross", is_update_day).alias("gross_by_update"),
            money.total(
                "gross", is_creation_day & ~is_update_day & ~never_updated
            ).alias("moved_out"),
            money.total("gross", is_creation_day & never_updated).alias("lost"),
            money.total("gross", is_update_day & ~is_creation_day).alias("moved_in"),
        )
    )
