"""Market basket analysis. A basket is the set of items on a ticket's valid, positive-amount lines."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import labels, money
from tillbook.operators import sales
from tillbook.operators.baskets import (
    PAIR_KEY,
    build_article_baskets,
    compute_article_support,
    compute_pair_support,
)
from tillbook.operators.frequent_sets import find_frequent_itemsets
from tillbook.operators.joins import join_summary
from tillbook.schemas import TICKET_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize


def basket_pairs(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Find article pairs in at least ``min_baskets`` of a till's baskets, with confidence and lift."""
    tables = open_tables(spark, source)
    baskets = materialize(
        build_article_baskets(tables.tickets, tables.lines), "baskets"
    )
    support = materialize(compute_article_support(baskets), "support")
    pairs = (
        compute_pair_support(baskets, support, min_baskets)
        .join(support.toDF("device_id", "article_a", "n_a"), ["device_id", "article_a"])
        .join(support.toDF("device_id", "article_b", "n_b"), ["device_id", "article_b"])
    )
    basket_counts = baskets.groupBy("device_id").agg(F.count("*").alias("n_all"))
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return join_summary(pairs, basket_counts, ["device_id"]).select(
        *PAIR_KEY,
        n_both,
        n_a,
        n_b,
        money.safe_divide(n_both, n_a).alias("confidence_a_to_b"),
        money.safe_divide(n_both, n_b).alias("confidence_b_to_a"),
        money.safe_divide(
            n_both.cast("double") * F.col("n_all"), n_a.cast("double") * n_b
        ).alias("lift"),
    )


def frequent_baskets(
    spark: SparkSession,
    source: Source,
    min_baskets: int = 5,
    support_denominator: int = 500,
) -> DataFrame:
    """Find frequent itemsets of two or more product names across the fleet.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_denominator``.
    """
    tables = open_tables(spark, source)
    purchase_lines = tables.lines.filter(
        (F.col("mtt_total") > 0) & ~labels.is_blank(F.col("libelle"))
    )
    items = F.sort_array(F.collect_set(labels.product_name(F.col("libelle")))).alias(
        "items"
    )
    ticket_items = sales.get_sale_lines(purchase_lines).groupBy(*TICKET_KEY).agg(items)
    valid_baskets = ticket_items.join(
        sales.get_sale_tickets(tables.tickets), TICKET_KEY, "semi"
    )
    baskets = materialize(valid_baskets.select("items"), "baskets")
    total_baskets = baskets.count()
    itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(total_baskets / support_denominator))
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.col("items").alias("product_names"),
        F.size("items").alias("set_size"),
        "n_baskets",
        money.safe_divide(F.col("n_baskets"), F.lit(total_baskets)).alias("support"),
    )
