"""Exact article co-occurrence counts for baskets of any size.

Pair generation is quadratic in basket size, so its input is reduced as far as possible:

1. Articles below the support threshold are pruned from oversized baskets.
2. Each article is excluded from its ``min_baskets - 1`` largest oversized baskets. A pair that
   meets the threshold still appears in the smallest basket containing it, so a stocktake recorded
   as one ticket yields no pairs. The excluded occurrences are added back by lookup.
3. The remaining baskets are split into tiles of bounded size. Identical tiles are deduplicated
   with a count, and the tiles of one basket are distributed across tasks.

The partition count scales with the number of articles or pairs, to keep each task's aggregation
state small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import sales
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.sizing import estimate_num_partitions
from tillbook.schemas import ARTICLE_KEY, LONG, TICKET_KEY
from tillbook.storage.folders import materialize

# Baskets with more articles than this are oversized; it is also the edge length of a tile.
TILE = 32

PAIR_KEY = ["device_id", "article_a", "article_b"]


def build_article_baskets(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per ticket with its distinct purchased ``articles`` in ascending order."""
    purchased_lines = lines.filter(
        (F.col("mtt_total") > 0) & F.col("article_id").isNotNull()
    )
    articles = F.sort_array(F.collect_set("article_id")).alias("articles")
    baskets = sales.get_sale_lines(purchased_lines).groupBy(*TICKET_KEY).agg(articles)
    return baskets.join(sales.get_sale_tickets(tickets), TICKET_KEY, "semi")


def compute_article_support(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each article as ``n_baskets``. Reads its input repeatedly."""
    repartitioned = baskets.repartition(
        _estimate_basket_partitions(baskets, F.size("articles")), *TICKET_KEY
    )
    return (
        _explode_items(repartitioned)
        .groupBy(*ARTICLE_KEY)
        .agg(F.count("*").alias("n_baskets"))
    )


def compute_pair_support(
    baskets: DataFrame, support: DataFrame, min_baskets: int
) -> DataFrame:
    """Compute ``n_both`` for each ``article_a < article_b`` in at least ``min_baskets`` baskets.

    ``support`` is the result of ``compute_article_support(baskets)``. Both inputs are read more
    than once.
    """
    is_oversized = F.size("articles") > TILE
    frequent = support.filter(F.col("n_baskets") >= min_baskets)
    oversized = _explode_items(baskets.filter(is_oversized)).join(
        frequent, ARTICLE_KEY, "semi"
    )
    largest = top_n_per_group(
        oversized, ARTICLE_KEY, [F.desc("size"), "ticket_id"], min_baskets - 1
    )
    excluded = materialize(largest.select(*TICKET_KEY, "article_id"), "set-aside")
    pruned = (
        oversized.join(excluded, [*TICKET_KEY, "article_id"], "anti")
        .groupBy(*TICKET_KEY)
        .agg(F.sort_array(F.collect_list("article_id")).alias("articles"))
    )
    remaining = baskets.filter(~is_oversized).unionByName(
        materialize(pruned, "reduced")
    )
    pair_counts = materialize(_count_pairs(remaining), "pairs")
    return (
        pair_counts.join(
            _count_excluded_pair_support(pair_counts, excluded, oversized),
            PAIR_KEY,
            "left",
        )
        .select(
            *PAIR_KEY,
            (F.col("n_both") + F.coalesce("n_set_aside", F.lit(0))).alias("n_both")
        )
        .filter(F.col("n_both") >= min_baskets)
    )


def explode_pair_directions() -> Column:
    """Explode a pair into one row per direction, as ``article_id`` and ``partner``."""
    directions = (("article_a", "article_b"), ("article_b", "article_a"))
    structs = (
        F.struct(F.col(a).alias("article_id"), F.col(b).alias("partner"))
        for a, b in directions
    )
    return F.inline(F.array(*structs))


def _explode_items(baskets: DataFrame) -> DataFrame:
    size = F.size("articles").alias("size")
    return baskets.select(*TICKET_KEY, size, "articles").select(
        *TICKET_KEY, "size", F.explode("articles").alias("article_id")
    )


def _estimate_basket_partitions(baskets: DataFrame, rows_per_basket: Column) -> int:
    return estimate_num_partitions(
        baskets.sparkSession, baskets.agg(F.sum(rows_per_basket)).first()[0] or 0
    )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    size, tile_size = F.size("articles"), F.lit(TILE)
    n_partitions = _estimate_basket_partitions(
        baskets, F.shiftright(size.cast(LONG) * (size - 1), 1)
    )
    return (
        baskets.filter(size > 1)
        .repartition(n_partitions, *TICKET_KEY)
        .withColumn("row", F.explode(F.sequence(F.lit(1), size, tile_size)))
        .withColumn("column", F.explode(F.sequence("row", size, tile_size)))
        .groupBy(
            "device_id",
            F.slice("articles", F.col("row"), tile_size).alias("firsts"),
            F.slice("articles", F.col("column"), tile_size).alias("seconds"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("article_a", F.explode("firsts"))
        .withColumn("article_b", F.explode("seconds"))
        .filter(F.col("article_a") < F.col("article_b"))
        .select(*PAIR_KEY, "copies")
        .repartition(n_partitions, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(F.sum("copies").alias("n_both"))
    )


def _count_excluded_pair_support(
    pairs: DataFrame, excluded: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Count, per pair, the baskets that contain both articles but had at least one excluded."""
    partners = oversized.select(*TICKET_KEY, F.col("article_id").alias("partner"))
    return (
        pairs.select(*PAIR_KEY, explode_pair_directions())
        .join(excluded, ARTICLE_KEY)
        .join(partners, [*TICKET_KEY, "partner"], "semi")
        .groupBy(*PAIR_KEY)
        .agg(F.count_distinct("ticket_id").alias("n_set_aside"))
    )
