"""Level-wise mining of frequent itemsets of any size, adding one item per pass.

For every frequent itemset, each pass keeps the *suffix* of later items in each of its baskets and
counts the one-item extensions. Identical suffixes are deduplicated with a count, and items that
extend no frequent itemset are pruned, so the table shrinks quickly.

This is the FP-growth search with its conditional databases stored as rows. MLlib stores them as
one tree per task, which has to fit in memory and is as deep as the longest basket.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.storage.folders import materialize


def find_frequent_itemsets(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``items`` and ``n_baskets`` for every itemset in at least ``min_baskets`` baskets.

    Each basket's ``items`` must be distinct and sorted. The frequent items are collected to the
    driver, so set the threshold as a fraction of all baskets: at a support of 1/n, their number
    is at most n times the average basket size.
    """
    suffixes = baskets.select(
        F.slice("items", 1, 0).alias("prefix"),
        F.col("items").alias("rest"),
        F.lit(1).alias("n"),
    )
    levels = []
    while True:
        extensions = suffixes.select("prefix", F.explode("rest").alias("item"), "n")
        support = extensions.groupBy("prefix", "item").agg(
            F.sum("n").alias("n_baskets")
        )
        frequent_itemsets = materialize(
            support.filter(F.col("n_baskets") >= min_baskets), "sets"
        )
        levels.append(
            frequent_itemsets.select(_extend_prefix().alias("items"), "n_baskets")
        )
        frequent_items = [
            row.item for row in frequent_itemsets.select("item").distinct().collect()
        ]
        if len(frequent_items) < 2:
            return reduce(DataFrame.unionByName, levels)
        suffixes = materialize(
            _project_suffixes(suffixes, frequent_itemsets, frequent_items), "rests"
        )


def _project_suffixes(
    suffixes: DataFrame, frequent_itemsets: DataFrame, frequent_items: list
) -> DataFrame:
    next_suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
    return (
        suffixes.groupBy(
            "prefix",
            F.filter("rest", lambda item: item.isin(frequent_items)).alias("rest"),
        )
        .agg(F.sum("n").alias("n"))
        .select("*", F.posexplode("rest").alias("place", "item"))
        .filter(F.col("place") + 1 < F.size("rest"))
        .join(frequent_itemsets, ["prefix", "item"], "semi")
        .select(_extend_prefix().alias("prefix"), next_suffix.alias("rest"), "n")
    )


def _extend_prefix() -> Column:
    return F.array_append("prefix", F.col("item"))
