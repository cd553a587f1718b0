"""Item-to-item article recommendations based on basket co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock
from tillbook.operators.baskets import (
    build_article_baskets,
    compute_article_support,
    explode_pair_directions,
    compute_pair_support,
)
from tillbook.operators.joins import join_summary
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.sizing import estimate_num_partitions
from tillbook.parameters import DateLike
from tillbook.plans import defaults
from tillbook.schemas import ARTICLE_KEY, TIMESTAMP_NTZ
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize

# A single co-occurrence is usually noise.
MIN_SHARED_BASKETS = 2
# Co-occurrence outweighs the popularity prior once an article is in more than this many baskets.
POPULARITY_PRIOR = 40


def basket_suggestions(
    spark: SparkSession,
    source: Source,
    train_before: DateLike = defaults.HOLDOUT_START_DATE,
    n_suggestions: int = 3,
) -> DataFrame:
    """For each till and article, return the other articles most likely to be in the same basket.

    The probability is the share of the article's baskets that contain the candidate, shrunk towards
    the candidate's share of all the till's baskets. Rarely sold articles therefore fall back to the
    best-sellers, while common ones get their co-purchased articles. Only these two kinds of
    candidate can rank in the top N, so no others are generated.
    """
    tables = open_tables(spark, source)
    cutoff = clock.day_literal(train_before).cast(TIMESTAMP_NTZ)
    training_tickets = tables.tickets.filter(F.col("date_creation") < cutoff)
    baskets = materialize(
        build_article_baskets(training_tickets, tables.lines), "baskets"
    )
    basket_counts = baskets.groupBy("device_id").agg(F.count("*").alias("n_all"))
    prior = (POPULARITY_PRIOR * F.col("n_baskets") / F.col("n_all")).alias("prior")
    articles = materialize(
        join_summary(
            compute_article_support(baskets), basket_counts, ["device_id"]
        ).select(*ARTICLE_KEY, "n_baskets", prior),
        "support",
    )
    partner_priors = articles.select(
        "device_id", F.col("article_id").alias("partner"), "prior"
    )

    pairs = materialize(
        compute_pair_support(baskets, articles, MIN_SHARED_BASKETS), "companions"
    )
    n_partitions = estimate_num_partitions(
        spark, 2 * pairs.count() + (n_suggestions + 1) * articles.count()
    )
    cooccurrences = (
        pairs.select("device_id", explode_pair_directions(), "n_both")
        .repartition(n_partitions, "device_id", "partner")
        .join(partner_priors, ["device_id", "partner"])
    )
    # Take one extra, as an article may itself be among its till's best-sellers.
    best_sellers = top_n_per_group(
        partner_priors, ["device_id"], [F.desc("prior"), "partner"], n_suggestions + 1
    )
    fallbacks = join_summary(
        articles.select(*ARTICLE_KEY), best_sellers.drop("rank"), ["device_id"]
    )
    candidates = (
        cooccurrences.unionByName(fallbacks.withColumn("n_both", F.lit(0)))
        .filter(F.col("partner") != F.col("article_id"))
        .repartition(n_partitions, *ARTICLE_KEY)
        .groupBy(*ARTICLE_KEY, "partner")
        .agg(F.max(F.col("n_both") + F.col("prior")).alias("score"))
    )
    return top_n_per_group(
        candidates, ARTICLE_KEY, [F.desc("score"), "partner"], n_suggestions
    ).select(
        *ARTICLE_KEY,
        F.col("rank").alias("suggestion_no"),
        F.col("partner").alias("suggested_article_id"),
    )
