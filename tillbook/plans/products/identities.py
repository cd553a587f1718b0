"""Product entity resolution across labels and article IDs. Uses all lines, not just valid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import labels
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_summary
from tillbook.operators.typos import find_one_edit_pairs
from tillbook.schemas import ARTICLE_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize

# Shorter names produce too many false positives at edit distance 1.
MIN_TYPO_LENGTH = 5


def label_near_matches(
    spark: SparkSession, source: Source, min_length: int = MIN_TYPO_LENGTH
) -> DataFrame:
    """Return fleet-wide product name pairs at edit distance 1, with each name's line count."""
    name_counts = (
        open_tables(spark, source)
        .lines.groupBy("libelle")
        .count()
        .groupBy(labels.product_name(F.col("libelle")).alias("name"))
        .agg(F.sum("count").alias("n_lines"))
    )
    candidates = materialize(name_counts, "names").filter(
        F.length("name") >= min_length
    )
    return find_one_edit_pairs(candidates, "name").select(
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("a.n_lines").alias("lines_a"),
        F.col("b.n_lines").alias("lines_b"),
    )


def product_families(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster articles from all tills into families that are transitively linked by shared names.

    Connected components run on a graph of names, with an edge from each of an article's names to
    its minimum name. The graph stays small regardless of how many tills sell the same products.
    Each family is identified by its minimum article key.
    """
    article_labels = open_tables(spark, source).lines.select(*ARTICLE_KEY, "libelle")
    article_names = materialize(
        article_labels.filter(F.col("article_id").isNotNull())
        .distinct()
        .select(*ARTICLE_KEY, labels.product_name(F.col("libelle")).alias("name")),
        "article-names",
    )
    articles = article_names.groupBy(*ARTICLE_KEY).agg(F.min("name").alias("node"))
    edges = (
        join_summary(article_names, articles, ARTICLE_KEY)
        .select("name", "node")
        .toDF("a", "b")
    )
    article_key = F.struct(*ARTICLE_KEY)
    # An article without a name forms a singleton family.
    family_key = F.struct(
        F.coalesce("component", "node"), F.when(F.isnull("node"), article_key)
    )
    members = materialize(
        articles.join(connected_components(edges), "node", "left").select(
            *ARTICLE_KEY, family_key.alias("family")
        ),
        "members",
    )
    families = members.groupBy("family").agg(
        F.min(article_key)["device_id"].alias("family_device_id"),
        F.min(article_key)["article_id"].alias("family_article_id"),
        F.count("*").alias("family_size"),
        F.count_distinct("device_id").alias("family_tills"),
    )
    return join_summary(members, families, ["family"]).drop("family")
