"""Classification of free-text labels into categories, seeded by a keyword lexicon."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import labels, money
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.operators.typos import find_one_edit_pairs
from tillbook.plans.products.identities import MIN_TYPO_LENGTH
from tillbook.plans.products.lexicon import OTHER_CATEGORY, build_default_lexicon
from tillbook.schemas import ARTICLE_KEY
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import materialize

MAX_PHRASE_WORDS = 3

_ACCENTED = "àâäçéèêëîïôöùûüÿ"
_PLAIN = "aaaceeeeiioouuuy"


def product_categories(
    spark: SparkSession, source: Source, lexicon: DataFrame | None = None
) -> DataFrame:
    """Return each product name with its category, its revenue and the category's total revenue.

    ``basis`` records how the category was assigned: ``keyword`` for a lexicon match in the name;
    ``same_article`` for the article's other names, which covers renames and most typos; ``typo``
    for a classified name one edit away; or ``none`` for the fallback category ``other``. Unlabelled
    lines get an empty name, so the totals cover all valid lines. ``lexicon`` maps a ``phrase`` of
    up to three words to its ``category``.
    """
    tables = open_tables(spark, source)
    product_name = F.coalesce(labels.product_name(F.col("libelle")), F.lit(""))
    label_totals = materialize(
        sales.valid_lines(tables.tickets, tables.lines)
        .groupBy(*ARTICLE_KEY, "libelle")
        .agg(
            F.count("*").alias("n_lines"),
            money.total(money.gross_amount(F.col("mtt_total"))).alias("gross"),
        )
        .select(*ARTICLE_KEY, product_name.alias("product_name"), "n_lines", "gross"),
        "label-uses",
    )
    aggregations = F.sum("n_lines").alias("n_lines"), *sales.sum_money_columns("gross")
    names = label_totals.groupBy("product_name").agg(*aggregations)
    keyword_matches = _classify_by_keyword(
        names, build_default_lexicon(spark) if lexicon is None else lexicon
    )
    names = materialize(names.join(keyword_matches, "product_name", "left"), "names")
    label_totals = label_totals.join(
        names.select("product_name", "keyword"), "product_name"
    )
    rules = ("keyword", "same_article", "typo")
    basis = F.coalesce(
        *(F.when(F.col(rule).isNotNull(), rule) for rule in rules), F.lit("none")
    )
    classified = materialize(
        names.join(_classify_by_same_article(label_totals), "product_name", "left")
        .join(_classify_by_typo(names), "product_name", "left")
        .withColumns(
            {"category": F.coalesce(*rules, F.lit(OTHER_CATEGORY)), "basis": basis}
        )
        .select("category", "product_name", "basis", "n_lines", "gross"),
        "categories",
    )
    category_totals = classified.groupBy("category").agg(
        money.total("gross").alias("category_gross")
    )
    return join_summary(classified, category_totals, ["category"])


def _classify_by_keyword(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Classify each name by its leftmost lexicon match, breaking ties by the longest phrase.

    The leftmost match is used because French puts the noun first.
    """
    ngrams = (
        names.select("product_name", _tokenize("product_name").alias("words"))
        .select("*", F.posexplode("words").alias("start", "word"))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(MAX_PHRASE_WORDS))))
        .filter(F.expr("start + length <= size(words)"))
        .withColumn(
            "spelled", F.array_join(F.slice("words", F.col("start") + 1, "length"), " ")
        )
        .withColumn("plain", F.translate("spelled", _ACCENTED, _PLAIN))
        .withColumn("phrase", F.explode(F.array("spelled", "plain")))
    )
    keywords = lexicon.select(
        F.array_join(_tokenize("phrase"), " ").alias("phrase"), "category"
    )
    best_category = F.min(F.struct("start", -F.col("length"), "category"))[
        "category"
    ].alias("keyword")
    return ngrams.join(keywords, "phrase").groupBy("product_name").agg(best_category)


def _tokenize(column: str) -> Column:
    """Split into lower-case words, stripping a plural s and combining accents except in é."""
    text = F.replace(F.lower(column), F.lit("e\u0301"), F.lit("é"))
    singular = F.regexp_replace(
        F.replace(text, F.lit("œ"), F.lit("oe")), r"\p{M}|s(?!\p{L})", ""
    )
    return F.regexp_extract_all(singular, F.lit(r"(\p{L}+)"))


def _classify_by_same_article(label_totals: DataFrame) -> DataFrame:
    article_categories = _weighted_category_vote(
        label_totals.filter(F.col("article_id").isNotNull()), ARTICLE_KEY
    )
    unclassified = label_totals.filter(
        F.col("keyword").isNull() & (F.col("product_name") != "")
    )
    candidates = join_summary(
        unclassified.drop("keyword"), article_categories, ARTICLE_KEY
    )
    return _weighted_category_vote(candidates, ["product_name"]).withColumnRenamed(
        "keyword", "same_article"
    )


def _classify_by_typo(names: DataFrame) -> DataFrame:
    eligible_names = names.filter(F.length("product_name") >= MIN_TYPO_LENGTH)
    pairs = find_one_edit_pairs(
        eligible_names, "product_name", side=F.col("keyword").isNull()
    )
    pair_directions = F.array(
        F.struct("a.product_name", "b.keyword", "b.n_lines"),
        F.struct("b.product_name", "a.keyword", "a.n_lines"),
    )
    candidates = pairs.select(F.inline(pair_directions))
    return _weighted_category_vote(candidates, ["product_name"]).withColumnRenamed(
        "keyword", "typo"
    )


def _weighted_category_vote(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``keyword`` category with the highest total line count in each group."""
    return (
        candidates.filter(F.col("keyword").isNotNull())
        .groupBy(*keys, "keyword")
        .agg(F.sum("n_lines").alias("votes"))
        .groupBy(*keys)
        .agg(F.max(F.struct("votes", "keyword"))["keyword"].alias("keyword"))
    )
