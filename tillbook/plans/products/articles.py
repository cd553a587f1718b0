"""Article catalogs, best-sellers and distinct product counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, labels, money
from tillbook.operators import sales
from tillbook.operators.ranking import top_n_with_total
from tillbook.schemas import ARTICLE_KEY, QUANTITY_TOTAL, STRING
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import resolve_output_folder
from tillbook.storage.table import publish

# 2**14 registers give a standard error of 0.8% using at most 16 kB per sketch.
HLL_PRECISION = 14


def article_catalog(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish and return each till's article catalog, derived from its sales, with current labels.

    Writes ``article_catalog``. Labels are compared exactly, and blank ones are not counted.
    """
    tables = open_tables(spark, source)
    label = F.when(~labels.is_blank(F.col("libelle")), F.col("libelle"))
    label_recency = F.when(F.col("label").isNotNull(), F.struct("last_sale", "label"))
    catalog = (
        sales.valid_lines(
            tables.tickets, tables.lines.filter(F.col("article_id").isNotNull())
        )
        .groupBy(*ARTICLE_KEY, label.alias("label"))
        .agg(
            F.min("sold_at").alias("first_sold"),
            F.max(F.struct("sold_at", "ticket_id")).alias("last_sale"),
            F.count("*").alias("n_lines"),
        )
        .groupBy(*ARTICLE_KEY)
        .agg(
            F.max(label_recency)["label"].alias("current_label"),
            F.count("label").alias("n_labels"),
            F.min("first_sold").alias("first_sold"),
            F.max("last_sale.sold_at").alias("last_sold"),
            F.sum("n_lines").alias("n_lines"),
        )
    )
    return publish(catalog, f"{resolve_output_folder(spark, output)}/article_catalog")


def top_articles(spark: SparkSession, source: Source, top_n: int = 10) -> DataFrame:
    """Return each till's top articles by revenue per month, with their revenue share."""
    tables = open_tables(spark, source)
    monthly_totals = (
        sales.valid_lines(
            tables.tickets, tables.lines.filter(F.col("article_id").isNotNull())
        )
        .groupBy(*ARTICLE_KEY, clock.month_start("sold_at").alias("sale_month"))
        .agg(
            money.total(money.gross_amount(F.col("mtt_total"))).alias("gross"),
            money.total("quantite", kind=QUANTITY_TOTAL).alias("quantity"),
            F.count("*").alias("n_lines"),
        )
    )
    ranked = top_n_with_total(
        monthly_totals, ["device_id", "sale_month"], "gross", "article_id", top_n
    )
    total = F.col("group_total")
    return ranked.select(
        "device_id",
        "sale_month",
        F.col("rank").alias("sales_rank"),
        "article_id",
        "gross",
        "quantity",
        "n_lines",
        F.when(total > 0, money.safe_divide(F.col("gross"), total)).alias(
            "gross_share"
        ),
    )


def approx_top_products(
    spark: SparkSession, source: Source, support_denominator: int = 100
) -> DataFrame:
    """Find product names on at least ``1 / support_denominator`` of a month's named lines, fleet-wide.

    Callers should treat the counts as close estimates, although they are currently exact: common
    names are partially aggregated before the shuffle, and at most ``support_denominator`` qualify.
    """
    tables = open_tables(spark, source)
    name_counts = (
        sales.valid_lines(
            tables.tickets, tables.lines.filter(~labels.is_blank(F.col("libelle")))
        )
        .groupBy(
            clock.month_start("sold_at").alias("sale_month"),
            labels.product_name(F.col("libelle")).alias("product_name"),
        )
        .agg(F.count("*").alias("n_lines"))
    )
    return (
        top_n_with_total(
            name_counts, ["sale_month"], "n_lines", "product_name", support_denominator
        )
        .filter(F.col("n_lines") * support_denominator >= F.col("group_total"))
        .select(
            "sale_month",
            "product_name",
            "n_lines",
            F.col("group_total").alias("month_lines"),
        )
    )


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct article and product name counts per day, per month and overall (``all``).

    Lines are aggregated into daily HyperLogLog sketches, which are merged for longer periods.
    """
    tables = open_tables(spark, source)
    sketch_inputs = {
        "n_articles": F.when(F.col("article_id").isNotNull(), F.xxhash64(*ARTICLE_KEY)),
        "n_names": labels.product_name(F.col("libelle")),
    }
    periods = F.array("day", F.substring("day", 1, len("YYYY-MM")), F.lit("all"))
    return (
        sales.valid_lines(tables.tickets, tables.lines)
        .groupBy(clock.to_day("sold_at").alias("day"))
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.hll_sketch_agg(value, HLL_PRECISION).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .withColumn("day", F.col("day").cast(STRING))
        .withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
