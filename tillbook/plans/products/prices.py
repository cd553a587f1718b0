"""Selling prices, derived from valid lines with a positive amount and quantity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock, labels, money
from tillbook.operators import sales
from tillbook.operators.joins import join_summary
from tillbook.operators.medians import compute_distribution, compute_medians
from tillbook.schemas import ARTICLE_KEY, LONG, TICKET_KEY
from tillbook.sources.tables import Source, Tables, open_tables


def price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each article's price history as validity intervals.

    The daily price is the mode over that day's lines, with ties going to the highest price, so
    discounts and data entry errors rarely start an interval. Days without sales do not end one.
    """
    tables = open_tables(spark, source)
    article_window = Window.partitionBy(*ARTICLE_KEY).orderBy("valid_from")
    daily_prices = (
        sales.valid_lines(tables.tickets, _get_priced_article_lines(tables))
        .groupBy(
            *ARTICLE_KEY, clock.to_day("sold_at").alias("valid_from"), "unit_price"
        )
        .count()
        .groupBy(*ARTICLE_KEY, "valid_from")
        .agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_price": F.lag("unit_price").over(article_window),
            "days_before": F.row_number().over(article_window) - 1,
            "n_days": F.count("*").over(Window.partitionBy(*ARTICLE_KEY)),
        }
    ).filter(~F.col("unit_price").eqNullSafe(F.col("previous_price")))
    end_day_index = F.coalesce(F.lead("days_before").over(article_window), "n_days")
    return price_changes.select(
        *ARTICLE_KEY,
        "valid_from",
        F.lead("valid_from").over(article_window).alias("valid_until"),
        "unit_price",
        "previous_price",
        (end_day_index - F.col("days_before")).cast(LONG).alias("selling_days"),
    )


def price_outliers(
    spark: SparkSession, source: Source, min_lines: int = 10, factor: int = 5
) -> DataFrame:
    """Return lines priced at least ``factor`` times above or below the article's median.

    These are likely data entry errors. Outliers are detected on the counts per distinct price and
    then joined back to their lines.
    """
    tables = open_tables(spark, source)
    lines = sales.get_priced_lines(sales.article_lines(tables.tickets, tables.lines))
    price = F.col("unit_price")
    median_price = F.col("median")
    outlier_prices = (
        compute_distribution(lines, ARTICLE_KEY, "unit_price")
        .filter((F.col("n_all") >= min_lines) & (median_price > 0))
        .filter((price >= median_price * factor) | (price * factor <= median_price))
        .select(*ARTICLE_KEY, price, median_price.alias("usual_price"))
    )
    return join_summary(lines, outlier_prices, [*ARTICLE_KEY, "unit_price"]).select(
        *TICKET_KEY,
        F.col("sold_at").alias("date_creation"),
        "article_id",
        "quantite",
        "mtt_total",
        "unit_price",
        "usual_price",
    )


def price_benchmark(
    spark: SparkSession, source: Source, min_tills: int = 3
) -> DataFrame:
    """Compare each till's median price per product name with the median across tills selling it."""
    tables = open_tables(spark, source)
    labelled_lines = sales.get_priced_lines(
        tables.lines.filter(~labels.is_blank(F.col("libelle")))
    )
    lines = sales.valid_lines(tables.tickets, labelled_lines).withColumn(
        "product_name", labels.product_name(F.col("libelle"))
    )
    till_prices = compute_medians(
        lines, ["product_name", "device_id"], "unit_price"
    ).select("product_name", "device_id", F.col("median").alias("till_price"))
    fleet_stats = compute_distribution(
        till_prices, ["product_name"], "till_price"
    ).filter(F.col("n_all") >= min_tills)
    return join_summary(
        till_prices, fleet_stats, ["product_name", "till_price"]
    ).select(
        "product_name",
        "device_id",
        "till_price",
        F.col("median").alias("fleet_price"),
        F.col("n_all").alias("n_tills"),
        F.col("n_below").alias("n_cheaper"),
        money.safe_divide(F.col("till_price"), F.col("median")).alias("price_ratio"),
    )


def _get_priced_article_lines(tables: Tables) -> DataFrame:
    return sales.get_priced_lines(tables.lines.filter(F.col("article_id").isNotNull()))
