"""Test large-scale query plans on small datasets by lowering Spark's size thresholds."""

import pytest
from pyspark.sql import functions as F
from tests.support import configured, get_physical_plan, tables
from tillbook.catalog import discover_jobs
from tillbook.operators import joins, ordered, sales
from tillbook.parameters import Period
from tillbook.sources.tables import Tables

JOBS = discover_jobs()

JOBS_WITH_JOINS = """
    daily_sales export_day_files reconcile_backfill sales_history_table export_order snapshot_load
    join_ticket_lines changed_days_reexport ticket_updates_merge dropped_line_audit vat_return
    sales_after_schedule refund_matching price_outliers price_benchmark top_articles
    sale_join_stream hourly_revenue_stream
""".split()


@pytest.fixture(scope="module", autouse=True)
def nothing_is_small(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def tiny_hot_keys(spark):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    with configured(spark, skew_settings):
        yield


@pytest.fixture
def lopsided(spark):
    """Return a skewed, single-partition DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    return spark.range(0, 60_000, numPartitions=1).select(key.alias("key"))


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("tiny_hot_keys")
def test_skewed_ticket_is_split_across_partitions(spark):
    inputs = tables(
        spark, tickets=[{"id": ticket_id} for ticket_id in range(900)], lines=[{}]
    )
    ids_df = spark.range(0, 60_000, numPartitions=8)
    lines_df = ids_df.join(F.broadcast(inputs.lines)).withColumns(
        {
            "mvm_caisse_id": F.expr("if(id % 3 = 0, 0, id % 900)"),
            "article_id": F.xxhash64("id"),
        }
    )
    joined_df = sales.valid_lines(inputs.tickets, lines_df).withColumn(
        "task", F.spark_partition_id()
    )

    partition_sizes = (
        joined_df.select("task", "article_id").toPandas().task.value_counts()
    )
    assert partition_sizes.sum() == 60_000 and partition_sizes.max() < 10_000


def test_sort_spreads_duplicate_keys_across_range_partitions(lopsided):
    assert (
        max_partition_fraction(ordered.sort_with_range_partitioning(lopsided, ["key"]))
        < 0.25
    )


@pytest.mark.parametrize(
    "name",
    "daily_sales reconcile_backfill export_order top_articles price_outliers "
    "cashier_fraud_ranking".split(),
)
def test_job_reads_lines_table_only_once(spark, small_fleet, name):
    inputs = Tables(spark, small_fleet)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = inputs.lines.mapInArrow(count_rows, inputs.lines.schema)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        JOBS[name](spark, inputs.using(lines=lines_df)).collect()
    assert rows_read.value == inputs.lines.count()


def test_join_summary_allows_skew_join_optimization(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "if(id % 3 = 0, sha2(string(id), 512), '') AS text",
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, skew_settings):
        plan = get_physical_plan(
            joins.join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )
    assert "skew=true" in plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_fleet):
    inputs = Tables(spark, small_fleet)
    totals_df = sales.compute_daily_totals(
        sales.filter_by_period(inputs.tickets, Period.of("2024-01-15")), inputs.lines
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(totals_df)

    assert "GreaterThanOrEqual(date_creation,2024-01-15T00:00)" in plan
    assert plan.count("Or(IsNull(is_annule),EqualTo(is_annule,0))") == 2
    assert "libelle" not in plan


@pytest.mark.parametrize("name", ["top_articles", "price_benchmark", "revenue_trend"])
def test_tickets_and_lines_are_each_scanned_once(spark, small_fleet, name):
    assert get_physical_plan(JOBS[name](spark, small_fleet)).count("FileScan") == 2


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_fleet):
    assert "row_number(), 11, Partial" in get_physical_plan(
        JOBS["top_articles"](spark, small_fleet)
    )
