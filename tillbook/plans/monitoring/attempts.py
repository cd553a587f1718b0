"""Reports based only on the run log. Duplicate log rows are counted once in every report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions import clock, money, outcomes
from tillbook.operators.joins import join_summary
from tillbook.operators.ordered import forward_fill
from tillbook.operators.runs import deduplicate_runs, minute_slices
from tillbook.parameters import TimestampLike, Period
from tillbook.plans import defaults
from tillbook.schemas import LONG
from tillbook.sources.tables import Source, open_tables


def run_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every attempt with its outcome and the result message shown to operators."""
    return deduplicate_runs(
        open_tables(spark, source).runs,
        outcomes.outcome().alias("outcome"),
        outcomes.is_ok().alias("is_ok"),
        outcomes.result_text().alias("result"),
    ).drop("ts")


def reconcile_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Build a backfill report per till and run date: totals, then one line per export date.

    If an export date was retried on the same run date, only its latest attempt counts.
    """
    backfills = open_tables(spark, source).runs.filter(
        F.col("kind") == outcomes.RECONCILE
    )
    last_attempt = F.max_by(
        F.struct("n_rows", "http_status", "error"), outcomes.run_order()
    )
    return (
        backfills.groupBy(
            "device_id", clock.to_day("ts").alias("run_date"), "export_date"
        )
        .agg(last_attempt.alias("last"))
        .select("device_id", "run_date", "export_date", "last.*")
        .groupBy("device_id", "run_date")
        .agg(
            F.count_if(outcomes.is_ok()).alias("days_ok"),
            F.count_if(~outcomes.is_ok()).alias("days_failed"),
            F.bool_and(outcomes.is_ok()).alias("succeeded"),
            outcomes.backfill_report().alias("report"),
        )
    )


def device_last_run(
    spark: SparkSession, source: Source, as_of: TimestampLike = defaults.LAST_RUN_AS_OF
) -> DataFrame:
    """Return each registered till's last run, last success and later failures before ``as_of``."""
    tables = open_tables(spark, source)
    runs = tables.runs.filter(F.col("ts") < clock.timestamp_literal(as_of))
    run_struct = F.struct(
        "ts", "run_id", "kind", "export_date", "n_rows", "http_status", "error"
    )
    last_runs = runs.groupBy("device_id").agg(F.max(run_struct).alias("last"))
    last_successes = (
        runs.filter(outcomes.is_ok())
        .groupBy("device_id")
        .agg(
            F.max(outcomes.run_order()).alias("last_ok"),
            F.max("export_date").alias("newest_delivered_day"),
        )
    )
    failure_counts = (
        join_summary(
            runs.filter(~outcomes.is_ok()), last_successes, ["device_id"], "left"
        )
        .filter(F.col("last_ok").isNull() | (outcomes.run_order() > F.col("last_ok")))
        .groupBy("device_id")
        .agg(F.count_distinct("run_id").alias("failures"))
    )
    return (
        tables.devices.select("device_id")
        .join(last_runs.select("device_id", "last.*"), "device_id", "left")
        .join(last_successes, "device_id", "left")
        .join(failure_counts, "device_id", "left")
        .select(
            "device_id",
            F.coalesce(outcomes.last_run_text(), F.lit(outcomes.NEVER)).alias(
                "last_run"
            ),
            F.col("ts").alias("last_run_ts"),
            F.col("last_ok.ts").alias("last_ok_ts"),
            "newest_delivered_day",
            F.coalesce("failures", F.lit(0)).alias("failures_since_ok"),
        )
    )


def schedule_adherence(
    spark: SparkSession, source: Source, period: Period = defaults.QUARTER
) -> DataFrame:
    """Count the days with one, several or no scheduled runs for each registered till.

    ``longest_miss`` is the longest streak of days without a run; ties go to the earliest streak.
    """
    tables = open_tables(spark, source)
    scheduled_runs = tables.runs.filter(
        (F.col("kind") == outcomes.SCHEDULED) & clock.is_in_days(F.col("ts"), period)
    )
    daily_runs = scheduled_runs.groupBy(
        "device_id", clock.to_day("ts").alias("day")
    ).agg(F.count_distinct("run_id").alias("n_runs"))
    # Gaps are measured between rows, so add a sentinel row per till on the day before the period.
    day_before_start = F.date_sub(clock.day_literal(period.first), 1)
    day_after_end = F.date_add(clock.day_literal(period.last), 1)
    sentinels = tables.devices.select(
        "device_id", day_before_start.alias("day"), F.lit(0).alias("n_runs")
    )
    by_day = Window.partitionBy("device_id").orderBy("day")
    next_run_day = F.coalesce(F.lead("day").over(by_day), day_after_end)
    missed, n_runs = F.col("missed"), F.col("n_runs")
    longest_first = F.when(missed > 0, F.struct(-missed, "day"))
    return (
        daily_runs.unionByName(sentinels)
        .withColumn("missed", (F.datediff(next_run_day, "day") - 1).cast(LONG))
        .groupBy("device_id")
        .agg(
            F.count_if(n_runs == 1).alias("days_once"),
            F.count_if(n_runs > 1).alias("days_repeated"),
            F.sum(missed).alias("days_missed"),
            F.max(missed).alias("longest_miss"),
            F.min_by(F.date_add("day", 1), longest_first).alias("longest_miss_from"),
            F.bool_or(n_runs == 0).alias("registered"),
        )
        .filter("registered")
        .drop("registered")
    )


def delivery_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the fleet's attempts by day and kind, with counts per failure stage."""
    runs = deduplicate_runs(
        open_tables(spark, source).runs, "kind", "n_rows", "http_status"
    )
    outcome_names = (
        outcomes.OK,
        outcomes.EXPORT_FAILED,
        outcomes.UPLOAD_ERROR,
        outcomes.REJECTED,
    )
    per_till = runs.groupBy(
        clock.to_day("ts").alias("run_date"), "kind", "device_id"
    ).agg(
        F.count("*").alias("attempts"),
        *(
            F.count_if(outcomes.outcome() == name).alias(f"n_{name}")
            for name in outcome_names
        ),
        money.total("n_rows", outcomes.is_ok(), LONG).alias("rows_delivered"),
    )
    return per_till.groupBy("run_date", "kind").agg(
        F.sum("attempts").alias("attempts"),
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in outcome_names),
        money.safe_divide(F.sum("n_ok"), F.sum("attempts")).alias("ok_share"),
        F.count("*").alias("n_tills"),
        F.count_if(F.col("n_ok") < F.col("attempts")).alias("n_tills_failing"),
        F.sum("rows_delivered").alias("rows_delivered"),
    )


def failure_streaks(
    spark: SparkSession, source: Source, min_runs: int = 3
) -> DataFrame:
    """Find each till's streaks of at least ``min_runs`` consecutive failures, with recovery times."""
    is_ok, is_failed = F.col("is_ok"), ~F.col("is_ok")
    runs = deduplicate_runs(
        open_tables(spark, source).runs, "export_date", outcomes.is_ok().alias("is_ok")
    )
    # Group by the previous successful run, which a streak shares with the success that ends it.
    ok_run_id = F.when(is_ok, F.col("run_id"))
    filled_runs = forward_fill(
        runs, ["device_id"], ["ts", "run_id"], minute_slices(), ok_run_id, "after_run"
    )
    return (
        filled_runs.groupBy("device_id", "after_run")
        .agg(
            F.min(outcomes.run_order())["run_id"].alias("first_run_id"),
            F.min("ts").alias("started_at"),
            F.max(F.when(is_failed, F.col("ts"))).alias("last_failed_at"),
            F.count_if(is_failed).alias("n_runs"),
            F.count_distinct(F.when(is_failed, F.col("export_date"))).alias("n_days"),
            F.max(F.when(is_ok, F.col("ts"))).alias("recovered_at"),
        )
        .filter(F.col("n_runs") >= max(1, min_runs))
        .drop("after_run")
    )


def failure_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Group failed runs by cause: the HTTP status, or the error's first line with numbers masked."""
    first_line = F.regexp_extract(F.coalesce("error", F.lit("")), r"\A[^\r\n]*+", 0)
    cause = F.when(
        outcomes.outcome() == outcomes.REJECTED,
        F.format_string("http %s", "http_status"),
    ).otherwise(F.regexp_replace(first_line, "[0-9]+", "#"))
    failed_runs = open_tables(spark, source).runs.filter(~outcomes.is_ok())
    return (
        deduplicate_runs(
            failed_runs, outcomes.outcome().alias("outcome"), cause.alias("cause")
        )
        .groupBy("outcome", "cause")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_distinct("device_id").alias("n_tills"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("run_id").alias("example_run_id"),
        )
    )
