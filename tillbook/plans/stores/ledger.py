"""Delivery ledger: tracks whether and when each till's daily export reached the receiver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators.runs import last_successful_run_value
from tillbook.parameters import DateLike
from tillbook.plans import defaults
from tillbook.schemas import (
    DATE,
    EXPORT_DAY_KEY,
    BOOLEAN,
    INT,
    LONG,
    TIMESTAMP_NTZ,
    STRING,
    record,
)
from tillbook.sources.tables import Source, open_tables
from tillbook.storage.folders import resolve_output_folder
from tillbook.storage.table import Table

_LEDGER_ATTEMPTS_SCHEMA = record(
    run_id=LONG,
    device_id=STRING,
    export_date=DATE,
    ts=TIMESTAMP_NTZ,
    n_rows=LONG,
    http_status=INT,
)
_LEDGER_DAYS_SCHEMA = record(
    device_id=STRING,
    export_date=DATE,
    attempts=LONG,
    ok_attempts=LONG,
    first_ok_ts=TIMESTAMP_NTZ,
    delivered_rows=LONG,
    last_run_id=LONG,
    last_is_ok=BOOLEAN,
)


class DeliveryLedger:
    """Delivery status per till and day, stored in ``days``.

    ``attempts`` stores the runs already merged, so overlapping batches can be deduplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.days = Table(spark, f"{folder}/days", _LEDGER_DAYS_SCHEMA, EXPORT_DAY_KEY)
        self.attempts = Table(spark, f"{folder}/attempts", _LEDGER_ATTEMPTS_SCHEMA)

    def merge(self, runs: DataFrame) -> None:
        """Merge a batch of runs and recompute the affected days.

        Days are recomputed for every run in the batch, including those already stored, so a merge
        interrupted between its two writes can be completed by rerunning it.
        """
        batch = runs.select(*_LEDGER_ATTEMPTS_SCHEMA.names).distinct()
        self.attempts.append(
            batch.join(self.attempts.read(), ["device_id", "run_id"], "anti")
        )
        is_ok = outcomes.is_ok()
        self.days.upsert(
            self.attempts.read()
            .join(runs.select(*EXPORT_DAY_KEY).distinct(), EXPORT_DAY_KEY, "semi")
            .groupBy(*EXPORT_DAY_KEY)
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(is_ok).alias("ok_attempts"),
                F.min(F.when(is_ok, F.col("ts"))).alias("first_ok_ts"),
                last_successful_run_value("n_rows").alias("delivered_rows"),
                F.max(outcomes.run_order())["run_id"].alias("last_run_id"),
                F.max_by(is_ok, outcomes.run_order()).alias("last_is_ok"),
            )
        )


def delivery_ledger_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    second_load_from: DateLike = defaults.RUN_DATE,
    overlap_days: int = 7,
) -> DataFrame:
    """Build ``delivery_ledger`` from an initial and an incremental load of runs, and return it.

    The incremental load starts ``overlap_days`` before ``second_load_from`` to pick up
    late-arriving log rows.
    """
    runs = open_tables(spark, source).runs
    cutoff_date = clock.day_literal(second_load_from)
    ledger = DeliveryLedger(
        spark, f"{resolve_output_folder(spark, output)}/delivery_ledger"
    )
    ledger.merge(runs.filter(clock.to_day("ts") < cutoff_date))
    ledger.merge(
        runs.filter(clock.to_day("ts") >= F.date_sub(cutoff_date, overlap_days))
    )
    return ledger.days.read()
