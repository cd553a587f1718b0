"""Export entry points: single day, intraday sync, scheduled run, backfill and resume."""

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import clock, outcomes
from tillbook.operators import work_lists
from tillbook.operators.runs import deduplicate_runs
from tillbook.operators.settings import NO_OVERRIDES, Overrides, resolve_settings
from tillbook.parameters import (
    DEFAULT_BACKFILL_DAYS,
    DateLike,
    TimestampLike,
    as_moment,
)
from tillbook.schemas import EXPORT_DAY_KEY, TIMESTAMP_NTZ
from tillbook.sinks.day_files import describe_failed_writes
from tillbook.sinks.delivery import Courier, Delivery
from tillbook.sinks.outbox import Outbox
from tillbook.sources.tables import SchemaMismatch, Tables
from tillbook.storage.folders import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Exporter:
    """Exports and uploads daily sales files for all registered tills.

    Every method continues after failures and returns a ``Delivery``; call its
    ``raise_for_failures`` to raise if any occurred. If the sales tables cannot be read, every
    requested day is recorded as a failed export. Resending a day still leaves one file per till.
    """

    tables: Tables
    outbox: Outbox
    courier: Courier
    overrides: Overrides = NO_OVERRIDES

    def export_day(self, day: DateLike) -> Delivery:
        """Export the given day on demand."""
        return self._deliver(work_lists.for_day(self._settings(), day), outcomes.SYNC)

    def sync(self, as_of: TimestampLike) -> Delivery:
        """Export the sales from the start of the day up to ``as_of``."""
        work_list = work_lists.for_day(self._settings(), as_moment(as_of).date())
        return self._deliver(work_list, outcomes.SYNC, until=as_of)

    def scheduled(self, run_date: DateLike) -> Delivery:
        """Run the daily export for the full business day selected by each till's schedule."""
        work_list = work_lists.for_schedule(self._settings(), run_date)
        return self._deliver(work_list, outcomes.SCHEDULED, passed_on="fire_at")

    def due(self, as_of: TimestampLike) -> Delivery:
        """Run each till's latest daily export due by ``as_of``, unless it was already attempted.

        When called every few minutes, this exports each till once a day at its scheduled time.
        Failed runs count as attempted; use ``resume`` to retry them.
        """
        # The earliest relevant date is the one exported by yesterday morning's run.
        is_recent = F.col("export_date") >= F.date_sub(
            clock.day_literal(as_moment(as_of).date()), 2
        )
        attempted_runs = self.outbox.runs().filter(
            is_recent & (F.col("kind") == outcomes.SCHEDULED)
        )
        pending_runs = work_lists.for_last_due_run(self._settings(), as_of).join(
            attempted_runs, EXPORT_DAY_KEY, "anti"
        )
        work_list = self._fixed(pending_runs.select(*EXPORT_DAY_KEY, "fire_at"))
        return self._deliver(work_list, outcomes.SCHEDULED, passed_on="fire_at")

    def backfill(
        self, as_of: DateLike, n_days: int = DEFAULT_BACKFILL_DAYS
    ) -> Delivery:
        """Export each of the ``n_days`` before ``as_of``, including days already delivered."""
        work_list = work_lists.for_backfill(self._settings(), as_of, n_days)
        return self._deliver(work_list, outcomes.RECONCILE)

    def resume(self, as_of: DateLike, n_days: int = DEFAULT_BACKFILL_DAYS) -> Delivery:
        """Export only the undelivered days among the ``n_days`` before ``as_of``.

        Considers the tills' own runs up to the start of ``as_of`` and all of this outbox's runs,
        so a rerun continues where the previous one stopped.
        """
        cutoff = clock.day_literal(as_of).cast(TIMESTAMP_NTZ)
        runs = self.tables.runs.filter(F.col("ts") < cutoff).unionByName(
            self.outbox.runs()
        )
        delivery_status = (
            deduplicate_runs(runs, "export_date", outcomes.is_ok().alias("is_ok"))
            .groupBy(*EXPORT_DAY_KEY)
            .agg(
                F.bool_or("is_ok").alias("delivered"),
                F.count("*").alias("failed_attempts"),
            )
        )
        undelivered = (
            work_lists.for_backfill(
                self.tables.devices.select("device_id"), as_of, n_days
            )
            .join(delivery_status, EXPORT_DAY_KEY, "left")
            .fillna({"delivered": False, "failed_attempts": 0})
            .filter(~F.col("delivered"))
        )
        work_list = self._fixed(undelivered)
        return self._deliver(work_list, outcomes.RECONCILE, passed_on="failed_attempts")

    def _settings(self) -> DataFrame:
        return resolve_settings(self.tables.devices, self.overrides)

    def _fixed(self, days: DataFrame) -> DataFrame:
        """Build a work list, materializing ``days`` because sending updates the run log they come from."""
        return materialize(days, "work").join(self._settings(), "device_id")

    def _deliver(
        self,
        work_list: DataFrame,
        kind: str,
        until: TimestampLike | None = None,
        passed_on: str | None = None,
    ) -> Delivery:
        try:
            files = self.outbox.export(self.tables, work_list, until)
        except (PySparkException, Py4JJavaError, SchemaMismatch) as exc:
            log.exception("The export failed for all tills")
            cause = getattr(exc, "java_exception", exc)
            files = describe_failed_writes(work_list, str(cause).partition("\n")[0])
        delivery = self.outbox.send(
            work_list.withColumn("kind", F.lit(kind)), files, self.courier
        )
        if passed_on is None:
            return delivery
        return Delivery(
            delivery.attempts.join(
                work_list.select(*EXPORT_DAY_KEY, passed_on), EXPORT_DAY_KEY
            )
        )
