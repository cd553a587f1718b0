"""Parse and validate raw till settings to resolve their effective values."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import parameters
from tillbook.functions.labels import is_blank
from tillbook.functions.money import rate_literal
from tillbook.functions.schedule import can_trigger
from tillbook.parameters import RateLike
from tillbook.schemas import INT, RATE


@dataclass(frozen=True)
class Overrides:
    """Job-level overrides for every till's settings; ``None`` keeps the till's own value."""

    vat_rate: RateLike | None = None
    date_column: str | None = None
    api_url: str | None = None

    def columns(self) -> dict[str, Column]:
        """Return the validated overrides, keyed by ``resolve_settings`` output column."""
        columns = {}
        if self.vat_rate is not None:
            columns["vat_rate"] = rate_literal(self.vat_rate)
        if self.date_column is not None:
            columns["date_column"] = F.lit(parameters.as_date_column(self.date_column))
        if self.api_url is not None:
            columns["api_url"] = _normalize_url(F.lit(self.api_url))
        return columns


NO_OVERRIDES = Overrides()


def resolve_settings(
    devices: DataFrame, overrides: Overrides = NO_OVERRIDES
) -> DataFrame:
    """Return one row per till with its effective settings and validation ``problems``.

    An invalid ``vat_rate``, ``date_column`` or ``api_url`` becomes null and fails the till's export
    or upload. An invalid ``heartbeat_seconds`` also becomes null, as it stops the till's own
    service. An invalid ``schedule`` falls back to the default, while ``typed_schedule`` keeps the
    raw value for the status record.
    """
    return devices.select("device_id", *_effective_columns(overrides))


@cache
def _effective_columns(overrides: Overrides) -> tuple[Column, ...]:
    """Build the effective settings columns.

    Cached because every micro-batch needs them and each expression requires a JVM call.
    """
    raw_vat_rate = _setting_or_default("tva", parameters.DEFAULT_VAT_RATE)
    raw_date_column = _setting_or_default("date_col", parameters.DEFAULT_DATE_COLUMN)
    raw_schedule = _setting_or_default("schedule_time", parameters.DEFAULT_SCHEDULE)
    raw_heartbeat = _setting_or_default(
        "heartbeat", parameters.DEFAULT_HEARTBEAT_SECONDS
    )

    vat_rate = _null_unless_matches(raw_vat_rate, parameters.RATE_PATTERN).cast(RATE)
    date_column = F.when(
        raw_date_column.isin(*parameters.DATE_COLUMNS), raw_date_column
    )
    valid_schedule = _null_unless_matches(raw_schedule, "[0-9]{2}:[0-9]{2}")
    schedule = F.coalesce(valid_schedule, F.lit(parameters.DEFAULT_SCHEDULE))
    valid_heartbeat = _null_unless_matches(raw_heartbeat, "[+-]?[0-9]{1,9}").cast(INT)
    min_heartbeat = parameters.MIN_HEARTBEAT_SECONDS
    heartbeat_seconds = F.when(
        valid_heartbeat < min_heartbeat, min_heartbeat
    ).otherwise(valid_heartbeat)
    api_url = _normalize_url(F.col("api_url"))
    checks = {
        "api_url": api_url.isNull(),
        "date_col": date_column.isNull(),
        "heartbeat": valid_heartbeat.isNull(),
        "never_fires": valid_heartbeat.isNull() | ~can_trigger(schedule),
        "schedule_time": valid_schedule.isNull(),
        "tva": vat_rate.isNull(),
    }
    values = {
        "vat_rate": vat_rate,
        "date_column": date_column,
        "schedule": schedule,
        "typed_schedule": raw_schedule,
        "heartbeat_seconds": heartbeat_seconds,
        "api_url": api_url,
        "api_key": F.when(~is_blank(F.col("api_key")), F.trim("api_key")),
        "problems": F.concat_ws(
            ",", *(F.when(failed, name) for name, failed in checks.items())
        ),
        **overrides.columns(),
    }
    return tuple(value.alias(name) for name, value in values.items())


def can_export() -> Column:
    """Check that a till has the effective settings required to compute its export."""
    return F.col("vat_rate").isNotNull() & F.col("date_column").isNotNull()


def upload_form_columns(
    default_field: Column, default_file_name: Column, default_timeout: Column
) -> list[Column]:
    """Return the row's ``field``, ``output`` basename and ``timeout``, or the defaults where null.

    A timeout that is not a positive integer becomes null.
    """
    timeout_seconds = _null_unless_matches(
        F.trim("timeout"), r"\+?0*[1-9][0-9]{0,8}"
    ).cast(INT)
    return [
        F.coalesce("field", default_field),
        F.coalesce(F.substring_index("output", "/", -1), default_file_name),
        F.when(F.col("timeout").isNull(), default_timeout).otherwise(timeout_seconds),
    ]


def _setting_or_default(setting: str, default: object) -> Column:
    return F.coalesce(F.trim(setting), F.lit(str(default)))


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def _normalize_url(raw_url: Column) -> Column:
    return F.when(~F.trim(raw_url).isin("", parameters.PLACEHOLDER), F.trim(raw_url))
