"""Read the tills' INI configuration files into settings tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each column to its INI section and key.
SETTINGS = {
    "device_id": ("api", "device_id"),
    "tva": ("query", "tva"),
    "date_col": ("query", "date_col"),
    "schedule_time": ("schedule", "time"),
    "api_url": ("api", "url"),
    "api_key": ("api", "api_key"),
    "heartbeat": ("status", "heartbeat"),
}
UPLOAD_SETTINGS = {
    "field": ("api", "field"),
    "output": ("query", "output"),
    "timeout": ("api", "timeout"),
}
CONNECTION_DETAILS = {
    key: ("mysql", key) for key in ("host", "port", "user", "password", "database")
}


def read_config_files(
    spark: SparkSession, path: str, settings: Mapping[str, tuple[str, str]] = SETTINGS
) -> DataFrame:
    """Return one row per file with the unparsed ``settings`` values, or null where missing.

    The default settings produce the ``devices`` table. A missing or empty ``device_id`` falls back
    to the file name without its extension. Duplicate device IDs raise ``ValueError``, since the
    till's lines would be exported twice.
    """
    ini_keys = {"device_id": SETTINGS["device_id"], **settings}
    raw_settings = {
        column: _extract_setting(F.col("value"), *ini_key)
        for column, ini_key in ini_keys.items()
    }
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    raw_settings["device_id"] = F.coalesce(
        F.nullif(raw_settings["device_id"], F.lit("")),
        F.regexp_replace(file_name, r"\.[^.]*\z", ""),
    )
    files_df = spark.read.text(path, wholetext=True)
    devices_df = files_df.select(
        *(value.alias(column) for column, value in raw_settings.items())
    )
    if duplicate := devices_df.groupBy("device_id").count().filter("count > 1").first():
        raise ValueError(f"several files configure the till {duplicate.device_id!r}")
    return devices_df


def _extract_setting(text: Column, section: str, key: str) -> Column:
    section_body = F.regexp_extract(text, rf"(?ms)^\[{section}\](.*?)(?=^\[|\z)", 1)
    return F.get(
        F.regexp_extract_all(
            section_body, F.lit(rf"(?im)^\h*{key}\h*[=:]\h*(.*?)\h*$")
        ),
        0,
    )
