"""Helpers for building small test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import EXPORT_COLUMNS, INPUT_SCHEMAS
from tillbook.sources.tables import Tables
from tillbook.sql import build_reference_sql

HEADER = ",".join(EXPORT_COLUMNS) + "\r\n"

# Default column values for test rows. The API URL and key are placeholders.
DEFAULT_VALUES = {
    "tickets": {
        "id": 1,
        "date_creation": "2024-01-15 10:00:00",
        "user_id": 1,
        "is_annule": 0,
    },
    "lines": {
        "mvm_caisse_id": 1,
        "idx_element": 1,
        "article_id": 1,
        "libelle": "Café",
        "quantite": "1",
        "mtt_total": "11",
        "is_annule": 0,
    },
    "devices": {"api_url": "https://receiver.invalid/in", "api_key": "made-up-key"},
    "runs": {
        "kind": "sync",
        "export_date": "2024-01-15",
        "n_rows": 1,
        "http_status": 200,
    },
}
DEFAULT_VALUES["ticket_updates"] = DEFAULT_VALUES["tickets"]


def make_arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow input table from dicts. Timestamps, dates and decimals may be strings."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    filled_rows = (
        {"device_id": "a", **DEFAULT_VALUES.get(table_name, {}), **row} for row in rows
    )
    typed_rows = [
        {key: _coerce_value(v, schema.field(key).type) for key, v in row.items()}
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def _coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value


def make_dataframe(spark, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def tables(spark, **rows_by_table) -> Tables:
    """Build all input tables in memory. Unspecified tables are empty."""
    dfs = {
        name: make_dataframe(spark, name, rows_by_table.get(name, []))
        for name in INPUT_SCHEMAS
    }
    return Tables(spark, given=dfs)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables as Parquet files. Unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"pos_{name}.parquet",
        )
    return str(folder)


def append_parquet_files(folder: Path, **rows_by_table) -> str:
    """Append rows as a new Parquet file in each given table's directory, creating it if needed."""
    for name, new_rows in rows_by_table.items():
        (table_dir := folder / f"pos_{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, new_rows),
            table_dir / f"{len([*table_dir.iterdir()])}.parquet",
        )
    return str(folder)


def duck(folder: str):
    """Return a DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW pos_{name} AS FROM '{folder}/pos_{name}.parquet'"
        )
    return connection


def run_reference_sql(folder: str, name: str, query: str | None = None) -> list[tuple]:
    """Return the rows of the reference SQL ``name``, or of a query that uses it as a CTE."""
    statement = (
        f"WITH {name} AS ({build_reference_sql(name)}) {query or f'FROM {name}'}"
    )
    return duck(folder).sql(statement).fetchall()


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding floats to ten significant digits."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(value) if isinstance(value, list) else value


def get_physical_plan(result: DataFrame) -> str:
    """Execute the query and return its final physical plan, excluding the initial AQE plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def with_row_counter(df: DataFrame):
    """Return a pass-through DataFrame and an accumulator that counts rows on every read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def configured(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
