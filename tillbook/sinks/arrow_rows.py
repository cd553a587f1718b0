"""Row-wise ``mapInArrow`` helpers for steps where each row is a whole file, not a single sale."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 512


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Columns missing from its output are null."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            func(row for batch in batches for row in batch.to_pylist()), schema
        )

    return df.mapInArrow(map_batches, schema)


def to_batches(rows: Iterable[dict], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches, holding only one batch in memory at a time."""
    rows = iter(rows)
    arrow_schema = to_arrow_schema(schema)
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)
