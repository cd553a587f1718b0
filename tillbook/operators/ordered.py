"""Order-dependent operators for groups too large for one task.

A window partitioned by till would sort a whole chain's rows in a single task. These operators
split each group into *slices*: ranges of the sort key, such as a minute or a block of ticket
numbers. Rows are sorted only within their slice, and just one or two rows per slice are shuffled
again to resolve slice boundaries. The results match those of a plain window.

``slices`` are expressions that are non-decreasing in the sort order, listed finest first, each
nested in the next. Keys and slices must not be null, except in ``with_recent_previous``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.clock import duration, time_bucket
from tillbook.operators.joins import join_summary
from tillbook.operators.sizing import estimate_num_partitions
from tillbook.storage.folders import materialize

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

# Slice width in ``with_recent_previous``, as a multiple of the lookback. About one in this many
# rows is replicated into the next slice.
_LOOKBACKS_PER_SLICE = 16

# How finely ``with_row_number`` splits large groups, and how many rows it samples per boundary.
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


def integer_slices(number: Column) -> list[Column]:
    """Return slices for any 64-bit integer, dense or sparse, with under a million rows per level."""
    return [F.shiftright(number, bits) for bits in (14, 30, 46)]


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group as ``output_col``, sorting by the keys and that number.

    A group too large for one task is split at sampled boundaries, even among duplicate rows.
    Only those slices, a few per task, are counted up front, so the data is shuffled just once.
    """
    materialized_df = materialize(df.withColumn("_all", F.lit(0)), "unsorted", "zstd")
    group_keys = [*keys] or ["_all"]
    n_rows = materialized_df.count()
    num_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    # A row's position in the materialized files is stable across scans.
    tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    tiebreaker_df = materialized_df.withColumn("_tie", tiebreaker)
    sliced_df = _split_large_groups(
        tiebreaker_df, group_keys, order_by, n_rows, num_partitions * _SLICES_PER_TASK
    )
    slice_keys = [*group_keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(*_PRECEDING_ROWS_FRAME)
    )
    counts_df = (
        sliced_df.filter(F.col("_cuts").isNotNull()).groupBy(*slice_keys).count()
    )
    offsets_df = counts_df.select(
        *slice_keys, F.sum("count").over(preceding_window).alias("_shift")
    )
    return (
        sliced_df.select(*dict.fromkeys([*df.columns, *slice_keys]))
        .repartitionByRange(num_partitions, *slice_keys)
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
        )
        .join(F.broadcast(materialize(offsets_df, "shifts")), slice_keys, "left")
        .select(
            *df.columns,
            (F.col("_place") + F.coalesce("_shift", F.lit(0))).alias(output_col),
        )
    )


def _split_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: int,
    n_slices: int,
) -> DataFrame:
    """Add ``_cuts`` (slice boundaries, null for a small group) and the row's ``_slice`` index."""
    sample_interval = max(1, n_rows // (n_slices * _SAMPLES_PER_SLICE))
    sort_key = F.struct(*order_by, "_tie")
    boundaries_df = (
        df.filter(F.pmod("_tie", F.lit(sample_interval)) == 0)
        .select(*keys, sort_key.alias("_cut"))
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(F.col("_rank") % _SAMPLES_PER_SLICE == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
    )
    sliced_df = df.join(
        F.broadcast(materialize(boundaries_df, "cuts")), list(keys), "left"
    )
    sliced_df = sliced_df.withColumn("_slice", F.lit(0))
    slice_index = F.col("_slice")
    # Binary search over the slice boundaries.
    for stride in (1 << bit for bit in reversed(range((2 * n_slices).bit_length()))):
        reaches_boundary = F.get("_cuts", slice_index + (stride - 1)) <= sort_key
        sliced_df = sliced_df.withColumn(
            "_slice",
            F.when(reaches_boundary, slice_index + stride).otherwise(slice_index),
        )
    return sliced_df


def sort_with_range_partitioning(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally, spreading rows with equal sort keys across partitions to avoid skew.

    The input is materialized first. Otherwise, sampling the range boundaries would compute it
    twice, and the tiebreaker would not be deterministic across task retries.
    """
    materialized_df = materialize(df, "unsorted").withColumn(
        "_tie", F.monotonically_increasing_id()
    )
    return (
        materialized_df.repartitionByRange(*order_by, "_tie")
        .sortWithinPartitions(*order_by)
        .drop("_tie")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the prior row's ``value_cols``, null on a group's first row.

    ``order_by`` must be unique within a group.
    """
    resolved_dfs = []
    previous = F.lit(None)
    for level in [*([slice_] for slice_ in slices), []]:
        window = Window.partitionBy(*keys, *level).orderBy(*order_by)
        lagged = F.lag(F.struct(*value_cols)).over(window)
        is_boundary = lagged.isNull() | F.lead(F.lit(True)).over(window).isNull()
        df = df.withColumns(
            {
                "previous": F.coalesce(previous, lagged),
                "_edge": is_boundary & F.lit(bool(level)),
            }
        )
        resolved_dfs.append(df.filter(~F.col("_edge")))
        df = df.filter("_edge")
        previous = F.col("previous")
    return reduce(DataFrame.unionByName, resolved_dfs).drop("_edge")


def with_recent_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker_col: str,
    lookback_seconds: int,
) -> DataFrame:
    """Return the rows that follow their group's previous row within ``lookback_seconds``.

    Adds ``previous``, a struct of that row's ``time_col`` and ``tiebreaker_col``. Rows near the
    end of a slice are replicated into the next one, so a single shuffle is enough.
    """
    slice_seconds = max(1, lookback_seconds) * _LOOKBACKS_PER_SLICE
    current_slice = time_bucket(F.col(time_col), slice_seconds)
    end_slice = time_bucket(F.col(time_col) + duration(lookback_seconds), slice_seconds)
    window = Window.partitionBy(*keys, "_slice").orderBy(time_col, tiebreaker_col)
    return (
        df.withColumn("_slice", F.explode(F.sequence(current_slice, end_slice)))
        .withColumn("previous", F.lag(F.struct(time_col, tiebreaker_col)).over(window))
        .filter(F.col("_slice") == current_slice)
        .filter(
            F.col(time_col) - F.col("previous")[time_col] <= duration(lookback_seconds)
        )
        .drop("_slice")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slices: Sequence[Column],
    value: Column,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value`` among the preceding rows in the group."""
    levels = {
        f"_slice_{depth}": _make_non_nullable(slice_)
        for depth, slice_ in enumerate(slices)
    }
    sliced_df = df.withColumns({**levels, "_value": value})
    filled_df = _forward_fill(sliced_df, keys, order_by, list(levels), descending)
    return filled_df.select(*df.columns, F.col("_carried").alias(output_col))


def _forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    levels: list[str],
    descending: bool,
) -> DataFrame:
    direction, last_by = (F.desc, F.min_by) if descending else (F.asc, F.max_by)
    slice_keys = [*keys, *levels[:1]]
    window = Window.partitionBy(*slice_keys).orderBy(*map(direction, order_by))
    filled_df = df.withColumn(
        "_carried",
        F.last("_value", ignorenulls=True).over(
            window.rowsBetween(*_PRECEDING_ROWS_FRAME)
        ),
    )
    if not levels:
        return filled_df
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order_by))
    last_values_df = df.groupBy(*keys, *levels).agg(
        last_by("_value", sort_key).alias("_value")
    )
    prior_values_df = _forward_fill(
        last_values_df, keys, levels[:1], levels[1:], descending
    ).select(*slice_keys, F.col("_carried").alias("_inherited"))
    return filled_df.join(prior_values_df, slice_keys).withColumn(
        "_carried", F.coalesce("_carried", "_inherited")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    slices: Sequence[Column],
    forward: bool = False,
) -> DataFrame:
    """Add ``match`` to each left row: the right row with the same keys and the nearest ``on``.

    The match is the last row at or before it, or with ``forward`` the first at or after it; null
    if there is none. ``match`` is a struct of the right row's non-key columns, which also break
    ties between right rows. Both sides are reduced to one sequence of distinct ``on`` values, so
    there is no join fan-out and ties add no cost.
    """
    join_keys = [*keys, on]
    payload = F.struct(
        on, *(column for column in right.columns if column not in join_keys)
    )
    best_candidate = (F.min if forward else F.max)("_candidate")
    timeline_df = (
        left.select(*join_keys, F.lit(True).alias("_asked"))
        .unionByName(
            right.select(*join_keys, payload.alias("_candidate")),
            allowMissingColumns=True,
        )
        .groupBy(*join_keys)
        .agg(best_candidate.alias("_candidate"), F.bool_or("_asked").alias("_asked"))
    )
    filled_df = forward_fill(
        materialize(timeline_df, "points"),
        keys,
        [on],
        slices,
        F.col("_candidate"),
        "_nearest",
        forward,
    )
    match = F.coalesce("_candidate", "_nearest").alias("match")
    matched_df = join_summary(
        left, filled_df.filter("_asked").select(*join_keys, match), join_keys
    )
    return matched_df.select(*left.columns, "match")


def _make_non_nullable(slice_: Column) -> Column:
    """Coalesce to 0, or Spark null-filters just one side of a slice join, which prevents reuse."""
    return F.coalesce(slice_, F.lit(0))
