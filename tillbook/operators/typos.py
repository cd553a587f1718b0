"""Find pairs of names at edit distance 1 without a cross join.

Two names differ by a substitution if deleting the same position makes them equal, and by an
insertion if a deletion turns the longer into the shorter. Both are equi-joins on hashes. Apart
from hash collisions, which a final check removes, every joined row is a distinct result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.storage.folders import materialize

# An odd base is invertible modulo 2**64, so the polynomial hash terms after a deleted position
# can be shifted down by one.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)

# ``deleted`` is the 1-based position of the deletion, or 0 for the original name.
_VARIANTS_SCHEMA = (
    "id binary, side boolean, deleted long, hash long, starts_run boolean"
)


def find_one_edit_pairs(
    df: DataFrame, name_col: str, side: Column | None = None
) -> DataFrame:
    """Return pairs of rows, as structs ``a`` and ``b``, whose distinct names are one edit apart.

    An edit inserts, deletes or replaces one code point. ``a`` has the name that sorts first. The
    cost is linear in the length of the names. ``df`` is read more than once. If the predicate
    ``side`` is given, each pair has one row that satisfies it and one that does not.
    """
    name = F.col("row")[name_col]
    other_name = F.col("other")[name_col]
    keyed_df = df.select(
        F.unhex(F.md5(name_col)).alias("id"), F.struct("*").alias("row")
    )
    tagged_df = df.select(
        F.unhex(F.md5(name_col)), name_col, F.lit(True) if side is None else side
    )
    variants_df = materialize(
        tagged_df.toDF("id", "name", "side").mapInArrow(
            _generate_deletion_variants, _VARIANTS_SCHEMA
        ),
        "variants",
    )
    if side is None:
        candidates_df = _candidates(variants_df, variants_df)
    else:
        left_df = variants_df.filter("side")
        right_df = variants_df.filter("NOT side")
        candidates_df = _candidates(left_df, right_df).union(
            _candidates(right_df, left_df)
        )
    return (
        candidates_df.join(keyed_df, "id")
        .join(keyed_df.toDF("other_id", "other"), "other_id")
        .filter(
            _delete_char_at(name, "deleted")
            == _delete_char_at(other_name, "other_deleted")
        )
        .select(
            F.when(name < other_name, F.col("row"))
            .otherwise(F.col("other"))
            .alias("a"),
            F.when(name < other_name, F.col("other"))
            .otherwise(F.col("row"))
            .alias("b"),
        )
    )


def _candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    deletions_df = left.filter(F.col("deleted") > 0)
    right = right.select("id", "deleted", "hash").toDF(
        "other_id", "other_deleted", "hash"
    )
    substitutions_df = deletions_df.join(right, "hash").filter(
        (F.col("deleted") == F.col("other_deleted")) & (F.col("id") < F.col("other_id"))
    )
    # Deleting any character in a run of repeats gives the same name, so keep only the first.
    insertions_df = deletions_df.filter("starts_run").join(
        right.filter("other_deleted = 0"), "hash"
    )
    return substitutions_df.unionByName(insertions_df)


def _delete_char_at(name: Column, position_col: str) -> Column:
    shortened = F.overlay(name, F.lit(""), F.col(position_col).cast("int"), 1)
    return F.when(F.col(position_col) > 0, shortened).otherwise(name)


def _generate_deletion_variants(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded_names = [
            np.frombuffer(n.encode("utf-32-le"), "<u4")
            for n in batch["name"].to_pylist()
        ]
        variant_counts = [len(name) + 1 for name in encoded_names]
        row_indices = np.repeat(np.arange(len(encoded_names)), variant_counts)
        yield pa.record_batch(
            {
                "id": batch["id"].take(row_indices),
                "side": batch["side"].take(row_indices),
                "deleted": np.concatenate(
                    [np.arange(count) for count in variant_counts]
                ),
                "hash": np.concatenate([_hashes(name) for name in encoded_names]),
                "starts_run": np.concatenate(
                    [np.diff(n, prepend=[-1, -1]) != 0 for n in encoded_names]
                ),
            }
        )


def _hashes(code_points: np.ndarray) -> np.ndarray:
    """Return the hash of a name, followed by its hash with each code point deleted in turn."""
    terms = (code_points.astype(np.uint64) + 1) * np.cumprod(
        np.full(len(code_points), _HASH_BASE, np.uint64)
    )
    prefix_sums = np.cumsum(terms)
    full_hash = terms.sum(keepdims=True)
    deletion_hashes = (prefix_sums - terms) + (full_hash - prefix_sums) * np.uint64(
        _HASH_BASE_INVERSE
    )
    return np.concatenate([full_hash, deletion_hashes]).view(np.int64)
