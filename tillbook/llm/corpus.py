"""Corpus table loading and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SAMPLING_BUCKETS = 1 << 40


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def doc_id() -> Column:
    """Cast ``doc_id`` to long so that its hashes do not depend on the storage type."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID.

    The key's type matches the type it is read back with, because a cast inside a join would cause
    an extra shuffle.
    """
    key = F.struct(doc_id(), F.xxhash64(sanitize_text()))
    return key.cast("struct<doc_id: long, text_hash: long>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def draw(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*keys), _SAMPLING_BUCKETS) / _SAMPLING_BUCKETS


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, at_most: int
) -> DataFrame:
    """Sample the ``docs`` labelled 0 or 1 in ``labels``, adding ``label_column`` as ``label``.

    Conflicting labels resolve to 1. A class with more than ``at_most`` labels is downsampled by
    hash to roughly that size, so the labels can be broadcast and no text is shuffled.
    """
    label = F.col(label_column).cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.max(label).alias("label"))
    )
    class_sizes = dict(doc_labels.groupBy("label").count().collect())
    fractions = F.lit([at_most / class_sizes.get(value, 1) for value in (0, 1)])
    return docs.join(
        F.broadcast(doc_labels.filter(draw("doc_id") < fractions[F.col("label")])),
        "doc_id",
    )
