"""SentencePiece encoding with seeded BPE-dropout, and decoding. Neither requires a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slice_bounds
from tillbook.llm.corpus import doc_id, sanitize_text
from tillbook.llm.merge_dropout import segment
from tillbook.llm.piece_model import PieceModel

DROPOUT = 0.1


def encode_pieces(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode back to the text. Each candidate merge is skipped with
    probability ``dropout``. The ids are deterministic given ``seed``, id and text, so task retries
    and duplicate rows give the same ids; use a different seed per epoch to get new ones. The output
    has one row per input row. Null and empty texts have no ids, and control piece names are
    encoded as ordinary text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in slice_bounds(batch["text"]):
                chunk = batch[bounds]
                ids = segment(
                    model, chunk["text"].to_pylist(), chunk["key"].to_numpy(), dropout
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "ids": ids,
                        "n_tokens": ids.value_lengths().cast(pa.int64()),
                        "round_trip": pc.equal(
                            model.decode(ids), chunk["text"].cast(pa.binary())
                        ),
                    }
                )

    dropout_key = F.xxhash64(F.lit(seed).cast("long"), doc_id()).alias("key")
    return docs.select(doc_id(), sanitize_text().alias("text"), dropout_key).mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array of piece ids to text.

    Nulls and control ids produce no text, invalid UTF-8 is replaced with U+FFFD, and an
    out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("binary")
    def decode_to_bytes(batch: pa.Array) -> pa.Array:
        return model.decode(batch)

    return F.make_valid_utf8(decode_to_bytes(ids).cast("string"))
