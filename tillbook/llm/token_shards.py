"""Read and write token ids as fixed-stride binary shards in training order.

Documents are concatenated in id order into one token stream, which is split into fixed-length
sequences. A seeded permutation assigns each sequence a *slot*, its position in training order.
Each shard stores a contiguous range of slots without separators, so a trainer can read the files
sequentially and resume at any slot by computing its offset.

The output folder contains ``shard-<n>.bin``, a ``documents`` table (each document's ``first_token``
offset in the stream and its ``n_tokens``) and ``manifest.json``, which is written last.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges, slice_bounds
from tillbook.llm.bulk_writes import sparing_disk
from tillbook.llm.byte_bpe import ByteBpe
from tillbook.llm.corpus import doc_id, sanitize_text
from tillbook.llm.feistel import permute
from tillbook.storage import folders
from tillbook.storage.table import publish
from tillbook.storage.task_files import CHUNK_BYTES, TaskFileSystem, read_chunks

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_SHARD = 8192

_MANIFEST = "manifest.json"
_TEXT_BATCH_BYTES = 8 << 20
# Write the shards in up to this many passes, so each shuffle holds only a fraction of the tokens.
_PASSES = 4


@dataclass(frozen=True)
class Manifest:
    """Layout metadata needed to locate any token in the shards."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    seed: int
    dtype: str
    end_id: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """Size of one slot in bytes."""
        return self.sequence_length * self.token_bytes

    def slots_of(self, shard: int) -> range:
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def write_token_shards(
    docs: DataFrame,
    tokenizer: ByteBpe,
    folder: str,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = SEQUENCES_PER_SHARD,
    seed: int = 0,
) -> Manifest:
    """Tokenize all of ``docs`` and write shards that are byte-identical for any input partitioning.

    Each row ends with the tokenizer's ``end_id``, which also pads the last sequence. A null or empty
    text produces only that token. Long texts span multiple sequences without truncation. Null ids
    sort first, rows with the same id are ordered by text hash, and duplicate rows are kept. Empty
    input produces a manifest and no shards. A folder with a completed write raises
    ``FileExistsError``; an interrupted write is safe to rerun.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequences and shards cannot be empty")
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds finished shards")
    with folders.scratch_scope(spark), sparing_disk(spark):
        stream, n_tokens = _build_token_stream(docs, tokenizer)
        layout = (
            sequence_length,
            sequences_per_shard,
            seed,
            tokenizer.dtype.str,
            tokenizer.end_id,
        )
        manifest = Manifest(n_tokens, *layout)
        publish(stream.drop("tokens"), f"{folder}/documents")
        padded_stream = stream.drop("doc_id").union(_build_padding(spark, manifest))
        shards_per_pass = manifest.n_shards // _PASSES + 1
        for start in range(0, manifest.n_shards, shards_per_pass):
            _write_shards(
                padded_stream, manifest, folder, range(start, start + shards_per_pass)
            )
    folders.write_text(spark, f"{folder}/{_MANIFEST}", json.dumps(asdict(manifest)))
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the manifest of a completed write from ``folder``."""
    return Manifest(**json.loads(folders.read_text(spark, f"{folder}/{_MANIFEST}")))


def read_token_shards(
    spark: SparkSession, folder: str, first_slot: int = 0
) -> DataFrame:
    """Read sequences starting at ``first_slot``, without scanning earlier slots.

    Each row has its ``slot``, its ``shard`` and byte ``offset`` within it, its ``sequence`` index in
    the stream, ``n_tokens`` excluding padding, and the raw ``tokens`` bytes.
    """
    manifest = read_manifest(spark, folder)
    first_shard = min(first_slot // manifest.sequences_per_shard, manifest.n_shards)
    shards = spark.range(
        first_shard, manifest.n_shards, 1, max(1, manifest.n_shards - first_shard)
    )
    return shards.mapInArrow(
        partial(
            _read_shards, manifest, folders.qualify_path(spark, folder), first_slot
        ),
        "slot long, shard long, offset long, sequence long, n_tokens long, tokens binary",
    )


def shard_path(folder: str, shard: int) -> str:
    """Return the path of a shard file."""
    return f"{folder}/shard-{shard:08d}.bin"


def _build_token_stream(docs: DataFrame, tokenizer: ByteBpe) -> tuple[DataFrame, int]:
    """Return (``doc_id``, ``first_token``, ``n_tokens``, ``tokens``) rows and the token total."""
    # The tie-breaker spreads heavily duplicated rows to avoid skew. A per-row id would be unsafe: a
    # retried task may read rows in a different order and send boundary rows to another partition.
    sort_keys = {"digest": F.xxhash64("text"), "tie": F.spark_partition_id()}
    texts = docs.select(doc_id(), sanitize_text().alias("text")).withColumns(sort_keys)
    encoded = folders.materialize(
        texts.repartitionByRange("doc_id", *sort_keys)
        .sortWithinPartitions("doc_id", *sort_keys)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(
            partial(_encode_partition, tokenizer),
            "part int, doc_id long, start long, n_tokens long, tokens binary",
        ),
        "tokens",
    )
    token_counts = dict(encoded.groupBy("part").sum("n_tokens").collect())
    offsets = [
        0,
        *accumulate(
            token_counts.get(part, 0)
            for part in range(max(token_counts, default=0) + 1)
        ),
    ]
    partition_offset = F.from_json(F.lit(json.dumps(offsets)), "array<long>")[
        F.col("part")
    ]
    first_token = (partition_offset + F.col("start")).alias("first_token")
    return encoded.select("doc_id", first_token, "n_tokens", "tokens"), offsets[-1]


def _encode_partition(
    tokenizer: ByteBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        for bounds in slice_bounds(batch["text"], _TEXT_BATCH_BYTES):
            token_ids, offsets = tokenizer.encode(batch["text"][bounds])
            columns = {
                "part": batch["part"][bounds],
                "doc_id": batch["doc_id"][bounds],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": _to_binary_array(token_ids, offsets * token_ids.itemsize),
            }
            yield pa.record_batch(columns)
            base_offset += len(token_ids)


def _build_padding(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Return a row that pads the last sequence, or an empty DataFrame if no padding is needed."""
    pad_ids = np.full(
        -manifest.n_tokens % manifest.sequence_length, manifest.end_id, manifest.dtype
    )
    columns = map(F.lit, (manifest.n_tokens, len(pad_ids), pad_ids.tobytes()))
    return spark.range(min(len(pad_ids), 1), numPartitions=1).select(*columns)


def _write_shards(
    stream: DataFrame, manifest: Manifest, folder: str, shards: range
) -> None:
    """Write ``shards``, one per partition. Slots are dense, so partitioning needs no sampling."""
    split_documents = partial(_split_into_fragments, manifest, shards)
    partition_id = F.expr(
        f"slot div {manifest.sequences_per_shard} - {shards.start}"
    ).cast("int")
    written_shards = (
        stream.mapInArrow(split_documents, "slot long, first_token long, tokens binary")
        .repartitionById(len(shards), partition_id)
        .sortWithinPartitions("slot", "first_token")
        .mapInArrow(partial(_write_shard, manifest, folder), "shard long")
    )
    folders.materialize(written_shards, "shards")


def _split_into_fragments(
    manifest: Manifest, shards: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and keep the fragments that belong to ``shards``."""
    seq_len = manifest.sequence_length
    for batch in batches:
        doc_starts = batch["first_token"].to_numpy()
        doc_ends = doc_starts + batch["n_tokens"].to_numpy()
        n_fragments = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        sequence_ids = concat_ranges(doc_starts // seq_len, n_fragments)
        starts = np.maximum(np.repeat(doc_starts, n_fragments), sequence_ids * seq_len)
        ends = np.minimum(
            np.repeat(doc_ends, n_fragments), (sequence_ids + 1) * seq_len
        )
        byte_offsets = lengths_to_offsets(ends - starts) * manifest.token_bytes
        tokens = _to_binary_array(b"".join(batch["tokens"].to_pylist()), byte_offsets)
        slots = permute(sequence_ids, manifest.n_sequences, manifest.seed)
        shard_ids = slots // manifest.sequences_per_shard
        fragments = pa.record_batch(
            {"slot": slots, "first_token": starts, "tokens": tokens}
        )
        yield fragments.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _write_shard(
    manifest: Manifest, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["slot"][0].as_py() // manifest.sequences_per_shard
    with TaskFileSystem().publish(shard_path(folder, shard)) as file:
        for batch in chain([first_batch], batches):
            file.write(b"".join(batch["tokens"].to_pylist()))
        if file.tell() != len(manifest.slots_of(shard)) * manifest.stride:
            raise OSError(f"shard {shard} did not get exactly its own sequences")
    yield pa.record_batch({"shard": [shard]})


def _read_shards(
    manifest: Manifest, folder: str, first_slot: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stride = manifest.stride
    seq_len = manifest.sequence_length
    slots_per_read = CHUNK_BYTES // stride + 1
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        shard_slots = manifest.slots_of(shard)
        with TaskFileSystem().open(shard_path(folder, shard)) as file:
            for start in range(
                max(shard_slots.start, first_slot), shard_slots.stop, slots_per_read
            ):
                slots = np.arange(start, min(start + slots_per_read, shard_slots.stop))
                byte_offsets = (slots - shard_slots.start) * stride
                data = b"".join(
                    read_chunks(file, int(byte_offsets[0]), len(slots) * stride)
                )
                sequence_ids = permute(
                    slots, manifest.n_sequences, manifest.seed, inverse=True
                )
                columns = {
                    "slot": slots,
                    "shard": np.full(len(slots), shard),
                    "offset": byte_offsets,
                    "sequence": sequence_ids,
                    "n_tokens": np.minimum(
                        seq_len, manifest.n_tokens - sequence_ids * seq_len
                    ),
                    "tokens": _to_binary_array(
                        data, np.arange(len(slots) + 1) * stride
                    ),
                }
                yield pa.record_batch(columns)


def _to_binary_array(data: bytes | np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)
