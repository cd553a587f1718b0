import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, count_ids, generate_text
from tillbook.llm import queries
from tillbook.llm.byte_bpe import ByteBpe
from tillbook.llm.corpus import read_corpus
from tillbook.llm.feistel import permute
from tillbook.llm.token_shards import (
    read_manifest,
    read_token_shards,
    write_token_shards,
)
from tillbook.llm.tokenizer_files import resolve_tokenizer_path
from tillbook.storage.table import read_table


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe(resolve_tokenizer_path(queries.BYTE_VOCABULARY))


def flatten_sequences(sequences_df) -> list[int]:
    rows = sorted(sequences_df.collect(), key=lambda row: row.sequence)
    return [
        int(token)
        for row in rows
        for token in np.frombuffer(row.tokens, "<u2")[: row.n_tokens]
    ]


def reference_token_stream(tokenizer, texts) -> list[int]:
    encode = tokenizer.encoding.encode_ordinary
    return [
        token for text in texts for token in [*encode(text or ""), tokenizer.end_id]
    ]


def read_shard_bytes(folder) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
@pytest.mark.parametrize("seed", [0, -5])
def test_permutation_is_bijective_and_inverse_round_trips(size, seed):
    slots = permute(np.arange(size), size, seed)
    assert sorted(slots) == list(range(size))
    assert list(permute(slots, size, seed, inverse=True)) == list(range(size))


def test_permutation_is_uncorrelated_across_seeds_and_supports_large_domains():
    indices = np.arange(5000)
    slots_a, slots_b = (permute(indices, 5000, seed) for seed in (1, 2))
    assert np.abs(np.corrcoef([indices, slots_a, slots_b]) - np.eye(3)).max() < 0.05
    assert (
        permute(permute(indices, 10**15, 1), 10**15, 1, inverse=True) == indices
    ).all()
    with pytest.raises(ValueError, match="range"):
        permute(indices, 10, 1)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(" <>\n\t'sa1.é漢\xa0\x1c") | st.text(), min_size=1, max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    assert token_ids.tolist() == reference_token_stream(tokenizer, texts)
    assert list(np.diff(offsets)) == [
        len(reference_token_stream(tokenizer, [text])) for text in texts
    ]


def test_shards_store_each_sequence_at_its_permuted_slot(spark, tokenizer, tmp_path):
    texts = [generate_text(n, 7 * n) for n in range(30)]
    docs_df = documents(spark, enumerate(texts))
    manifest = write_token_shards(
        docs_df, tokenizer, str(tmp_path / "a"), 64, 20, seed=3
    )

    stream = reference_token_stream(tokenizer, texts)
    sequences = np.reshape(stream + [tokenizer.end_id] * (-len(stream) % 64), (-1, 64))
    expected = np.empty_like(sequences, "<u2")
    expected[permute(np.arange(len(sequences)), len(sequences), 3)] = sequences
    shards = [
        expected[start : start + 20].tobytes() for start in range(0, len(expected), 20)
    ]
    assert read_shard_bytes(tmp_path / "a") == shards
    assert manifest == read_manifest(spark, str(tmp_path / "a"))
    assert manifest.n_shards == len(shards) > 4

    resumed_rows = read_token_shards(
        spark, str(tmp_path / "a"), first_slot=47
    ).collect()
    assert [row.slot for row in resumed_rows] == list(range(47, len(expected)))
    assert b"".join(row.tokens for row in resumed_rows) == expected[47:].tobytes()

    write_token_shards(
        docs_df.repartition(5), tokenizer, str(tmp_path / "b"), 64, 20, seed=3
    )
    assert read_shard_bytes(tmp_path / "b") == shards
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, tokenizer, str(tmp_path / "a"))


def test_edge_case_documents_round_trip(spark, tokenizer, odd_docs, tmp_path):
    write_token_shards(odd_docs, tokenizer, str(tmp_path))
    stream = flatten_sequences(read_token_shards(spark, str(tmp_path)))
    decoded = [
        ((doc_id, tokenizer.encoding.decode(stream[offset : offset + n_tokens - 1])),)
        for doc_id, offset, n_tokens in read_table(
            spark, f"{tmp_path}/documents"
        ).collect()
    ]
    assert count_ids(decoded) == count_ids(
        ((doc_id, text or ""),) for doc_id, text in EDGE_CASE_TEXTS
    )


def test_empty_input_writes_no_shards(spark, tokenizer, no_docs, tmp_path):
    assert write_token_shards(no_docs, tokenizer, str(tmp_path)).n_shards == 0
    assert (
        read_token_shards(spark, str(tmp_path)).collect()
        == read_shard_bytes(tmp_path)
        == []
    )


def test_training_sequences_cover_full_corpus(spark, tokenizer, corpus):
    texts = [row.text for row in read_corpus(spark, corpus).orderBy("doc_id").collect()]
    assert flatten_sequences(
        queries.training_sequences(spark, corpus)
    ) == reference_token_stream(tokenizer, texts)
