from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)
from tillbook.llm import merge_dropout, queries
from tillbook.llm.piece_model import SPACE_MARK, PieceModel
from tillbook.llm.pieces import decode_pieces, encode_pieces
from tillbook.llm.tokenizer_files import resolve_tokenizer_path

TEXTS = st.lists(
    st.text()
    | st.text("theinga ▁\n.;\r-é漢", max_size=60)
    | st.text("an", min_size=130, max_size=300),
    max_size=4,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def segment_texts(model, texts, dropout: float):
    return merge_dropout.segment(model, texts, np.arange(len(texts)) << 40, dropout)


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace(SPACE_MARK, "    ") for text in texts]
    assert segment_texts(model, texts, 0).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(texts=TEXTS, dropout=st.floats(0, 1))
def test_segmentation_round_trips_at_any_dropout(model, library, texts, dropout):
    ids = segment_texts(model, texts, dropout)
    assert [library.decode(token_ids) for token_ids in ids.to_pylist()] == texts
    assert model.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_vectorized_and_heap_implementations_drop_same_merges(model, monkeypatch):
    texts = [generate_text(1, 1500), "internationalization " * 50, " " * 100, "=" * 90]
    vectorized_ids = segment_texts(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_RUN_WIDTHS", (1,))
    assert segment_texts(model, texts, 0.3) == vectorized_ids


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_token_count_matches_sentencepiece_sampling(model, library, dropout):
    text = generate_text(2, 40_000)
    sampled = library.encode(text, enable_sampling=True, alpha=dropout)
    assert len(segment_texts(model, [text], dropout)[0]) == pytest.approx(
        len(sampled), rel=0.015
    )


def test_token_ids_depend_on_seed_and_doc_id_but_not_on_partitioning(spark, model):
    docs = documents(spark, [(n, generate_text(0, 200)) for n in range(20)])

    def collect_token_ids(df, seed: int) -> list[tuple]:
        return [
            tuple(row.ids)
            for row in sorted(encode_pieces(df, model, seed=seed).collect())
        ]

    assert collect_token_ids(docs, 1) == collect_token_ids(docs.repartition(3), 1)
    assert len({*collect_token_ids(docs, 1), *collect_token_ids(docs, 2)}) == 40


def test_edge_case_rows_round_trip(spark, model, odd_docs, no_docs):
    encoded = encode_pieces(odd_docs, model)
    decoded = encoded.select("doc_id", decode_pieces(F.col("ids"), model), "round_trip")
    expected = Counter((doc_id, text or "", True) for doc_id, text in EDGE_CASE_TEXTS)
    assert Counter(map(tuple, decoded.collect())) == expected
    assert "Exchange" not in get_executed_plan(encoded)
    assert encode_pieces(no_docs, model).collect() == []

    edge_case_ids = spark.createDataFrame(
        [(None,), ([1, None, 2],), ([258],)], "ids array<int>"
    )
    texts = (
        edge_case_ids.coalesce(1).select(decode_pieces(F.col("ids"), model)).collect()
    )
    assert [text for (text,) in texts] == ["", "", "�"]
