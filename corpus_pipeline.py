"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, mixing and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory, whose
``documents`` and ``labels`` tables are used to train the classifiers. All stages except the last
preserve the input columns, including extra columns of any name. Null texts are treated as empty,
texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import queries
from tillbook.llm.corpus import read_corpus
from tillbook.llm.mixing import sample_mixture
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.pieces import encode_pieces
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.tokenizer_files import resolve_tokenizer_path
from tillbook.llm.toxicity import drop_toxic
from tillbook.storage.folders import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity >= 0.7. Empty texts, null ids and non-toxic duplicates are kept."""
    return drop_toxic(docs, queries.corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows within SimHash Hamming distance 3, keeping the smallest id per group.

    Exact duplicates form one group, as do all empty texts. Non-null ids are preferred to null ids.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the target token share of each domain and source.

    Null sources are treated as one source, and duplicate rows get the same number of copies.
    """
    return sample_mixture(
        docs,
        queries.corpus_domain_classifier(spark, sf_dir),
        queries.build_default_mixture_config(docs),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids (no ids for empty text) and check the round trip."""
    return encode_pieces(docs, PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL)))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
