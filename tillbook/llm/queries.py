"""Queries that run each operator on a whole corpus, given a SparkSession and a folder of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.byte_bpe import ByteBpe
from tillbook.llm.corpus import doc_id, sample_labelled_examples, read_corpus
from tillbook.llm.domains import DomainClassifier, train_domain_classifier
from tillbook.llm.embedding_dedup import group_similar_embeddings
from tillbook.llm.licenses import scan_licenses, train_license_classifier
from tillbook.llm.mixing import (
    MixtureConfig,
    compute_smoothed_source_weights,
    plan_mixture,
)
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.pieces import encode_pieces
from tillbook.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tillbook.llm.simhash import group_by_simhash
from tillbook.llm.token_shards import read_token_shards, write_token_shards
from tillbook.llm.tokenizer_files import resolve_tokenizer_path
from tillbook.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tillbook.llm.warc import WarcArchive, page_index
from tillbook.llm.warc_files import read_warc_files
from tillbook.storage.folders import resolve_output_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
LOW_QUALITY = "low_quality"
# Token shares in the default mixture: upsample smaller languages and downsample low-quality text.
DOMAIN_WEIGHTS = {"en": 0.49, "de": 0.18, "fr": 0.18, "es": 0.14, LOW_QUALITY: 0.01}


def corpus_domain_classifier(
    spark: SparkSession, source: str, max_examples: int = 50_000
) -> DomainClassifier:
    """Train a classifier on ``labels``, with one domain per language and one for low-quality text.

    Each quality class is capped at approximately ``max_examples`` documents.
    """
    docs = read_corpus(spark, source).select(doc_id(), "text", "lang")
    labels = read_corpus(spark, source, "labels")
    examples = sample_labelled_examples(docs, labels, "quality", max_examples)
    domain = F.when(F.col("label") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    return train_domain_classifier(
        examples.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )


def build_default_mixture_config(docs: DataFrame) -> MixtureConfig:
    """Build a mixture config from ``DOMAIN_WEIGHTS``, downweighting large sources.

    The token budget equals the corpus's token count.
    """
    return MixtureConfig(DOMAIN_WEIGHTS, compute_smoothed_source_weights(docs))


def mixture_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies in the default mixture."""
    docs = read_corpus(spark, source)
    return plan_mixture(
        docs,
        corpus_domain_classifier(spark, source),
        build_default_mixture_config(docs),
    )


def piece_encodings(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with BPE-dropout, and whether they round-trip."""
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL, tokenizers))
    return encode_pieces(read_corpus(spark, source), model)


def corpus_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on two thirds of ``labels``, holding out the rest for evaluation."""
    labels = read_corpus(spark, source, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_corpus(spark, source), labels)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scores = score_toxicity(
        read_corpus(spark, source), corpus_toxicity_model(spark, source)
    )
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        *scores.columns[2:],
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_by_simhash(read_corpus(spark, source)).withColumn(
        "fingerprint", hex_fingerprint
    )


def embedding_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group, and whether deduplication keeps it."""
    return group_similar_embeddings(read_corpus(spark, source, "embeddings"))


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license families and the paragraphs that declare them."""
    docs = read_corpus(spark, source)
    return scan_licenses(docs, train_license_classifier(docs))


def pseudo_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Train a masked language model on the whole corpus and score each document with it."""
    docs = read_corpus(spark, source)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, export the archive as WARC files, and index the exported pages."""
    folder = resolve_output_folder(spark, output)
    archive = WarcArchive(spark, f"{folder}/archive")
    archive.add_pages(read_corpus(spark, source, "pages"))
    files = archive.export(f"{folder}/warc-{archive.heads.version}")
    return page_index(read_warc_files(files)).drop("url")


def training_sequences(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order, and read the sequences back."""
    folder = resolve_output_folder(spark, output)
    tokenizer = ByteBpe(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizers))
    write_token_shards(read_corpus(spark, source), tokenizer, folder)
    return read_token_shards(spark, folder)


def _is_held_out() -> Column:
    return (F.crc32(doc_id().cast("string").cast("binary")) % 3).eqNullSafe(1)
