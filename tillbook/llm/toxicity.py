"""Score toxicity by comparing language models trained on toxic and non-toxic (``ordinary``) text.

A document's *margin* is its per-word log-likelihood ratio between the toxic and non-toxic models.
A calibration curve fitted on held-out examples converts the margin to a probability.
Scoring takes a single pass over the documents with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import iter_text_slices
from tillbook.llm.calibration import Sigmoid
from tillbook.llm.corpus import (
    doc_id,
    sample_labelled_examples,
    unique_column_name,
    sanitize_text,
)
from tillbook.llm.kneser_ney import ClassModels, train_class_models
from tillbook.llm.words import WordBatch
from tillbook.storage.folders import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.7

# Score each text as if padded with this many typical non-toxic words, to stabilise short texts.
_PADDING_WORDS = 20
# The margin transform is roughly linear up to this value and logarithmic beyond it.
_MARGIN_UNIT = 0.01
_HOLDOUT_ONE_IN = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic language models, with a calibration curve from margin to probability."""

    models: ClassModels
    ordinary_margin: float = 0.0
    curve: Sigmoid = Sigmoid(slope=2.0, intercept=-3.0)

    def evidence(self, likelihoods: Column) -> Column:
        """Return a text's margin above the non-toxic baseline, smoothed and asinh-scaled."""
        n_words = likelihoods["n_words"]
        excess = (
            likelihoods["toxic"]
            - likelihoods["ordinary"]
            - n_words * self.ordinary_margin
        )
        return F.asinh(excess / (n_words + _PADDING_WORDS) / _MARGIN_UNIT)

    def score(self, likelihoods: Column) -> Column:
        """Return the calibrated probability that a text is toxic."""
        return 1 / (
            1
            + F.exp(
                -self.evidence(likelihoods) * self.curve.slope - self.curve.intercept
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    max_ngrams: int = 250_000,
) -> ToxicityModel:
    """Train on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    A class with more than ``max_examples`` labels is downsampled by hash to about that size. Null
    labels and labels with no matching document are ignored, and conflicting labels resolve to 1.
    With no toxic examples, every text gets a low score.
    """
    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    sampled = sample_labelled_examples(texts, labels, "toxic", max_examples)
    is_held_out = (F.pmod(F.xxhash64("text"), _HOLDOUT_ONE_IN) == 0).alias("set_aside")
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            sampled.select("text", "label", is_held_out).distinct(), "examples"
        )
        models, calibration_models = train_class_models(examples, max_ngrams)
        holdout = examples.filter("set_aside").select(
            "label", _likelihood_column(calibration_models).alias("of")
        )
        return _calibrate_model(ToxicityModel(models), materialize(holdout, "trial"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` in [0, 1], ``n_words`` and each model's mean log-likelihood.

    The output has one row per input row, including null ids and duplicates. Scores depend only on
    the text. A null text or one with no words gets the non-toxic baseline score and null means.
    """
    likelihoods = F.col("measures")
    return docs.select(
        doc_id(), _likelihood_column(model.models).alias("measures")
    ).select(
        "doc_id",
        model.score(likelihoods).alias("score"),
        likelihoods["n_words"].alias("n_words"),
        F.try_divide(likelihoods["toxic"], likelihoods["n_words"]).alias(
            "toxic_log_likelihood"
        ),
        F.try_divide(likelihoods["ordinary"], likelihoods["n_words"]).alias(
            "ordinary_log_likelihood"
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Null and empty texts are kept."""
    likelihoods_col = unique_column_name(docs, "measures")
    with_likelihoods = docs.withColumn(
        likelihoods_col, _likelihood_column(model.models)
    )
    return with_likelihoods.filter(
        model.score(F.col(likelihoods_col)) < threshold
    ).drop(likelihoods_col)


def _calibrate_model(model: ToxicityModel, holdout: DataFrame) -> ToxicityModel:
    margin = F.try_divide(F.col("of.toxic") - F.col("of.ordinary"), F.col("of.n_words"))
    baseline_margin = holdout.filter("label = 0").agg(F.median(margin)).first()[0]
    model = replace(model, ordinary_margin=baseline_margin or 0.0)
    points = holdout.select(model.evidence(F.col("of")), "label").collect()
    evidence, labels = np.array(sorted(points), np.float64).reshape(-1, 2).T
    return replace(model, curve=model.curve.refitted(evidence, labels))


def _likelihood_column(models: ClassModels) -> Column:
    def compute_likelihoods(texts: list[str]) -> pa.StructArray:
        words = WordBatch(texts)
        columns = [words.counts, *models.log_likelihoods(words).T]
        return pa.StructArray.from_arrays(columns, ["n_words", "ordinary", "toxic"])

    @F.arrow_udf("n_words long, ordinary double, toxic double")
    def class_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(compute_likelihoods, iter_text_slices(texts))

    return class_likelihoods(sanitize_text())
