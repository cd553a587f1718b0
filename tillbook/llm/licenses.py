"""Detect license notices with a paragraph classifier and confirm them by template matching.

Logistic regression on word n-grams assigns every paragraph a license family or ``unknown``. The
probability of ``unknown`` is calibrated on a holdout set. A prediction is confirmed if the
paragraph also contains most n-grams of one of the family's templates. The scan does not shuffle.

Paragraphs are split at blank lines and at lines that end a sentence, so wrapped lines stay together.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.arrays import lengths_to_offsets, slice_bounds
from tillbook.llm.calibration import Sigmoid
from tillbook.llm.corpus import doc_id, draw, sanitize_text
from tillbook.llm.license_catalog import (
    FAMILIES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    OTHER_LICENSE_NAMES,
    LicenseFamily,
)
from tillbook.llm.sparse_regression import NgramVocabulary, Presence, fit_softmax

MIN_PROBABILITY = 0.5
MIN_CONTAINMENT = 0.7

_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_EXAMPLES_PER_FAMILY = 200
_HOLDOUT_MODULUS = 5
_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int32(),
        "start": pa.int64(),
        "n_chars": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "containment": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_paragraphs": pa.int64(),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


class LicenseClassifier:
    """Paragraph classifier trained on augmented license notices and ``background`` paragraphs."""

    def __init__(
        self,
        background: Sequence[str],
        families: Mapping[str, LicenseFamily] = FAMILIES,
        seed: int = 0,
    ) -> None:
        self.families = list(families)
        notices = [
            [*family.notices(), *family.clauses * 8] for family in families.values()
        ]
        names = [name for family in families.values() for name in family.names]
        negatives = [
            template.format(name) for name in names for template in MENTION_TEMPLATES
        ]
        negatives += [
            *LicenseFamily(OTHER_LICENSE_NAMES).notices(),
            *HARD_NEGATIVES * 8,
            *[""] * 8,
        ]
        templates = [family.templates() for family in families.values()]
        self._vocabulary = NgramVocabulary([*sum(notices + templates, []), *negatives])
        self._templates = [self._vocabulary.features(texts) for texts in templates]

        rng = random.Random(seed)
        clean_background = self._without_notices(background)
        examples = [(text, len(notices)) for text in clean_background]
        for label, texts in enumerate([*notices, negatives]):
            augmented = [
                _sample_augmented_text(rng, texts, clean_background)
                for _ in range(_EXAMPLES_PER_FAMILY)
            ]
            examples += [(text, label) for text in texts + augmented]
        rng.shuffle(examples)
        n_holdout = len(examples) // _HOLDOUT_MODULUS
        texts, labels = zip(*examples[n_holdout:])
        features = self._vocabulary.features(texts)
        n_features = len(self._vocabulary)
        self._model = fit_softmax(
            features, n_features, np.array(labels), len(notices) + 1
        )
        texts, labels = zip(*examples[:n_holdout])
        _, log_odds = self._raw_prediction(self._vocabulary.features(texts))
        self._known = Sigmoid(1.0, 0.0).refitted(
            log_odds, np.array(labels) < len(notices)
        )

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return one probability column per family. P(``unknown``) is 1 minus the row sum."""
        return self._probabilities(self._vocabulary.features(paragraphs))

    def findings(self, paragraphs: Sequence[str]) -> Iterator[tuple[int, dict]]:
        """Yield ``(index, prediction)`` for each paragraph classified as a license notice.

        Its sentences are also classified individually, and any other confirmed families are added.
        """
        by_paragraph = {
            idx: {pred["family"]: pred} for idx, pred in self._verdicts(paragraphs)
        }
        sentences = [
            (idx, sentence)
            for idx in by_paragraph
            for sentence in _SENTENCE_END.split(paragraphs[idx])
        ]
        for sentence_idx, pred in self._verdicts(
            [sentence for _, sentence in sentences]
        ):
            if pred["confirmed"]:
                by_paragraph[sentences[sentence_idx][0]].setdefault(
                    pred["family"], pred
                )
        return (
            (idx, pred)
            for idx, preds in by_paragraph.items()
            for pred in preds.values()
        )

    def _verdicts(self, paragraphs: Sequence[str]) -> Iterator[tuple[int, dict]]:
        features = self._vocabulary.features(paragraphs)
        probabilities = self._probabilities(features)
        for idx in np.flatnonzero(
            probabilities.sum(axis=1) >= MIN_PROBABILITY
        ).tolist():
            family_idx = int(probabilities[idx].argmax())
            containment = self._containment(features.of_row(idx), family_idx)
            pred = {
                "family": self.families[family_idx],
                "probability": float(probabilities[idx, family_idx]),
                "containment": containment,
                "confirmed": containment >= MIN_CONTAINMENT,
            }
            yield idx, pred

    def _raw_prediction(self, features: Presence) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax over known families and their combined log odds vs. ``unknown``."""
        weights, biases = self._model
        logits = (features.times(weights) + biases).astype(np.float64)
        known_logit = np.logaddexp.reduce(logits[:, :-1], axis=1)
        return (
            np.exp(logits[:, :-1] - known_logit[:, None]),
            known_logit - logits[:, -1],
        )

    def _probabilities(self, features: Presence) -> np.ndarray:
        conditional_probs, log_odds = self._raw_prediction(features)
        return conditional_probs * self._known(log_odds)[:, None]

    def _containment(self, ngrams: np.ndarray, family_idx: int) -> float:
        """Return the highest fraction of n-grams matched in any of the family's templates."""
        present = np.zeros(len(self._vocabulary))
        templates = self._templates[family_idx]
        present[ngrams] = 1
        overlap = np.bincount(templates.rows, present[templates.columns])
        return float((overlap / np.bincount(templates.rows)).max())

    def _without_notices(self, paragraphs: Sequence[str]) -> list[str]:
        features = self._vocabulary.features(paragraphs)
        family_indices = range(len(self.families))
        paragraph_ngrams = map(features.of_row, range(len(paragraphs)))
        return [
            paragraph
            for paragraph, ngrams in zip(paragraphs, paragraph_ngrams)
            if all(
                self._containment(ngrams, idx) < MIN_CONTAINMENT
                for idx in family_indices
            )
        ]


def train_license_classifier(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    max_background: int = 1_500,
) -> LicenseClassifier:
    """Train a classifier using up to ``max_background`` paragraphs of ``docs`` as negatives.

    Samples about that many documents by hash and takes one paragraph from each. If ``docs`` is
    empty, only the built-in examples are used.
    """
    paragraphs = F.split(sanitize_text(), _PARAGRAPH_END)
    paragraph = F.get(
        paragraphs, (draw("text") * F.size(paragraphs)).cast("int")
    ).alias("paragraph")
    sampled_df = docs.where(
        draw(doc_id(), "text") * docs.count() < max_background
    ).select(paragraph)
    background = (
        sampled_df.distinct().orderBy(draw("paragraph")).limit(max_background).collect()
    )
    return LicenseClassifier([row.paragraph for row in background], families)


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return ``doc_id``, sorted confirmed ``families``, ``n_paragraphs`` and all ``findings``.

    A finding has the paragraph index, ``start`` and ``n_chars`` in code points, the most likely
    ``family`` and its ``probability``, the template ``containment`` and a ``confirmed`` flag.
    Ties go to the first family in the catalog. A paragraph whose sentences state several licenses
    gets a finding for each. The output has one row per input row, including null ids and
    duplicates. Null and empty texts have no findings.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _scan(batch[bounds], classifier)
                for bounds in slice_bounds(batch["text"])
            )

    texts_df = docs.select(doc_id(), sanitize_text().alias("text"))
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    families = F.sort_array(F.array_distinct(confirmed["family"])).alias("families")
    scanned_df = texts_df.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
    return scanned_df.select("doc_id", families, "n_paragraphs", "findings")


def _scan(batch: pa.RecordBatch, classifier: LicenseClassifier) -> pa.RecordBatch:
    paragraphs_by_doc = [
        re.split(_PARAGRAPH_END, text) for text in batch["text"].to_pylist()
    ]
    paragraphs = [
        paragraph
        for doc_paragraphs in paragraphs_by_doc
        for paragraph in doc_paragraphs
    ]
    doc_offsets = lengths_to_offsets(list(map(len, paragraphs_by_doc)))
    char_offsets = lengths_to_offsets([len(paragraph) + 1 for paragraph in paragraphs])
    findings = [[] for _ in paragraphs_by_doc]
    for idx, pred in classifier.findings(paragraphs):
        row = np.searchsorted(doc_offsets, idx, side="right") - 1
        location = {
            "paragraph": idx - doc_offsets[row],
            "start": char_offsets[idx] - char_offsets[doc_offsets[row]],
            "n_chars": len(paragraphs[idx]),
        }
        findings[row].append(location | pred)
    return pa.record_batch(
        [batch["doc_id"], np.diff(doc_offsets), findings], _SCAN_SCHEMA
    )


def _sample_augmented_text(
    rng: random.Random, texts: Sequence[str], background: Sequence[str]
) -> str:
    """Sample a text, randomly trim words from its ends and randomly pad it with background text."""
    words = rng.choice(texts).split()
    max_trim = max(0, len(words) - 10) // 3
    trimmed = words[rng.randint(0, max_trim) : len(words) - rng.randint(0, max_trim)]
    prefix, suffix = (
        rng.choice([rng.choice(background or [""]), ""]) for _ in range(2)
    )
    return " ".join([prefix, *trimmed, suffix])
