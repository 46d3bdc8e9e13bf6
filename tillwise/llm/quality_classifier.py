"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristics label the corpus, expectation-maximisation weights them by their
estimated accuracies, and the posterior labels train a linear classifier on hashed features. The
classifier uses words and word shapes rather than the heuristics' counts, so it produces
continuous scores and also detects low-quality text just under every heuristic's threshold.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    HASH_MULTIPLIER,
    map_texts,
    mix64,
    offsets_to_segment_ids,
    hash_ranges,
    salt_hashes,
    top_bits,
)
from tillwise.llm.corpus import document_key
from tillwise.llm.label_model import LabelModel
from tillwise.llm.quality_rules import text_signals, apply_label_model
from tillwise.llm.training import (
    SPARSE_ROW_TYPE,
    SparseRows,
    optimise_with_adam,
    bounded_sample,
)
from tillwise.llm.words import Words, split_words

FEATURE_BITS = 18


def _build_translation_table(replacements: Mapping[bytes, bytes]) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    for source_bytes, replacement in replacements.items():
        table[list(source_bytes)] = ord(replacement)
    return table


_WHITESPACE_TRANSLATION = _build_translation_table({string.whitespace.encode(): b"\0"})
_SHAPE_TRANSLATION = _build_translation_table(
    {
        string.ascii_lowercase.encode() + bytes(range(128, 256)): b"a",
        string.ascii_uppercase.encode(): b"A",
        string.digits.encode(): b"9",
    }
)


class QualityModel(NamedTuple):
    """Classifier parameters and the label model that generated the training labels."""

    weights: np.ndarray
    bias: np.ndarray
    labellers: LabelModel

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((features.dot(self.weights) + self.bias) / 2)


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's shape, collapsing runs of a character class: 'Hello!!' becomes 'Aa!'."""
    char_classes = _SHAPE_TRANSLATION.take(words.data)
    is_run_start = np.diff(char_classes, prepend=0) != 0
    is_run_start[words.starts] = True
    run_offsets = np.concatenate([[0], np.cumsum(is_run_start)])
    return hash_ranges(
        char_classes[is_run_start], run_offsets[words.starts], run_offsets[words.ends]
    )


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return per-text relative frequencies of words, shape bigrams and repeated word bigrams."""
    words = split_words(texts, _WHITESPACE_TRANSLATION)
    text_ids = offsets_to_segment_ids(words.first)
    has_previous = np.diff(text_ids, prepend=-1) == 0

    def hash_bigrams(hashes: np.ndarray) -> np.ndarray:
        return mix64(np.roll(hashes, 1) * has_previous * HASH_MULTIPLIER + hashes)

    word_hashes = words.hashes()
    shape_hashes = _shape_hashes(words)
    is_repeated = _duplicate_mask(salt_hashes(hash_bigrams(word_hashes), text_ids))
    feature_groups = [
        word_hashes,
        hash_bigrams(shape_hashes),
        salt_hashes(shape_hashes, is_repeated),
    ]
    return SparseRows(
        np.tile(text_ids, len(feature_groups)),
        top_bits(np.concatenate(feature_groups), FEATURE_BITS),
        np.tile(1 / np.diff(words.first)[text_ids], len(feature_groups)),
        (len(texts), 1 << FEATURE_BITS),
    )


def train_quality_model(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    max_examples: int = 8_000,
    l2_penalty: float = 1e-5,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on at most ``max_examples``.

    ``rules`` are vote expressions over :func:`text_signals` and default to the standard rules.
    The classifier is a logistic regression that uses the posteriors as soft labels. Texts without
    words are excluded; if no examples remain, the model scores every text 0.5.
    """
    key = document_key().alias("key")
    labelled, label_model = apply_label_model(text_signals(docs, key), rules)
    sample = bounded_sample(
        labelled.where("n_words > 0").select("key", "quality").distinct(), max_examples
    )
    examples = docs.select(key, "text").join(sample, "key").dropDuplicates(["key"])
    feature_row = map_texts(
        lambda texts: hashed_features(texts).to_arrow(), "text", SPARSE_ROW_TYPE
    )
    table = examples.select(
        F.xxhash64("key").alias("order"), "quality", feature_row.alias("row")
    )
    table = table.toArrow().sort_by("order")
    features = SparseRows.from_arrow(table["row"], 1 << FEATURE_BITS)
    targets = table["quality"].to_numpy()
    model = QualityModel(np.zeros(1 << FEATURE_BITS), np.zeros(1), label_model)

    def compute_gradients() -> list[np.ndarray]:
        errors = (model.probabilities(features) - targets) / max(len(targets), 1)
        return [
            features.transposed_dot(errors) + l2_penalty * model.weights,
            errors.sum(keepdims=True),
        ]

    optimise_with_adam(
        [model.weights, model.bias], compute_gradients, steps=150, rate=0.5
    )
    return model


def predict_quality(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that a text is high quality."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = hashed_features(texts)
        has_words = np.bincount(features.row, minlength=len(texts)) > 0
        return pa.array(model.probabilities(features) * has_words)

    return map_texts(score_batch, text, "double")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is high quality.

    Null texts and texts without words score 0. No shuffle is required.
    """
    return docs.select("doc_id", predict_quality("text", model).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose :func:`score_quality` is at least ``min_score``, with all columns."""
    return docs.where(predict_quality("text", model) >= min_score)
