"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks" (2017).

A text is represented by the average embedding of its words' character n-grams, which a linear
softmax layer turns into probabilities. Each n-gram is hashed to a bucket in a fixed-size
embedding table. A misspelt insult unseen in training still shares n-grams, and therefore
embeddings, with the known spelling.

N-grams significantly more frequent in toxic texts (*toxic subwords*) get a higher weight. Their
embeddings and the softmax layer are trained jointly. A final distributed step updates all buckets
from the residual errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    expand_ranges,
    group_offsets,
    to_list_array,
    map_batches,
    map_texts,
    offsets_to_segment_ids,
    salt_hashes,
    iter_text_chunks,
    top_bits,
)
from tillwise.llm.darts import compute_dart_signatures
from tillwise.llm.shingles import shingle_counts
from tillwise.llm.training import (
    SPARSE_ROW_TYPE,
    SparseRows,
    optimise_with_adam,
    bounded_sample,
)
from tillwise.llm.words import TokenizedWords, tokenize_words
from tillwise.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
NGRAM_SIZES = (3, 4, 5, 6, 7)
NGRAM_HASH_BITS = 40
_FILTER_BITS = 20
# Near-duplicate detection: shingles sampled per signature, and words per shingle.
SIGNATURE_LENGTH = 128
SHINGLE_WIDTH = 3


class ToxicityModel(NamedTuple):
    """Sorted toxic subword hashes, per-bucket and shared embeddings, and softmax parameters."""

    telling: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self) -> ToxicityScorer:
        """Apply the linear layer up front, so tasks do less work and need one scalar per bucket."""
        logit_weights = (self.weights[:, 1] - self.weights[:, 0]).astype(
            self.embeddings.dtype
        )
        return ToxicityScorer(
            self.telling, self.embeddings @ logit_weights, self.bias[1] - self.bias[0]
        )


class SubwordBags(NamedTuple):
    """Per-text weights for averaging embeddings. The last feature is the shared embedding.

    ``telling`` weights that feature and the toxic subwords. Every subword occurrence also gets its
    text's ``share``; occurrences are stored as ``words`` per text and ``grams`` per word.
    """

    telling: SparseRows
    share: np.ndarray
    words: SparseRows
    grams: SparseRows

    def dot(self, bucket_values: np.ndarray) -> np.ndarray:
        subword_sums = self.words.dot(self.grams.dot(bucket_values))
        return self.telling.dot(bucket_values) + self.share * subword_sums


class ToxicityScorer(NamedTuple):
    """An inference model with each embedding reduced to its log-odds contribution."""

    telling: np.ndarray
    log_odds: np.ndarray
    bias: float

    def bags(self, texts: pa.Array) -> SubwordBags:
        return subword_bags(texts, self.telling, len(self.log_odds) - 1)

    def toxicity(self, bags: SubwordBags | SparseRows) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -bags.dot(self.log_odds) - self.bias))


def _tokenize_alphanumeric(texts: pa.Array) -> TokenizedWords:
    return tokenize_words(texts, str.isalnum)


def _round_for_exact_sum(values: np.ndarray) -> np.ndarray:
    """Round values so that their sums are exact and independent of partitioning."""
    return np.round(values * 2**36) / 2**36


def _subword_presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each subword's weighted document frequency per chunk, overall and in toxic texts."""
    text_bits = 63 - NGRAM_HASH_BITS
    for chunk in iter_text_chunks(batches):
        words, weight = (
            _tokenize_alphanumeric(chunk["text"]),
            chunk["weight"].to_numpy(),
        )
        text_idx, toxic_weight = (
            offsets_to_segment_ids(words.first),
            weight * chunk["toxic"].to_numpy(),
        )
        for ngrams, offsets in words.character_grams(NGRAM_SIZES):
            word_idx, ngram_idx = expand_ranges(
                offsets[words.entry], np.diff(offsets)[words.entry]
            )
            pairs = np.sort(
                top_bits(ngrams, NGRAM_HASH_BITS)[ngram_idx] << text_bits
                | text_idx[word_idx]
            )
            pairs = pairs[group_offsets(pairs)[:-1]]
            bounds = group_offsets(pairs >> text_bits)
            pair_text_idx = pairs & (1 << text_bits) - 1
            doc_freq, toxic_freq = (
                np.add.reduceat(w[pair_text_idx], bounds[:-1])
                for w in (weight, toxic_weight)
            )
            subword = pairs[bounds[:-1]] >> text_bits
            yield pa.record_batch(
                {"subword": subword, "texts": doc_freq, "toxic": toxic_freq}
            )


def _select_toxic_subwords(examples: DataFrame, min_llr: float) -> np.ndarray:
    """Select subwords significantly more frequent in toxic texts, by log-likelihood ratio."""
    total_weight, toxic_weight = examples.agg(
        F.sum("weight"), F.expr("sum(weight * toxic)")
    ).first()
    base_rate = ((toxic_weight or 0) + 1) / ((total_weight or 0) + 2)
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    llr = sum(
        F.when(
            observed > 0, observed * F.log(observed / (doc_freq * expected_rate))
        ).otherwise(0.0)
        for observed, expected_rate in (
            (toxic_freq, base_rate),
            (doc_freq - toxic_freq, 1 - base_rate),
        )
    )
    selected = (
        map_batches(
            examples, _subword_presence, "subword long, texts double, toxic double"
        )
        .groupBy("subword")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where((toxic_freq > base_rate * doc_freq) & (llr >= min_llr))
    )
    return np.sort(selected.toArrow()["subword"].to_numpy())


def subword_bags(
    texts: pa.Array, toxic_subwords: np.ndarray, num_buckets: int
) -> SubwordBags:
    """Build bags with unit weight per toxic subword occurrence, plus a whole-text term.

    That term is the shared embedding plus the mean over all the text's subwords, weighted by the
    square root of the word count. Linear weighting would dilute a few insults in a long text,
    while omitting the term would let one chance n-gram determine a long document's score.
    """
    words = _tokenize_alphanumeric(texts)
    text_idx = offsets_to_segment_ids(words.first)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[toxic_subwords >> NGRAM_HASH_BITS - _FILTER_BITS] = True
    rows = [np.arange(len(texts))]
    features = [np.full(len(texts), num_buckets)]
    entries, buckets = [], []
    for ngrams, offsets in words.character_grams(NGRAM_SIZES):
        hashes = top_bits(ngrams, NGRAM_HASH_BITS)
        bucket = hashes % num_buckets
        entries.append(offsets_to_segment_ids(offsets))
        buckets.append(bucket)
        matches = np.flatnonzero(prefilter[top_bits(ngrams, _FILTER_BITS)])
        matches = matches[
            toxic_subwords[
                np.searchsorted(toxic_subwords, hashes[matches], "right") - 1
            ]
            == hashes[matches]
        ]
        bounds = np.searchsorted(matches, offsets)
        word_idx, match_idx = expand_ranges(
            bounds[words.entry], np.diff(bounds)[words.entry]
        )
        rows.append(text_idx[word_idx])
        features.append(bucket[matches][match_idx])
    row, feature, entry, bucket = map(
        np.concatenate, (rows, features, entries, buckets)
    )
    weight = np.ones(len(row))
    weight[: len(texts)] = np.sqrt(np.diff(words.first) + 1)
    normalised = weight / np.bincount(row, weight)[row]
    text_words = SparseRows(
        text_idx, words.entry, np.ones(len(text_idx)), (len(texts), words.lexicon_size)
    )
    word_ngrams = SparseRows(
        entry, bucket, np.ones(len(entry)), (words.lexicon_size, num_buckets + 1)
    )
    subword_weight = normalised[: len(texts)] / np.maximum(
        text_words.dot(np.bincount(entry)), 1
    )
    return SubwordBags(
        SparseRows(row, feature, normalised, (len(texts), num_buckets + 1)),
        subword_weight,
        text_words,
        word_ngrams,
    )


def fit_embeddings(
    toxic_subwords: np.ndarray,
    bags: SparseRows,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    embedding_dim: int = 16,
    steps: int = 300,
    weight_decay: float = 1e-5,
) -> ToxicityModel:
    """Jointly fit the bags' embeddings and the softmax by minimising weighted cross-entropy."""
    is_used = np.bincount(bags.feature, minlength=bags.shape[1]) > 0
    compact_idx = np.cumsum(is_used) - 1
    bags = SparseRows(
        bags.row, compact_idx[bags.feature], bags.value, (len(labels), is_used.sum())
    )
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        toxic_subwords,
        np.zeros((bags.shape[1], embedding_dim)),
        rng.normal(0, 1 / np.sqrt(embedding_dim), (embedding_dim, 2)),
        np.zeros(2),
    )

    def compute_gradients() -> list[np.ndarray]:
        errors = (
            (model.scorer().toxicity(bags) - labels)
            * sample_weight
            / sample_weight.sum()
        )
        bucket_gradients = np.outer(bags.transposed_dot(errors), [-1, 1])
        return [
            bucket_gradients @ model.weights.T + weight_decay * model.embeddings,
            model.embeddings.T @ bucket_gradients + weight_decay * model.weights,
            errors.sum() * np.array([-1, 1]),
        ]

    optimise_with_adam(
        [model.embeddings, model.weights, model.bias],
        compute_gradients,
        steps,
        rate=0.05,
    )
    embedding_table = np.zeros((len(is_used), embedding_dim), np.float32)
    embedding_table[is_used] = model.embeddings
    return model._replace(embeddings=embedding_table)


def _update_bucket_embeddings(model: ToxicityModel, examples: DataFrame) -> None:
    """Update each bucket's embedding in place to reduce the mean error of the texts using it."""
    scorer = model.scorer()

    def sum_bucket_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weight_sum, error_sum = np.zeros((2, len(scorer.log_odds)))
        for chunk in iter_text_chunks(batches):
            bags = scorer.bags(chunk["text"])
            weight = bags.share * chunk["weight"].to_numpy()
            residuals = scorer.toxicity(bags) - chunk["toxic"].to_numpy()
            for total, per_text in (
                (weight_sum, weight),
                (error_sum, weight * residuals),
            ):
                total += bags.grams.transposed_dot(
                    bags.words.transposed_dot(_round_for_exact_sum(per_text))
                )
        used = np.flatnonzero(weight_sum)
        yield pa.record_batch(
            {"bucket": used, "mass": weight_sum[used], "error": error_sum[used]}
        )

    errors = (
        map_batches(
            examples, sum_bucket_errors, "bucket long, mass double, error double"
        )
        .groupBy("bucket")
        .agg((F.sum("error") / F.sum("mass")).alias("error"))
        .toArrow()
    )
    # The loss's second derivative in the log-odds is at most 1/4, so step size 4 can't overshoot.
    logit_weights = model.weights[:, 1] - model.weights[:, 0]
    bucket = errors["bucket"].to_numpy()
    error = errors["error"].to_numpy()
    for dimension, scale in zip(
        model.embeddings.T, logit_weights / (logit_weights**2).sum()
    ):
        dimension[bucket] -= 4 * scale * error


def labelled_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct labelled texts as ``text``, ``toxic`` and hash ``order``."""
    valid_labels = labels.where(F.col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("long").alias("toxic")
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled = docs.select("doc_id", "text").join(
        bounded_sample(matched_labels, limit), "doc_id"
    )
    texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = materialize(texts.withColumn("order", F.xxhash64("text")), "examples")
    # A doc_id may map to any number of texts, so apply the limit to the texts as well.
    return texts.join(
        bounded_sample(texts.select("order"), limit), "order", "left_semi"
    )


def _downweight_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` so that near-duplicates with the same label count as about one example.

    A text has weight 1/n if two thirds of its shingles each occur in n texts. Otherwise ordinary
    words in a heavily duplicated text would become toxic subwords and dilute real insults.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = compute_dart_signatures(
            *shingle_counts(texts, SHINGLE_WIDTH), SIGNATURE_LENGTH
        )
        return to_list_array(
            signatures.ravel().view(np.int64),
            np.arange(len(texts) + 1) * SIGNATURE_LENGTH,
        )

    text = F.make_valid_utf8("text")
    signature = map_texts(
        compute_signatures, text, "array<bigint>", row_cost=64 * SIGNATURE_LENGTH
    )
    table = examples.select("order", "toxic", signature.alias("darts")).toArrow()
    signature_matrix = (
        table["darts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SIGNATURE_LENGTH)
        .T
    )
    doc_freqs = np.zeros(signature_matrix.shape, np.int32)
    for position, hashes in enumerate(signature_matrix):
        salted = salt_hashes(hashes.astype(np.uint64), table["toxic"].to_numpy())
        _, inverse, counts = np.unique(salted, return_inverse=True, return_counts=True)
        doc_freqs[position] = counts[inverse]
    duplicate_counts = np.sort(doc_freqs, axis=0)[SIGNATURE_LENGTH // 3]
    weights = pa.table(
        {"order": table["order"], "weight": _round_for_exact_sum(1 / duplicate_counts)}
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(weights)), "order"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 1 << 20,
    min_llr: float = 6.0,
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored. Texts are
    deduplicated and treated as toxic if any of their labels is 1. Near-duplicates share the weight
    of one example. N-grams are hashed into ``max_subwords`` buckets, and are selected as toxic
    subwords if their log-likelihood ratio is at least ``min_llr`` nats. With no examples, the
    model scores every text 0.5.
    """
    examples = _downweight_near_duplicates(
        labelled_examples(docs, labels, max_examples)
    )
    toxic_subwords = _select_toxic_subwords(examples, min_llr)

    def extract_features(texts: pa.Array) -> pa.Array:
        return subword_bags(texts, toxic_subwords, max_subwords).telling.to_arrow()

    bag = map_texts(extract_features, "text", SPARSE_ROW_TYPE).alias("bag")
    table = examples.select("order", "toxic", "weight", bag).toArrow().sort_by("order")
    bags = SparseRows.from_arrow(table["bag"], max_subwords + 1)
    model = fit_embeddings(
        toxic_subwords, bags, table["toxic"].to_numpy(), table["weight"].to_numpy()
    )
    _update_bucket_embeddings(model, examples)
    return model


def predict_toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic."""
    scorer = model.scorer()
    return map_texts(
        lambda texts: pa.array(scorer.toxicity(scorer.bags(texts))), text, "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and toxicity probability as ``score``, without a shuffle.

    Null texts and texts without words are scored from the shared embedding alone.
    """
    return docs.select("doc_id", predict_toxicity("text", model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep documents that :func:`score_toxicity` scores below ``threshold``, with all columns."""
    return docs.where(predict_toxicity("text", model) < threshold)
