"""Language identification that labels the spans of mixed-language text.

A word's script narrows down its candidate languages. Each candidate scores the word by the
likelihood of its character n-grams, and the Viterbi algorithm finds the highest-scoring label
sequence, with a penalty for every language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.arrays import (
    expand_ranges,
    to_list_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_runs,
    to_struct_array,
    sum_segments,
    iter_text_chunks,
    top_bits,
)
from tillwise.llm.words import TokenizedWords, map_characters, tokenize_words

UNDETERMINED = "und"
# Unicode blocks of the common scripts. All other letters map to a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FA1F)],
}
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
NGRAM_SIZES = (1, 2, 3, 4)
NGRAM_HASH_BITS = 17
# Interpolation weight of the n-gram distribution pooled across all languages.
SMOOTHING = 0.01
# Larger chunks let each Viterbi step vectorise over more texts.
CHUNK_BYTES = 2 << 20
MAX_LANGUAGES = 256

PREDICTION_TYPE = """struct<lang_pred: string, score: double,
    spans: array<struct<start: bigint, end: bigint, lang: string>>>"""


class LanguageModel(NamedTuple):
    """N-gram log-probabilities and scripts per language, ordered by descending word count."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray


def script_of(character: str) -> int:
    """Return the script id of a letter or combining mark, or 0 for any other character."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        if any(low <= ord(character) <= high for low, high in ranges):
            return script_id
    return SCRIPT_COUNT - 1


def _detect_lexicon_scripts(words: TokenizedWords) -> np.ndarray:
    return map_characters(words.lexicon[words.lexicon_offsets[:-1]], script_of)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features per language: words per script, then n-grams per bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            lang_counts = counts.setdefault(
                lang, np.zeros(SCRIPT_COUNT + (1 << NGRAM_HASH_BITS))
            )
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["lang"], lang))], CHUNK_BYTES
            ):
                words = tokenize_words(chunk["text"], script_of)
                word_counts = np.bincount(words.entry).astype(float)
                lang_counts[:SCRIPT_COUNT] += np.bincount(
                    _detect_lexicon_scripts(words), word_counts, SCRIPT_COUNT
                )
                for ngrams, offsets in words.character_grams(NGRAM_SIZES):
                    buckets = top_bits(ngrams, NGRAM_HASH_BITS)
                    weights = word_counts.repeat(np.diff(offsets))
                    lang_counts[SCRIPT_COUNT:] += np.bincount(
                        buckets, weights, 1 << NGRAM_HASH_BITS
                    )
    for lang, lang_counts in counts.items():
        features = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "feature": features,
                "n": lang_counts[features],
            }
        )


def train_language_model(
    labelled: DataFrame, min_script_share: float = 0.02
) -> LanguageModel:
    """Train on the script and n-gram counts of all rows with both a ``text`` and a ``lang``.

    A language is a candidate for each script that covers at least ``min_script_share`` of its
    words. The model has a fixed size per language; more than ``MAX_LANGUAGES`` labels raise a
    ``ValueError``.
    """
    training_df = labelled.where(F.col("lang") != UNDETERMINED).select("lang", "text")
    if training_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    totals = (
        map_batches(training_df, _count_features, "lang string, feature long, n double")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((SCRIPT_COUNT + (1 << NGRAM_HASH_BITS), len(languages)))
    lang_indices = pc.index_in(totals["lang"], languages).to_numpy()
    counts[totals["feature"].to_numpy(), lang_indices] = totals["n"]
    order = np.argsort(-counts[:SCRIPT_COUNT].sum(axis=0), kind="stable")
    script_shares, ngram_probs = (
        n / n.sum(axis=0) for n in np.split(counts[:, order], [SCRIPT_COUNT])
    )
    pooled_probs = (
        ngram_probs.sum(axis=1, keepdims=True) / max(len(languages), 1) + 1e-12
    )
    log_probs = np.log((1 - SMOOTHING) * ngram_probs + SMOOTHING * pooled_probs).astype(
        np.float32, order="C"
    )
    return LanguageModel(
        languages.take(order).to_pylist(), log_probs, script_shares >= min_script_share
    )


def viterbi_decode(
    scores: np.ndarray, text_offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the label of each word (a row of ``scores``) on the best path through its text.

    Decoding is vectorised across texts, sorted by descending length, at one word per step.
    """
    lengths = np.diff(text_offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step, rank = expand_ranges(0, active_counts)
    word_indices = text_offsets[longest_first][rank] + step
    bounds = lengths_to_offsets(active_counts).tolist()
    steps = list(zip([0, *bounds], bounds, bounds[1:]))

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores[word_indices]
    for prev_start, start, end in steps:
        step_scores = path_scores[start:end]
        if start:
            step_scores += np.maximum(
                path_scores[prev_start : prev_start + end - start], -penalty
            )
        step_scores -= step_scores.max(axis=1, keepdims=True)

    path = path_scores.argmax(axis=1)
    keep_label = path_scores >= -penalty
    positions = np.arange(len(word_indices))
    for prev_start, start, end in reversed(steps[1:]):
        prev_slice = slice(prev_start, prev_start + end - start)
        next_labels = path[start:end]
        np.copyto(
            path[prev_slice],
            next_labels,
            where=keep_label[positions[prev_slice], next_labels],
        )
    labels = np.empty_like(path)
    labels[word_indices] = path
    return labels


def _score_lexicon(
    words: TokenizedWords, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lexicon entry's score per language, and whether any language uses its script."""
    scores = sum(
        sum_segments(
            model.gram_scores.take(top_bits(ngrams, NGRAM_HASH_BITS), axis=0), offsets
        )
        for ngrams, offsets in words.character_grams(NGRAM_SIZES)
    ) / len(NGRAM_SIZES)
    candidates = model.uses_script[_detect_lexicon_scripts(words)]
    has_known_script = candidates.any(axis=1)
    scores[~candidates] = -np.inf
    scores[~has_known_script] = 0
    return scores, has_known_script


def _predict_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    words = tokenize_words(texts, script_of)
    entry_scores, has_known_script = _score_lexicon(words, model)
    scores = entry_scores.take(words.entry, axis=0)
    labels = viterbi_decode(scores, words.first, penalty)
    text_ids = offsets_to_segment_ids(words.first)

    entry_letters = sum_segments(
        map_characters(words.lexicon, str.isalpha), words.lexicon_offsets
    )
    total_letters = sum_segments(entry_letters[words.entry], words.first)
    n_langs = len(model.languages)
    votes = np.bincount(
        text_ids * n_langs + labels,
        (entry_letters * has_known_script)[words.entry],
        len(texts) * n_langs,
    )
    votes = votes.reshape(-1, n_langs)
    top_lang = votes.argmax(axis=1)
    rows = np.arange(len(texts))

    log_likelihoods = sum_segments(
        np.where((labels == top_lang[text_ids])[:, None], scores, 0), words.first
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    score = (
        votes[rows, top_lang]
        / np.maximum(total_letters, 1)
        * odds[rows, top_lang]
        / odds.sum(axis=1)
    )

    languages = pa.array([*model.languages, UNDETERMINED])
    run_starts, run_ends = find_runs(labels + 1, words.first)
    has_letters = total_letters[text_ids[run_starts]] > 0
    run_starts = run_starts[has_letters]
    run_ends = run_ends[has_letters]
    spans = to_struct_array(
        start=words.starts[run_starts],
        end=words.ends[run_ends - 1],
        lang=languages.take(labels[run_starts]),
    )
    return to_struct_array(
        lang_pred=languages.take(np.where(total_letters > 0, top_lang, n_langs)),
        score=score,
        spans=to_list_array(spans, np.searchsorted(run_starts, words.first)),
    )


def predict_language(
    text: Column, model: LanguageModel, switch_penalty: float = 12.0
) -> Column:
    """Return the fields of :func:`identify_languages` as a struct. The penalty is in nats."""
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            PREDICTION_TYPE
        )
    # The score matrix has one column per language, so use smaller chunks for larger models.
    chunk_bytes = CHUNK_BYTES // max(len(model.languages) // 8, 1)
    return map_texts(
        lambda texts: _predict_batch(texts, model, switch_penalty),
        text,
        PREDICTION_TYPE,
        chunk_bytes,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, without a shuffle.

    ``spans`` gives the start, end (in code points) and language of each single-language run.
    ``lang_pred`` is the language with the most letters; ties are broken by training frequency.
    ``score`` is its share of the letters times its probability given the words assigned to it.

    A text that is null or has no letters is 'und' with score 0 and no spans, as is every text
    if the model has no languages. A text entirely in a script that no language uses gets the
    most frequent training language with score 0.
    """
    prediction = predict_language(F.col("text"), model, switch_penalty)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents that reach ``min_score`` in one of ``languages`` (default: all known)."""
    prediction = predict_language(F.col("text"), model)
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
