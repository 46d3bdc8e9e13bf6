"""Rule-based quality filtering using only built-in Spark functions.

No single rule rejects a document. Each rule votes for or against it, or abstains. A label model
estimates each rule's accuracy from the whole corpus, and filtering uses the posterior probability.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import document_key, exclude_documents
from tillwise.llm.expressions import let
from tillwise.llm.label_model import LabelModel, fit_label_model, vote
from tillwise.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_TERMINATORS = [
    ".",
    "!",
    "?",
    '"',
    "'",
    ")",
    "…",
    "»",
    "”",
    "。",
    "！",
    "？",
    "।",
    "؟",
]


def _find_duplicates_by(values: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Sort the array and return the elements that share a key with an adjacent element."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_value = F.get(sorted_values, i - 1)
            next_value = F.get(sorted_values, i + 1)
            return (key_fn(value) == key_fn(prev_value)) | (
                key_fn(value) == key_fn(next_value)
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)


def repeated_word_count(words: Column, width: int = 3) -> Column:
    """Count the words covered by n-grams that occur more than once in the array.

    N-grams are first sorted as integers, with a hash in the high bits and the position in the low
    bits. Only those with equal hashes are compared as strings, so the count is exact and O(n log n).
    """

    def encode_ngram(pos: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*[words[pos + i] for i in range(width)]), 32) + pos
        )

    def decode_ngram(code: Column) -> Column:
        pos = code.bitwiseAND(0x7FFFFFFF).cast("int")
        ngram = F.concat_ws(" ", *[words[pos + i] for i in range(width)])
        return F.struct(ngram.alias("window"), pos.alias("at"))

    codes = F.transform(F.sequence(F.lit(0), F.size(words) - width), encode_ngram)
    candidates = _find_duplicates_by(codes, lambda code: F.shiftright(code, 32))
    repeated = _find_duplicates_by(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["window"]
    )
    covered = F.flatten(
        F.transform(repeated["at"], lambda pos: F.sequence(pos, pos + width - 1))
    )
    return F.when(F.size(words) > width, F.size(F.array_distinct(covered))).otherwise(0)


def text_signals(docs: DataFrame, key: Column | str = "doc_id") -> DataFrame:
    """Return each row's ``key`` and the counts used by the rules, all 0 for a null text.

    Words are separated by ASCII whitespace. Lines without words are ignored.
    """
    keyed = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def ends_sentence(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(
            SENTENCE_TERMINATORS
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_word_count(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letterless_words": F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_exclamations": F.octet_length(text)
        - F.octet_length(F.replace(text, F.lit("!"))),
        "n_lines": F.size(lines),
        "n_sentence_lines": F.size(F.filter(lines, ends_sentence)),
    }
    # The inline generator stops the optimiser from re-splitting the text for each count.
    return keyed.select("*", F.inline(F.array(words_and_lines))).select(
        keyed.columns[0],
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def standard_rules() -> dict[str, Column]:
    """Return the default vote expressions over :func:`text_signals`. They overlap by design."""
    symbol_ratio = F.try_divide("n_symbols", "n_words")
    repeat_ratio = F.try_divide("n_repeat_words", "n_words")
    mean_word_length = F.try_divide("word_chars", "n_words")
    non_letter_ratio = F.try_divide("n_non_letters", "word_chars")
    sentence_line_ratio = F.try_divide("n_sentence_lines", "n_lines")
    # Unlike the plain type-token ratio, the ratio of logarithms barely decreases with length.
    lexical_diversity = F.try_divide(F.log("n_distinct_words"), F.log("n_words"))
    return {
        "symbols": vote(symbol_ratio > 0.1),
        "repeated_phrases": vote(repeat_ratio > 0.3, repeat_ratio < 0.05),
        "repeated_lines": vote(F.try_divide("n_dup_lines", "n_lines") > 0.3),
        "vocabulary": vote(lexical_diversity < 0.75, lexical_diversity > 0.9),
        "word_length": vote(~mean_word_length.between(3, 10)),
        "letterless_words": vote(F.try_divide("n_letterless_words", "n_words") > 0.2),
        "non_letters": vote(non_letter_ratio > 0.2, non_letter_ratio < 0.08),
        "capitals": vote(F.try_divide("n_capitals", "word_chars") > 0.3),
        "exclamations": vote(F.try_divide("n_exclamations", "n_words") > 0.2),
        "sentence_ends": vote(sentence_line_ratio < 0.5, sentence_line_ratio > 0.9),
    }


def apply_label_model(
    signals: DataFrame, rules: Mapping[str, Column] | None = None
) -> tuple[DataFrame, LabelModel]:
    """Return the signals with ``votes`` and posterior ``quality`` added, and the fitted model.

    The signals are materialised so the texts are read only once for both fitting and scoring.
    """
    votes = F.struct(
        *[rule.alias(name) for name, rule in (rules or standard_rules()).items()]
    )
    with_votes = materialize(signals, "signals").withColumn("votes", votes)
    model = fit_label_model(with_votes.where("n_words > 0"))
    quality = F.when(F.col("n_words") > 0, model.posterior(F.col("votes"))).otherwise(
        0.0
    )
    return with_votes.withColumn("quality", quality), model


def evaluate_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``votes``, ``quality`` and ``passed`` flag.

    ``quality`` is the probability that the document is high quality; ``min_quality`` is
    inclusive. Null texts and texts without words have quality 0 and are excluded from fitting.
    Duplicate rows are counted once per occurrence.
    """
    scored, _ = apply_label_model(text_signals(docs), rules)
    return scored.withColumn("passed", F.col("quality") >= min_quality)


def filter_by_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, min_quality: float = 0.5
) -> DataFrame:
    """Keep documents that pass :func:`evaluate_quality_rules`, with all columns."""
    scored, _ = apply_label_model(
        text_signals(docs, document_key().alias("key")), rules
    )
    failed_keys = scored.where(F.col("quality") < min_quality).select("key").distinct()
    return exclude_documents(docs, materialize(failed_keys, "failed"))
