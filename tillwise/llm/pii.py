"""Replace personal data (PII) with surrogates, using only built-in Spark functions.

Unlike a placeholder, a surrogate keeps the text natural: a woman's name becomes another woman's
name in the same script, and a card number another valid one with the same spacing. The mapping
from entities to surrogates is one-to-one across the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import (
    document_key,
    restore_document_columns,
    text_digest,
    join_annotations,
)
from tillwise.llm.entities import (
    classify_mention,
    build_mention_pattern,
    extract_name_words,
)
from tillwise.llm.expressions import let
from tillwise.llm.surrogates import (
    assign_surrogates,
    normalise_mention,
    interleave,
    match_mention_format,
)
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize

SECRET_CONFIG_KEY = "spark.tillwise.surrogates.secret"


def _detect_pii(docs: DataFrame) -> DataFrame:
    """Materialise the ``names`` and ``mentions`` of each distinct document that contains PII."""
    text = F.col("text")
    detection = let(
        extract_name_words(text),
        lambda names: F.struct(
            names.alias("names"),
            F.regexp_extract_all(text, build_mention_pattern(names), 0).alias(
                "mentions"
            ),
        ),
    )
    # Avoid a row filter: predicate pushdown would search the text twice.
    non_empty_detection = F.inline(
        F.filter(F.array(detection), lambda x: F.size(x["mentions"]) > 0)
    )
    detected = docs.select("doc_id", "text", non_empty_detection).select(
        document_key().alias("key"), text_digest().alias("digest"), "names", "mentions"
    )
    return materialize(detected.distinct(), "mentions")


def _default_key(detected: DataFrame) -> str:
    """Return the configured secret key, or one that can only be derived from the original texts."""
    configured_key = detected.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), "digest").cast("decimal(38)")) for salt in (0, 1)
    )
    return configured_key or detected.agg(F.concat_ws(":", *hash_sums)).first()[0]


def _build_replacements(docs: DataFrame, key: str | None) -> DataFrame:
    """Return the ``names``, mention ``kinds`` and ``surrogates`` for each document key."""
    detected = _detect_pii(docs)
    mention, kind = F.col("mention"), F.col("kind")
    mentions = materialize(
        detected.select("key", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", classify_mention(mention))
        .withColumn("value", normalise_mention(kind, mention)),
        "mentions",
    )
    surrogates = assign_surrogates(mentions, key or _default_key(detected))
    formatted = match_mention_format(kind, mention, F.col("surrogate")).alias("written")
    return materialize(
        lookup_join(mentions, surrogates, ["kind", "value"], ["key", "place"])
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "kind", formatted))).alias(
                "found"
            )
        )
        .join(detected, "key")
        .selectExpr(
            "key", "names", "found.kind AS kinds", "found.written AS surrogates"
        ),
        "replacements",
    )


def _replace_pii(docs: DataFrame, key: str | None) -> DataFrame:
    """Return the columns of :func:`join_annotations` plus the pseudonymised ``text``."""
    original_text = F.col("doc.text")
    replaced_text = interleave(
        F.split(original_text, build_mention_pattern(F.col("names"))),
        F.col("surrogates"),
    )
    annotated = join_annotations(docs, _build_replacements(docs, key))
    return annotated.withColumn(
        "text", F.when(F.isnull("surrogates"), original_text).otherwise(replaced_text)
    )


def pseudonymise(
    docs: DataFrame, key: str | None = None, length_column: str | None = None
) -> DataFrame:
    """Replace PII in each document's text with surrogates, keeping all columns.

    Detects street, email and IP addresses, telephone, card, bank account and national id
    numbers, secrets, and names that have a title or a common given name, or that appear in a
    self-introduction. Once detected, a name's words are replaced throughout their document.
    Texts without PII, including null and empty ones, are returned unchanged, and duplicate rows
    get the same text. If given, ``length_column`` is set to the character count of each changed
    text.

    The same ``key`` gives the same surrogates in any corpus, except for rare collisions. It
    defaults to the session's ``spark.tillwise.surrogates.secret`` and then to a digest of the
    affected texts. The key appears in the query plan, so event logs are as sensitive as the input.
    """
    updates = {"text": F.col("text")}
    if length_column:
        length_if_unchanged = F.when(
            F.isnull("surrogates"), F.col("doc")[length_column]
        )
        updates[length_column] = length_if_unchanged.otherwise(F.length("text"))
    return restore_document_columns(_replace_pii(docs, key), **updates)


def pseudonymisation_report(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` from :func:`pseudonymise`, and mention ``kinds``."""
    kinds = F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds")
    return _replace_pii(docs.select("doc_id", "text"), key).select(
        "doc.doc_id", "text", kinds
    )
