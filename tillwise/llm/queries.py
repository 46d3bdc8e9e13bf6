"""Queries that run each operator with production parameters on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.corpus import in_fold, read_table
from tillwise.llm.decontamination import compute_benchmark_overlap
from tillwise.llm.expressions import total_length
from tillwise.llm.language import identify_languages, train_language_model
from tillwise.llm.near_duplicates import near_duplicate_clusters
from tillwise.llm.packing import pack_batches, pack_documents
from tillwise.llm.pii import pseudonymisation_report
from tillwise.llm.quality_classifier import score_quality, train_quality_model
from tillwise.llm.quality_rules import evaluate_quality_rules
from tillwise.llm.repeats import remove_repeated_bytes
from tillwise.llm.tokens import count_tokens
from tillwise.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)

CONTEXT_TOKENS = 2048


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    return identify_languages(docs, train_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score and label, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates and report the replacements."""
    report = pseudonymisation_report(read_table(spark, data_dir, "documents"))
    return report.withColumn("n_replaced", F.size("kinds").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans each document repeats from earlier ones and a digest of the remainder."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the quality rules and the baseline length and repetition checks."""
    n_words = F.col("n_words")
    base_failed = (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("passed")).alias("kept"),
        "quality",
    )


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign every sequence of every document to a length bucket, batch and slot."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return pack_batches(counts, max_length=CONTEXT_TOKENS)


def padded_batches(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Return the sequences of ``training_batches`` with their padded token ids, in batch order."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path, pad_id, max_length=CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap: matched word count, spans and items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a weakly supervised quality classifier and flag those to keep."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs)).withColumn(
        "kept", F.col("score") >= 0.5
    )
