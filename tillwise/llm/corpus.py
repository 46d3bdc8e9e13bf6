"""Read a corpus and join annotations to its documents without shuffling the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"
# Maximum number of 64-bit words in a Bloom filter, which also caps the rows broadcast.
BLOOM_FILTER_WORDS = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the id string's CRC-32 modulo ``num_folds`` is ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a join key that identifies a document even if its id is null or not unique.

    A 32-bit text hash distinguishes texts that share an id. Null ids use the full 64-bit hash.
    """
    digest = F.xxhash64("text")
    variant = F.when(F.isnull("doc_id"), digest).otherwise(
        F.shiftrightunsigned(digest, 32)
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), variant.alias("variant")
    )


def text_digest() -> Column:
    """Return a 128-bit digest of the text, treating null as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key is definitely not.

    The Bloom filter has a bounded size. Only the candidate rows need to be shuffled for a join.
    More keys produce more candidates, but the broadcast never exceeds that bound.
    """
    digest = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(digest, 6), F.lit(BLOOM_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), digest.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed_df.where(may_match).select(*df.columns), probed_df.where(
        ~may_match
    ).select(*df.columns)


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join annotations to the documents, nesting each document in the struct ``doc``.

    ``annotations_df`` is a materialized table with one row per ``key``, a :func:`document_key`.
    """
    keyed_df = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, annotations_df, "key")
    return candidates_df.join(annotations_df, "key", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose :func:`document_key` is a ``key`` in the materialized ``excluded_df``."""
    keyed_df = docs.select(F.struct("*").alias("doc"), document_key().alias("key"))
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, excluded_df, "key")
    return (
        candidates_df.join(excluded_df, "key", "left_anti")
        .unionByName(unmatched_df)
        .select("doc.*")
    )


def restore_document_columns(annotated_df: DataFrame, **overrides: Column) -> DataFrame:
    """Unnest the ``doc`` struct from :func:`join_annotations`, applying any column overrides."""
    doc = F.col("doc")
    for name, value in overrides.items():
        doc = doc.withField(name, value)
    return annotated_df.select(doc.alias("doc")).select("doc.*")
