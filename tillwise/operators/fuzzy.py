"""Fuzzy join on strings within edit distance 1, without an all-pairs comparison per block.

Each string is split into segments and gets one blocking key per segment, hashed from everything
*except* that segment. A single edit affects a single segment, so two strings within one edit
always share a key. Strings that share a key are otherwise identical, so candidate sets stay
small. Short strings have one segment per character; long strings use longer segments, which
keeps the cost linear in string length.

Strings that share a key for a segment in one half are identical in the other half. Each string
is therefore shuffled only once per half and exploded into segments after the shuffle. Halves
with a hot key are exploded before the shuffle to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import TASK_ROWS, has_hot_key, get_shuffle_partitions
from tillwise.sources.scratch import materialize

MAX_SEGMENTS = 24


def _context_hash(block_cols: Sequence[str]) -> Column:
    """Hash the text excluding ``_count`` segments from ``_first``, assuming length ``_length``."""
    length = F.col("_length")
    first = F.col("_first")
    count = F.col("_count")
    start, end = (
        F.floor(n * length / F.col("_pieces")).cast("int")
        for n in (first, first + count)
    )
    context = F.left("_text", start), F.right("_text", (length - end).cast("int"))
    return F.xxhash64(*block_cols, length, first, count, *context)


def _split_runs(runs_df: DataFrame, step: Column) -> DataFrame:
    """Split each run of ``_count`` segments into runs of at most ``step`` segments."""
    end = F.col("_first") + F.col("_count")
    return (
        runs_df.withColumn("_next", F.explode(F.sequence("_first", end - 1, step)))
        .withColumns(
            {"_first": F.col("_next"), "_count": F.least(step, end - F.col("_next"))}
        )
        .drop("_next")
    )


def _partition_by_blocking_key(
    texts_df: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Return one row per segment, co-locating rows with the same ``_key`` in one ``_task``."""
    num_segments = F.greatest(F.least("_length", F.lit(MAX_SEGMENTS)), F.lit(1)).cast(
        "int"
    )
    unsplit_df = texts_df.withColumns(
        {"_pieces": num_segments, "_first": F.lit(0), "_count": num_segments}
    )
    # Size partitions by segment count: key generation costs far more than the input size suggests.
    (total_segments,) = unsplit_df.agg(F.sum("_pieces")).first()
    num_partitions = max(
        get_shuffle_partitions(texts_df.sparkSession),
        math.ceil((total_segments or 0) / (2 * TASK_ROWS)),
    )
    halves_df = _split_runs(unsplit_df, F.ceil(F.col("_pieces") / 2).cast("int"))
    halves_df = halves_df.withColumn("_key", _context_hash(block_cols))
    runs_df = _split_runs(
        halves_df, F.when(has_hot_key(halves_df, "_key"), 1).otherwise(F.col("_count"))
    )
    runs_df = runs_df.drop("_key").withColumn(
        "_task", F.pmod(_context_hash(block_cols), num_partitions).cast("int")
    )
    segments_df = _split_runs(
        runs_df.repartitionById(num_partitions, "_task"), F.lit(1)
    )
    return segments_df.withColumn("_key", _context_hash(block_cols))


def within_one_edit(
    probe_df: DataFrame,
    target_df: DataFrame,
    text_col: str,
    block_cols: Sequence[str] = (),
) -> DataFrame:
    """Return distinct (``block_cols``, ``text_col``, ``near_text``) rows with ``edits`` of 0 or 1.

    ``text_col`` comes from ``probe_df`` and ``near_text`` from ``target_df``; ``block_cols`` must
    match exactly. An edit inserts, deletes or substitutes one code point. Both sides are
    deduplicated first, so a frequent string costs no more to match than a rare one.
    """
    tagged_probes_df, tagged_targets_df = (
        df.select(
            *block_cols,
            F.col(text_col).alias("_text"),
            F.lit(is_probe).alias("_wanted"),
        )
        for df, is_probe in ((probe_df, True), (target_df, False))
    )
    texts_df = materialize(
        tagged_probes_df.union(tagged_targets_df).dropna().distinct(), "texts"
    )
    length = F.length("_text").cast("bigint")
    tolerance = F.col("_wanted").cast("int")
    texts_df = texts_df.withColumn(
        "_length", F.explode(F.sequence(length - tolerance, length + tolerance))
    )
    candidates = F.collect_list(F.when(~F.col("_wanted"), F.col("_text")))
    return (
        _partition_by_blocking_key(texts_df, block_cols)
        .withColumn(
            "_near", candidates.over(Window.partitionBy("_key", "_task", *block_cols))
        )
        .where("_wanted")
        .select(
            *block_cols,
            F.col("_text").alias(text_col),
            F.explode("_near").alias("near_text"),
        )
        .select(
            *block_cols,
            text_col,
            "near_text",
            F.levenshtein(text_col, "near_text", 1).alias("edits"),
        )
        .where(F.col("edits") >= 0)
        .distinct()
    )
