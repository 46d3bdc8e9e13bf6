"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key is hot if its rows fill at least this fraction of an average partition.
HOT_PARTITION_SHARE = 0.25
# Maximum number of keys that Spark's approx_top_k sketch can track.
MAX_TRACKED_KEYS = 1_000_000
# Salted keys hash to arbitrary partitions, so an even load needs many small salt buckets.
SALTS_PER_PARTITION = 16
# Target rows per task when grouping, sorting or joining a large table.
TASK_ROWS = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, raised if a task would exceed ``TASK_ROWS`` rows."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / TASK_ROWS))


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the file-based size estimate is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to their types in ``df``, so hashes match across tables."""
    return F.xxhash64(*[F.col(key).cast(df.schema[key].dataType) for key in keys])


@dataclass
class _FrameStats:
    """A DataFrame's row count and its hot keys for each set of key columns."""

    rows: int | None = None
    hot: dict[tuple[str, ...], dict[int, float]] = field(default_factory=dict)


@lru_cache(maxsize=256)
def _cached_stats(plan_hash: int, size: int, ways: int) -> _FrameStats:
    """Return a DataFrame's cached statistics. Stale entries affect only partition balance."""
    return _FrameStats()


def _get_frame_stats(df: DataFrame) -> _FrameStats:
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    return _cached_stats(df.semanticHash(), _estimated_bytes(df), shuffle_partitions)


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[dict[int, float]]:
    """Return a mapping of hot key hash to row share for each set of key columns.

    All sets are sketched in one pass. Results are cached until the files change size, and are
    shared between DataFrames that read the same files with the same plan.
    """
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    stats = _get_frame_stats(df)
    cache = stats.hot
    if uncached := [tuple(keys) for keys in key_sets if tuple(keys) not in cache]:
        min_share = HOT_PARTITION_SHARE / shuffle_partitions
        sketch_sizes = [
            F.lit(min(math.ceil(factor / min_share), MAX_TRACKED_KEYS))
            for factor in (1, 10)
        ]
        sketches = [
            F.call_function("approx_top_k", _key_hash(df, k), *sketch_sizes)
            for k in uncached
        ]
        row_count, *top_k_results = df.agg(F.count("*"), *sketches).first()
        stats.rows = row_count
        for keys, top_keys in zip(uncached, top_k_results):
            cache[keys] = {
                hash_value: n / row_count
                for hash_value, n in top_keys
                if n >= max(min_share * row_count, 2)
            }
    return [cache[tuple(keys)] for keys in key_sets]


def is_skewed(df: DataFrame, *keys: str) -> bool:
    """Return whether shuffling ``df`` by ``keys`` would produce a skewed partition."""
    return any(find_hot_keys(df, keys))


def has_hot_key(df: DataFrame, *keys: str) -> Column:
    """Return a predicate matching the hot keys of ``df``; it also works on other DataFrames."""
    return _key_hash(df, keys).isin(*find_hot_keys(df, keys)[0])


def required_partition_count(df: DataFrame) -> int | None:
    """Return a partition count that respects ``TASK_ROWS``, or None if a task per core suffices."""
    stats = _get_frame_stats(df)
    if stats.rows is None:
        stats.rows = df.count()
    spark = df.sparkSession
    num_tasks = math.ceil(stats.rows / TASK_ROWS)
    shuffle_partitions = get_shuffle_partitions(spark)
    return (
        max(num_tasks, shuffle_partitions)
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_size(
    df: DataFrame, *keys: str, census: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the row count.

    Spark sizes partitions by compressed bytes, but narrow rows need many times more memory once
    grouped and sorted. ``census`` is a proxy DataFrame with a similar row count that is cheaper
    to count.
    """
    num_partitions = required_partition_count(df if census is None else census)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def sized_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    *,
    censuses: Sequence[DataFrame],
) -> DataFrame:
    """Join two tables with one or a few rows per key, keeping partition sizes bounded.

    ``censuses`` are proxy DataFrames that are cheap to count. The largest determines the
    partition count, so it should have roughly as many rows as the larger table, or more.
    """
    if num_partitions := max(
        required_partition_count(census) or 0 for census in censuses
    ):
        left = left.repartition(num_partitions, on)
        right = right.repartition(num_partitions, on)
    return left.join(right, on, how)


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    *,
    census: DataFrame | None = None,
    fans_out: bool = False,
) -> DataFrame:
    """Join a fact table to a lookup table with one or a few rows per key, handling skew.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are detected in one
    pass and their fact rows are salted with a hash of ``salt_cols``, which is deterministic
    across task retries. Only lookup rows with hot keys are replicated, once per salt value.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``census`` is a proxy DataFrame with
    roughly the same keys as ``fact_df`` that is cheaper to scan, such as its raw source table.
    Set ``fans_out`` when each fact row expands into many rows. Spark sizes tasks by their input
    and would use too few, so the join is then pinned to the full shuffle partition count. Large
    fact tables get enough partitions to keep each task within ``TASK_ROWS``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)

    if fits_broadcast(lookup_df):
        fact_df = (
            fact_df.repartition(num_partitions, *keys, *salt_cols)
            if fans_out
            else fact_df
        )
        return fact_df.join(F.broadcast(lookup_df), keys, how)

    census = fact_df if census is None else census
    (hot_keys,) = find_hot_keys(census, keys)
    required_partitions = required_partition_count(census)
    num_partitions = required_partitions or num_partitions

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if required_partitions and how in ("left_semi", "left_anti"):
            # Spark would push a semi or anti join below a repartition of the fact table.
            right = right.repartition(num_partitions, *join_keys)
        elif required_partitions or fans_out:
            left = left.repartition(num_partitions, *join_keys)
        return left.join(right, join_keys, how)

    if not hot_keys:
        return shuffle_join(fact_df, lookup_df, keys)

    # Round salt counts up to powers of two so a few set lookups cover any number of hot keys.
    key_hash = _key_hash(census, keys)
    hashes_by_salt_count = defaultdict(list)
    for hash_value, share in hot_keys.items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(share * num_partitions * SALTS_PER_PARTITION))
        ].append(hash_value)
    salt_count = F.coalesce(
        *[
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ],
        F.lit(1),
    )
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(*salt_cols), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")
