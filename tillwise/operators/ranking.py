"""Ranking and running sums that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import zero_if_null
from tillwise.sources.scratch import materialize


def top_k(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1000, Spark limits each group to ``k`` rows per task before the shuffle, so
    even very large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = F.struct(
        (-F.col(count_col)).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.isnotnull(value_col), sort_key))["value"]


def running_sums(
    df: DataFrame, order_by: Sequence[Column | str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add running sums over the whole DataFrame. ``order_by`` must not produce ties.

    For each name in ``sums``, the result contains the running sum and a ``<name>_total`` column
    with the grand total. Summing the constant 1 gives each row's rank.

    Rows are range-partitioned evenly. Each partition is summed independently, then offset by
    the totals of the preceding partitions. The partitions are materialized first because Spark
    resamples the range boundaries each time it executes the plan.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id()),
        "slices",
    )
    partition_order = Window.orderBy("_slice")
    preceding_window = partition_order.rowsBetween(Window.unboundedPreceding, -1)
    total_window = partition_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy("_slice")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            "_slice",
            *[
                zero_if_null(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in sums
            ],
            *[F.sum(name).over(total_window).alias(f"{name}_total") for name in sums],
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: the offsets have one row per shuffle partition, regardless of input size.
    return partitioned_df.join(F.broadcast(offsets_df), "_slice").select(
        *df.columns,
        *[
            (F.col(f"_before_{n}") + F.sum(v).over(running_window)).alias(n)
            for n, v in sums.items()
        ],
        *[f"{name}_total" for name in sums],
    )
