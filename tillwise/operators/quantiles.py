"""Exact quantiles for datasets of any size.

Spark's ``percentile`` collects every distinct value in one task. Here each pass only counts
values per histogram bucket, and the next pass refines the buckets that contain a target rank.
Only bucket counts are shuffled, and since each pass narrows the range by a factor of several
thousand, one to three passes are usually enough.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Histogram buckets per pass. The first pass uses a log scale with this many per factor of e.
CELLS = 8192
# ``percentile_approx`` accuracy where a one-pass estimate suffices; rank error is 1 / accuracy.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class _ValueRange:
    """A bucket of ``size`` values in [``low``, ``high``], preceded by ``below`` smaller values."""

    column: str
    low: Decimal | float
    high: Decimal | float
    below: int
    size: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size

    def value_at(self, rank: int) -> Decimal | float | None:
        """Return the value at ``rank`` if the bucket's bounds determine it, otherwise None."""
        if rank == self.below or self.low == self.high:
            return self.low
        return self.high if rank == self.below + self.size - 1 else None


@dataclass(frozen=True)
class _QuantileSearch:
    """A search for the quantiles at ``levels`` (0 to 1) of one bucket or the whole column."""

    column: str
    levels: Sequence[float]
    within: _ValueRange | None = None

    def cell_number(self) -> Column:
        """Return a bucket index that is non-decreasing in the value; null outside the range."""
        value = F.col(self.column)
        if self.within is None:
            scaled = F.signum(value) * F.log1p(F.abs(value.cast("double")))
            return F.floor(scaled * CELLS)
        low, high = self.within.low, self.within.high
        offset = value - F.lit(low if isinstance(low, float) else Decimal(low))
        scaled = offset.cast("double") / float(Fraction(high) - Fraction(low))
        return F.when(value.between(low, high), F.floor(scaled * CELLS))


def _run_search_pass(
    df: DataFrame, searches: list[_QuantileSearch]
) -> tuple[list[_ValueRange], dict[str, int]]:
    """Return the buckets around each search's levels and the searched value count per column."""
    entries = [
        F.struct(
            F.lit(index).alias("search"),
            search.cell_number().alias("cell"),
            F.col(search.column).alias("value"),
        )
        for index, search in enumerate(searches)
    ]
    search_window = Window.partitionBy("search")
    levels = F.array(
        *[F.lit([float(level) for level in search.levels]) for search in searches]
    )

    def is_near_level(level: Column) -> Column:
        position = level * (F.col("seen") - 1)
        return position.between(F.col("below") - 1, F.col("below") + F.col("size"))

    rows = (
        df.select(F.inline(F.array(*entries)))
        .where(F.isnotnull("cell"))
        .groupBy("search", "cell")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
        .withColumns(
            {
                "below": F.sum("size").over(search_window.orderBy("cell"))
                - F.col("size"),
                "seen": F.sum("size").over(search_window),
            }
        )
        .where(F.exists(levels[F.col("search")], is_near_level))
        .collect()  # At most three buckets per level.
    )
    buckets, counts = [], {}
    for row in rows:
        search = searches[row.search]
        rank_offset = search.within.below if search.within else 0
        buckets.append(
            _ValueRange(
                search.column, row.low, row.high, rank_offset + row.below, row.size
            )
        )
        counts[search.column] = row.seen
    return buckets, counts


def _find_values_at_ranks(
    df: DataFrame, ranks: set[tuple[str, int]], buckets: list[_ValueRange]
) -> dict[tuple[str, int], Fraction]:
    """Resolve the value at each (column, rank) by iteratively refining the bucket containing it."""
    resolved = {}
    while True:
        unresolved: dict[_ValueRange, list[float]] = {}
        for column, rank in ranks - resolved.keys():
            bucket = next(
                bucket
                for bucket in buckets
                if bucket.column == column and bucket.holds(rank)
            )
            value = bucket.value_at(rank)
            if value is None:
                unresolved.setdefault(bucket, []).append(
                    (rank - bucket.below) / (bucket.size - 1)
                )
            else:
                resolved[column, rank] = Fraction(str(value))
        if not unresolved:
            return resolved
        searches = [
            _QuantileSearch(bucket.column, levels, bucket)
            for bucket, levels in unresolved.items()
        ]
        buckets, _ = _run_search_pass(df, searches)


def exact_quantiles(
    df: DataFrame, levels: Mapping[str, Sequence[float]]
) -> dict[str, list[Fraction]]:
    """Compute linearly interpolated quantiles of numeric columns without rounding error.

    Doubles must be finite and are interpreted as their shortest decimal representation.
    ``levels`` maps each column to quantile levels from 0 to 1. Nulls are ignored, and a column
    with no values yields an empty list. ``df`` is scanned once per pass, so it should be
    materialized.
    """
    buckets, counts = _run_search_pass(
        df,
        [_QuantileSearch(column, col_levels) for column, col_levels in levels.items()],
    )
    positions = {
        column: [Fraction(str(level)) * (count - 1) for level in levels[column]]
        for column, count in counts.items()
    }
    ranks = {
        (column, rank)
        for column in positions
        for position in positions[column]
        for rank in (math.floor(position), math.ceil(position))
    }
    values = _find_values_at_ranks(df, ranks, buckets)

    def interpolate(column: str, position: Fraction) -> Fraction:
        lower = values[column, math.floor(position)]
        upper = values[column, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        c: [interpolate(c, position) for position in positions.get(c, [])]
        for c in levels
    }


def integer_median(df: DataFrame, column: str) -> int | None:
    """Return an integer column's exact median truncated toward zero, or None without values."""
    median = exact_quantiles(df, {column: [0.5]})[column]
    return math.trunc(median[0]) if median else None


def to_decimal(quantile: Fraction) -> Decimal:
    """Convert a quantile to a decimal that Spark can compare with its source column."""
    return Decimal(quantile.numerator) / Decimal(quantile.denominator)
