"""Column expressions for arrays and spans (structs of ``start`` and ``end``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. In a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def spans_or_empty(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent ranges into spans. Starts and ends may be in any order."""

    def merge_sorted(bounds: Column) -> Column:
        sorted_starts = bounds["opens"]
        sorted_ends = bounds["closes"]
        span_starts = F.filter(
            sorted_starts,
            lambda pos, i: F.coalesce(pos > F.get(sorted_ends, i - 1), F.lit(True)),
        )
        span_ends = F.filter(
            sorted_ends,
            lambda pos, i: F.coalesce(pos < F.get(sorted_starts, i + 1), F.lit(True)),
        )
        return F.arrays_zip(span_starts, span_ends).cast(SPANS_TYPE)

    bounds = F.struct(
        F.sort_array(starts).alias("opens"), F.sort_array(ends).alias("closes")
    )
    return let(bounds, merge_sorted)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def byte_range(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte spans from a text and return the remaining UTF-8 bytes."""

    def concat_gaps(data: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("long")),
            F.array_append(spans["start"], F.length(data).cast("long")),
            lambda start, end: byte_range(data, start, end).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return F.when(text.isNotNull(), let(text.cast("binary"), concat_gaps))


def align_spans_to_utf8(text: Column, spans: Column) -> Column:
    """Shrink byte spans to UTF-8 character boundaries, dropping any that become empty."""

    def align_spans(data: Column) -> Column:
        def find_boundary(pos: Column, step: int) -> Column:
            candidates = [pos + step * n for n in range(4)]
            is_continuation = [
                byte_range(data, p, p + 1).between(b"\x80", b"\xbf") for p in candidates
            ]
            return F.coalesce(
                *[F.when(~flag, p) for p, flag in zip(candidates, is_continuation)], pos
            )

        aligned = F.transform(
            spans,
            lambda s: F.struct(find_boundary(s.start, 1), find_boundary(s.end, -1)),
        )
        return F.filter(aligned.cast(SPANS_TYPE), lambda s: s.start < s.end)

    return let(text.cast("binary"), align_spans)
