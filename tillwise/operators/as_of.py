"""As-of join that matches each row to its latest event without a many-to-many range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import epoch_day
from tillwise.operators.joins import has_hot_key, is_skewed, lookup_join
from tillwise.sources.scratch import materialize


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Add an ``event`` struct with the latest event for each probe's key at or before its time.

    Both DataFrames need the ``key`` and ``time_col`` columns; a null in either never matches. Ties
    on time go to the event with the greatest remaining columns. Non-skewed keys need one shuffle;
    only rows with hot keys use the more expensive path that partitions them by day.
    """
    payload_cols = [
        column for column in events.columns if column not in (key, time_col)
    ]
    events = events.select(
        key, time_col, F.struct(time_col, *payload_cols).alias("event")
    )
    keys = probes.select(key).union(events.select(key))
    if not is_skewed(keys, key):
        return _as_of_join_by_key(probes, events, key, time_col)
    is_hot = has_hot_key(keys, key)
    return _as_of_join_by_key(
        probes.where(~is_hot), events.where(~is_hot), key, time_col
    ).unionByName(
        _as_of_join_by_day(
            probes.where(is_hot), events.where(is_hot), key, time_col, salt_cols
        )
    )


def _as_of_join_by_key(
    probes: DataFrame, events: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Union probes with events and forward-fill the latest event within each key."""
    can_match = F.isnotnull(key) & F.isnotnull(time_col)
    running_window = Window.partitionBy(key).orderBy(time_col)
    return (
        probes.unionByName(events, allowMissingColumns=True)
        .withColumn(
            "latest", F.max(F.when(can_match, F.col("event"))).over(running_window)
        )
        .where(F.isnull("event"))
        .select(*probes.columns, F.col("latest").alias("event"))
    )


def _as_of_join_by_day(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Forward-fill distinct timestamps per key and day, seeded with the latest earlier event.

    Even for a hot key, a window partition has at most one row per second of a day, or one per day.
    """
    timestamps = materialize(
        probes.select(key, time_col, F.lit(True).alias("is_asked"))
        .unionByName(events, allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max("event").alias("event"), F.bool_or("is_asked").alias("is_asked")),
        "timeline",
    )
    timeline = timestamps.dropna(subset=[key, time_col]).withColumn(
        "day", epoch_day(time_col)
    )

    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        timeline.groupBy(key, "day")
        .agg(F.max("event").alias("event"), F.bool_or("is_asked").alias("is_needed"))
        .withColumn("event", F.max("event").over(prior_days_window))
        .where(F.col("is_needed") & F.isnotnull("event"))
        .drop("is_needed")
    )
    # Seed rows have a null timestamp, so they sort first within their day.
    running_window = Window.partitionBy(key, "day").orderBy(time_col)
    matches = (
        timeline.unionByName(seed_events, allowMissingColumns=True)
        .withColumn("event", F.max("event").over(running_window))
        .where(F.col("is_asked") & F.isnotnull("event"))
        .select(key, time_col, "event")
    )
    return lookup_join(probes, matches, [key, time_col], salt_cols, "left")
