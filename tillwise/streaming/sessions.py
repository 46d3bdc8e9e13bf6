"""Streaming jobs for web traffic and session-to-order conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.cleaning.orders import is_sold
from tillwise.functions.dates import epoch_day, parse_timestamp, utc_hour, utc_month
from tillwise.functions.money import to_decimal, safe_divide
from tillwise.operators.joins import has_hot_key, is_skewed, lookup_join
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources, file_stream_options
from tillwise.streaming.sinks import (
    BATCH_BYTES,
    await_streams,
    refresh_aggregate_table,
    read_appended,
    start_append_sink,
    start_foreach_batch_sink,
)

CUSTOMER_DAY_KEYS = ["customer_id", "day"]
EVENT_IDS = ["session_id", "order_id"]


def hourly_traffic(sessions: DataFrame) -> DataFrame:
    """Compute raw session count, mean duration and mean page views per UTC hour and device."""
    minutes = to_decimal("duration_minutes")
    return (
        sessions.withColumn("hour_start", utc_hour(parse_timestamp("session_date")))
        .where(F.isnotnull("hour_start"))
        .groupBy("hour_start", "device")
        .agg(
            F.count("*").alias("session_count"),
            safe_divide(F.sum(minutes), F.count("duration_minutes")).alias(
                "avg_duration_minutes"
            ),
            F.avg("pages_viewed").alias("avg_pages_viewed"),
        )
    )


def customer_events(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Union raw sessions and sold orders into events, each with a session ID or an order ID."""
    session_events = sessions.select(
        "customer_id",
        parse_timestamp("session_date").alias("time"),
        "session_id",
        "device",
    )
    order_events = orders.where(is_sold()).select(
        "customer_id", parse_timestamp("order_date").alias("time"), "order_id"
    )
    return (
        session_events.unionByName(order_events, allowMissingColumns=True)
        .withColumn("day", epoch_day("time"))
        .dropna(subset=CUSTOMER_DAY_KEYS)
    )


def _with_subsequent_orders(events: DataFrame) -> DataFrame:
    """Add the count and the first of the customer's same-day orders at or after each event.

    Events with no such order are dropped.
    """
    rest_of_day = Window.partitionBy(*CUSTOMER_DAY_KEYS).orderBy(F.desc("time"))
    order = F.when(F.col("orders") > 0, F.struct("time", "order_id"))
    return events.withColumns(
        {
            "order_count": F.sum("orders").over(rest_of_day),
            "first": F.min(order).over(rest_of_day),
        }
    ).where(F.col("order_count") > 0)


def _match_sessions_to_orders(events: DataFrame) -> DataFrame:
    flagged_events = events.withColumn("orders", F.isnotnull("order_id").cast("int"))
    return (
        _with_subsequent_orders(flagged_events)
        .where(F.isnotnull("session_id"))
        .drop("orders")
    )


def _match_skewed_sessions_to_orders(events: DataFrame) -> DataFrame:
    """Match sessions to orders, pre-aggregating by second to bound the window partition size."""
    per_second = events.groupBy(*CUSTOMER_DAY_KEYS, "time").agg(
        F.count("order_id").alias("orders"), F.min("order_id").alias("order_id")
    )
    order_stats = _with_subsequent_orders(per_second).select(
        "customer_id", "time", "order_count", "first"
    )
    sessions = events.where(F.isnotnull("session_id"))
    return lookup_join(sessions, order_stats, ["customer_id", "time"], ["session_id"])


def converted_sessions(events: DataFrame, customer_days: DataFrame) -> DataFrame:
    """Return sessions in ``customer_days`` followed by a same-day order from the same customer.

    A window in descending time order tracks the running order count and the earliest order.
    This avoids pairing every session with every order, which would be quadratic for bot accounts.
    """

    def filter_to_days(df: DataFrame) -> DataFrame:
        return lookup_join(df, customer_days, CUSTOMER_DAY_KEYS, EVENT_IDS, "left_semi")

    if is_skewed(events, *CUSTOMER_DAY_KEYS):
        is_hot_key = has_hot_key(events, *CUSTOMER_DAY_KEYS)
        matched = _match_sessions_to_orders(
            filter_to_days(events.where(~is_hot_key))
        ).unionByName(
            _match_skewed_sessions_to_orders(filter_to_days(events.where(is_hot_key)))
        )
    else:
        matched = _match_sessions_to_orders(filter_to_days(events))
    return matched.select(
        "session_id",
        "customer_id",
        "device",
        "order_count",
        F.col("first.order_id").alias("first_order_id"),
        (F.unix_seconds("first.time") - F.unix_seconds("time")).alias(
            "seconds_to_order"
        ),
    )


def stream_hourly_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain web traffic metrics per hour and device; late sessions update their event hour."""
    traffic = hourly_traffic(
        Sources(spark, data_dir).stream("web_sessions", batch_bytes)
    )
    store = Store(spark, output_dir)
    return refresh_aggregate_table(
        traffic, store, "hourly_sessions", ["hour_start", "device"]
    )


def stream_session_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Find sessions followed by a same-day purchase, regardless of which event arrives first.

    Both streams are appended to the ``customer_events`` log, which is partitioned by month. A
    second query streams from the log. For each batch, it recomputes and upserts the matches for
    the affected customer-days, reading only the relevant month partitions.
    """
    sources = Sources(spark, data_dir)
    store = Store(spark, output_dir)
    events = customer_events(
        sources.stream("web_sessions", batch_bytes),
        sources.stream("shop_orders", batch_bytes),
    ).withColumn("month", utc_month("time"))
    await_streams(start_append_sink(events, store, "customer_events", "month"))
    event_log = read_appended(events, store, "customer_events")

    def upsert_matches(batch: DataFrame) -> None:
        affected_days = materialize(
            batch.select("month", *CUSTOMER_DAY_KEYS).distinct(), "days"
        )
        months, min_day = affected_days.agg(
            F.collect_set("month"), F.min("day")
        ).first()
        # Within a month partition, the day filter skips older files using Parquet statistics.
        recent_events = event_log.where(
            F.col("month").isin(months) & (F.col("day") >= min_day)
        )
        matches = converted_sessions(recent_events, affected_days.drop("month"))
        store.upsert("session_conversions", matches, ["session_id"])

    reader = spark.readStream.schema(events.schema).options(
        **file_stream_options(batch_bytes)
    )
    log_stream = reader.parquet(f"{store.root.path}/customer_events")
    await_streams(
        start_foreach_batch_sink(
            log_stream, store, "session_conversions", upsert_matches
        )
    )
    if not store.exists("session_conversions"):
        upsert_matches(event_log)
    return store.read("session_conversions")
