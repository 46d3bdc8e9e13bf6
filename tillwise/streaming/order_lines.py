"""Streaming jobs for order lines. Orders, products and the catalog are static tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tillwise.cleaning.orders import LINE_DEDUP_KEYS
from tillwise.cleaning.shop import Shop, dated
from tillwise.functions.dates import epoch_day, is_before, utc_date
from tillwise.functions.money import cast_decimals_to_double, total
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources
from tillwise.streaming.sinks import (
    BATCH_BYTES,
    backlog,
    await_streams,
    refresh_aggregate_table,
    read_appended,
    start_append_sink,
    start_foreach_batch_sink,
)


def _pre_aggregate_chunks(
    df: DataFrame, keys: Sequence[str], column: str, agg: str
) -> DataFrame:
    """Pre-aggregate one column within each Arrow batch, before the shuffle.

    Spark's deduplication and custom stateful operators send every row to the task that holds its
    key's state, so a hot key from a retry storm or a best seller would overload that task.
    """
    keys, columns = list(keys), df.columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(column, agg)])
            )
            yield from groups.rename_columns([*keys, column]).select(
                columns
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)


def deduplicate_order_lines(items: DataFrame) -> DataFrame:
    """Deduplicate a stream of order lines, emitting each line when it first arrives."""
    # Both steps compare raw bytes, so add 0.0 to normalise -0.0 to 0.0.
    lines = items.withColumns(
        {name: F.col(name) + 0.0 for name in ("unit_price", "discount")}
    )
    pre_aggregated = _pre_aggregate_chunks(
        lines, LINE_DEDUP_KEYS, "order_item_id", "min"
    )
    return pre_aggregated.dropDuplicates(list(LINE_DEDUP_KEYS))


def customer_totals(shop: Shop, items: DataFrame, pending: DataFrame) -> DataFrame:
    """Compute each customer's last order time, order count and spend from a stream of raw lines.

    Streaming has no exact distinct count, so an order is counted when its first line arrives.
    ``pending`` is a static view of this run's input, used to detect hot keys.
    """
    sales = shop.sales_of(deduplicate_order_lines(items), pending)
    matched = lookup_join(
        items, shop.product_ids, "product_id", ["order_item_id"], census=pending
    )
    lines = matched.select("order_id", "order_item_id")
    orders = _pre_aggregate_chunks(lines, ["order_id"], "order_item_id", "min").select(
        "order_id"
    )
    orders = orders.dropDuplicates().join(shop.sold_orders, "order_id")
    events = orders.unionByName(sales.drop("order_id"), allowMissingColumns=True)
    return (
        dated(events)
        .where(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("order_id").alias("frequency"),
            total("net_revenue").alias("monetary"),
        )
    )


def running_daily_demand(purchases: DataFrame) -> DataFrame:
    """Emit the full history of ``units`` per ``day`` for each product in a micro-batch.

    A product's state has one entry per day, so its size is bounded by the date range.
    """

    def update_demand(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        days, units = (
            np.array(values, np.int64) for values in state.getOption or ([], [])
        )
        for batch in batches:
            days, day_indices = np.unique(
                np.append(days, batch["day"]), return_inverse=True
            )
            units = np.bincount(day_indices, np.append(units, batch["units"])).astype(
                np.int64
            )
        state.update((days.tolist(), units.tolist()))
        yield pd.DataFrame({"product_id": key[0], "day": days, "units": units})

    day = epoch_day("order_date").alias("day")
    units = F.col("quantity").cast("bigint")
    demand = purchases.select("product_id", day, units.alias("units"))
    daily = _pre_aggregate_chunks(demand, ["product_id", "day"], "units", "sum")
    return daily.groupBy("product_id").applyInPandasWithState(
        update_demand,
        daily.schema,
        "days array<int>, units array<bigint>",
        "update",
        "NoTimeout",
    )


def stock_alerts(daily_demand: DataFrame, products: DataFrame) -> DataFrame:
    """Return products whose cumulative demand exceeds their stock, with the stockout date.

    Each window partition has one row per day, so its size is bounded by the date range.
    """
    cumulative_units = F.sum("units").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    stock = products.select(
        "product_id", F.col("in_stock_units").alias("initial_stock")
    )
    return (
        daily_demand.withColumn("so_far", cumulative_units)
        .join(stock, "product_id")
        .where(F.col("so_far") > F.col("initial_stock"))
        .groupBy("product_id", "initial_stock")
        .agg(
            F.max("so_far").alias("units_purchased"),
            F.date_from_unix_date(F.min("day")).alias("stockout_date"),
        )
    )


def stream_dedup_order_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append order lines to a table, dropping duplicates caused by write retries."""
    store = Store(spark, output_dir)
    lines = deduplicate_order_lines(
        Sources(spark, data_dir).stream("order_items", batch_bytes)
    )
    await_streams(start_append_sink(lines, store, "distinct_order_items"))
    return read_appended(lines, store, "distinct_order_items")


def stream_daily_category_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain cleaned line counts, return counts and revenue per order date and category."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    lines = deduplicate_order_lines(shop.raw.stream("order_items", batch_bytes))
    name = "daily_category_revenue"
    keys = ["sale_date", "category"]
    with backlog(shop.raw, "order_items", store, name) as pending:
        daily_revenue = (
            dated(shop.sales_of(lines, pending))
            .groupBy(utc_date("order_date").alias("sale_date"), "category")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(F.col("quantity") < 0).alias("return_lines"),
                total("net_revenue").alias("net_revenue"),
            )
        )
        return cast_decimals_to_double(
            refresh_aggregate_table(daily_revenue, store, name, keys)
        )


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each customer's RFM inputs, upserting only the customers changed in each batch."""
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    with backlog(shop.raw, "order_items", store, "customer_totals") as pending:
        totals = customer_totals(
            shop, shop.raw.stream("order_items", batch_bytes), pending
        )
        return cast_decimals_to_double(
            refresh_aggregate_table(totals, store, "customer_totals", ["customer_id"])
        )


def stream_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    stock_date: date = date(2024, 1, 1),
) -> DataFrame:
    """Alert when a product's purchases since ``stock_date`` exceed its stock on that date.

    The stream tracks daily demand per product. After each batch, alerts for the affected products
    are recomputed from their full history, so a late line can move a stockout date earlier.
    Demand only increases, so alerts never need to be retracted.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, output_dir)
    lines = deduplicate_order_lines(shop.raw.stream("order_items", batch_bytes))
    name = "stock_alerts"
    keys = ["product_id"]
    stock = shop.stock

    def upsert_alerts(batch: DataFrame) -> None:
        # Materialize first, because a join may skip rows that the stateful operator must process.
        store.upsert(name, stock_alerts(materialize(batch, "demand"), stock), keys)

    with backlog(shop.raw, "order_items", store, name) as pending:
        purchases = shop.purchases_of(lines, pending).where(
            ~is_before("order_date", stock_date)
        )
        daily_demand = running_daily_demand(purchases)
        await_streams(
            start_foreach_batch_sink(daily_demand, store, name, upsert_alerts)
        )
    return store.read_or_create(name, stock_alerts(daily_demand, stock).schema, keys)
