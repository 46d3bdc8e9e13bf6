"""Incremental upserts of the supplier's catalog updates into the stock table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.products import catalog_stock
from tillwise.incremental.backlog import DEFAULT_BATCHES, split_id_ranges
from tillwise.session import concurrently
from tillwise.sources.inbox import CATALOG_FEED, loaded_rows, parse_deliveries
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

TABLE = "catalog_stock"


def extract_stock_updates(inbox_lines: DataFrame) -> DataFrame:
    """Return the valid catalog rows that have both a SKU and a stock level."""
    valid_rows = loaded_rows(parse_deliveries(inbox_lines, CATALOG_FEED))
    return valid_rows.select(
        "sku", "in_stock_units", "delivered_on", "line_id", "file_name"
    ).dropna()


class StockTable:
    """Persisted table with one row per SKU, holding its stock level and source delivery.

    An update only overwrites an older delivery, so merges are idempotent and order-independent.
    Each commit also records the inbox high-water mark, so later runs skip processed files.
    """

    def __init__(self, store: Store):
        self.store = store

    def start(self, catalog: DataFrame) -> None:
        """Initialise the table from the full catalog if it does not exist yet."""
        if not self.store.exists(TABLE):
            initial_stock = catalog_stock(catalog).select(
                "sku",
                "in_stock_units",
                F.lit(None).cast("date").alias("delivered_on"),
                F.lit(None).cast("bigint").alias("line_id"),
                F.lit(None).cast("string").alias("file_name"),
                F.lit("kept").alias("merge_action"),
            )
            self.store.upsert(TABLE, initial_stock, ["sku"])

    def unread(self, inbox_lines: DataFrame) -> DataFrame:
        """Return inbox lines past the high-water mark, plus the headers needed to validate them."""
        high_water_mark = self.store.note(TABLE).get("read_through")
        if high_water_mark is None:
            return inbox_lines
        return inbox_lines.where(
            (F.col("line_id") > high_water_mark) | (F.col("line_no") == 1)
        )

    def merge(self, updates: DataFrame, read_through: int | None = None) -> None:
        """Upsert :func:`extract_stock_updates` rows in one commit, writing only changed SKUs."""
        record = F.struct("delivered_on", "line_id", "in_stock_units", "file_name")
        existing = self.store.read(TABLE).select(
            "sku", record.alias("held"), "merge_action"
        )
        was_in_catalog = F.col("merge_action").isin("kept", "updated")
        changes = (
            updates.groupBy("sku")
            .agg(F.max(record).alias("offered"))
            .join(existing, "sku", "left")
            .where(F.isnull("held") | (F.col("offered") > F.col("held")))
            .withColumn(
                "merge_action", F.when(was_in_catalog, "updated").otherwise("inserted")
            )
            .select("sku", "offered.*", "merge_action")
        )
        self.store.upsert(TABLE, changes, ["sku"], {"read_through": read_through})

    def read(self) -> DataFrame:
        columns = ["sku", "in_stock_units", "delivered_on", "file_name", "merge_action"]
        return self.store.read(TABLE).select(*columns)


def upsert_catalog_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the inbox's catalog files into the stock table in ingestion order.

    The latest delivery takes precedence, even if an older one arrives late. ``merge_action``
    indicates whether a SKU was 'kept' from the full catalog, 'updated' or 'inserted'.
    """
    sources = Sources(spark, data_dir)
    table = StockTable(Store(spark, output_dir))
    updates, _ = concurrently(
        spark,
        lambda: extract_stock_updates(table.unread(sources["inbox_lines"])),
        lambda: table.start(sources["supplier_catalog"]),
    )
    for first_id, last_id in split_id_ranges(updates, "line_id", batches):
        table.merge(
            updates.where(F.col("line_id").between(first_id, last_id)),
            read_through=last_id,
        )
    return table.read()
