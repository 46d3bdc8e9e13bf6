"""Data quality gate that copies the shop tables, enforcing keys and the proposed constraints."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.reviews import is_valid_rating
from tillwise.operators.joins import lookup_join
from tillwise.quality.integrity import is_overpriced, repeated_lines
from tillwise.session import concurrently
from tillwise.sources.schemas import SHOP_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

# Excessive markup is only a warning: quarantining a product would cascade to all its order lines.
FLAG_ONLY_TABLES = ("products",)


class _TableValidator:
    """Applies validation rules to one table, keeping the first failure ``reason`` per row."""

    def __init__(self, sources: Sources, name: str):
        self.sources, self.raw = sources, sources[name]
        self.rows = self.raw.withColumn("reason", F.lit(None).cast("string"))

    def refuse(self, reason: str, condition: Column) -> _TableValidator:
        self.rows = self.rows.withColumn(
            "reason", F.coalesce("reason", F.when(condition, reason))
        )
        return self

    def look_up(self, key: str, lookup_df: DataFrame) -> _TableValidator:
        """Left join ``lookup_df`` on ``key``, marking matched rows with ``is_found``."""
        df = self.rows.drop("is_found")
        lookup_df = lookup_df.withColumn("is_found", F.lit(True))
        self.rows = lookup_join(
            df, lookup_df, key, self.raw.columns[:1], "left", census=self.raw
        )
        return self

    def require(self, key: str, parent_df: DataFrame) -> _TableValidator:
        """Reject rows whose non-null foreign key has no match in ``parent_df``."""
        is_orphan = F.isnotnull(key) & F.isnull("is_found")
        return self.look_up(key, parent_df).refuse(
            f"unknown_{key.removesuffix('_id')}", is_orphan
        )

    def require_customer(self) -> _TableValidator:
        return self.require(
            "customer_id", self.sources["shop_customers"].select("customer_id")
        )

    def require_product(self) -> _TableValidator:
        return self.require("product_id", self.sources["products"].select("product_id"))

    def verdicts(self) -> DataFrame:
        return self.rows.select(*self.raw.columns, "reason")


def _validate_order_items(trial: _TableValidator) -> _TableValidator:
    orders_df = (
        _TableValidator(trial.sources, "shop_orders").require_customer().verdicts()
    )
    return (
        trial.look_up("order_item_id", repeated_lines(trial.raw))
        .refuse("duplicate_item", F.col("is_found"))
        .require(
            "order_id",
            orders_df.select("order_id", F.isnotnull("reason").alias("is_refused")),
        )
        .refuse("refused_order", F.col("is_refused"))
        .require_product()
    )


def _validate_reviews(trial: _TableValidator) -> _TableValidator:
    return (
        trial.refuse("rating_range", ~is_valid_rating())
        .require_product()
        .require_customer()
    )


_RULES: dict[str, Callable[[_TableValidator], _TableValidator]] = {
    "shop_customers": lambda trial: trial,
    "products": lambda trial: trial.refuse("price_markup", is_overpriced()),
    "shop_orders": _TableValidator.require_customer,
    "order_items": _validate_order_items,
    "reviews": _validate_reviews,
    "web_sessions": _TableValidator.require_customer,
}


def validate_rows(sources: Sources, name: str) -> DataFrame:
    """Return a shop table's raw rows with their first failure ``reason``, or null if valid."""
    return _RULES[name](_TableValidator(sources, name)).verdicts()


def run_constraint_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Admit raw rows that satisfy the constraints and foreign keys, and quarantine the rest.

    Quarantining an order cascades to its lines. Null keys and ratings are not violations. The
    six tables are written to ``admitted`` using the input directory layout. Also writes the
    full rejected rows with their reason to ``quarantined_<table>``, and the counts to
    ``gate_report``. Returns one row per flagged or quarantined row.
    """
    sources = Sources(spark, data_dir).require(SHOP_TABLES)
    store = Store(spark, output_dir)
    admitted_store = Store(spark, f"{store.root.path}/admitted")

    def validate_and_write(name: str) -> tuple[DataFrame, DataFrame]:
        validated_df = materialize(validate_rows(sources, name), "verdicts")
        has_violation = F.isnotnull("reason")
        table_name = F.lit(name).alias("table_name")
        is_quarantined = has_violation & F.lit(name not in FLAG_ONLY_TABLES)
        admitted_store.replace(
            f"{name}.parquet", validated_df.where(~is_quarantined).drop("reason")
        )
        store.replace(f"quarantined_{name}", validated_df.where(is_quarantined))
        counts_df = validated_df.agg(
            table_name,
            F.count_if(~is_quarantined).alias("admitted_rows"),
            F.count_if(has_violation & ~is_quarantined).alias("flagged_rows"),
            F.count_if(is_quarantined).alias("quarantined_rows"),
        )
        row_id = F.col(validated_df.columns[0]).alias("row_id")
        quarantined = is_quarantined.alias("quarantined")
        return counts_df, validated_df.where(has_violation).select(
            table_name, row_id, "reason", quarantined
        )

    count_dfs, violation_dfs = zip(
        *concurrently(
            spark, *[partial(validate_and_write, name) for name in SHOP_TABLES]
        )
    )
    store.replace("gate_report", reduce(DataFrame.union, count_dfs))
    return reduce(DataFrame.union, violation_dfs)
