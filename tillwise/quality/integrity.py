"""Checks for integrity constraints that the shop's database doesn't enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.orders import LINE_DEDUP_KEYS
from tillwise.cleaning.reviews import is_valid_rating
from tillwise.functions.money import to_decimal, total
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Sources

# (child table, key column, parent table); the key has the same name in the parent.
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "shop_customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("reviews", "customer_id", "shop_customers"),
    ("reviews", "product_id", "products"),
    ("web_sessions", "customer_id", "shop_customers"),
)
# Maximum plausible price as a multiple of cost, equivalent to a 1000% markup.
MAX_PRICE_TO_COST = 11


def is_overpriced() -> Column:
    """Return a predicate for markups above 1000%, using decimals where the amounts fit."""
    price, cost = F.col("unit_price"), F.col("cost")
    decimal_comparison = to_decimal("unit_price") > MAX_PRICE_TO_COST * to_decimal(
        "cost"
    )
    fits_decimal = F.greatest(F.abs(price), F.abs(cost)) < 1e14
    return F.when(fits_decimal, decimal_comparison).otherwise(
        price > MAX_PRICE_TO_COST * cost
    )


def repeated_lines(items_df: DataFrame) -> DataFrame:
    """Return duplicate order lines, with the ID of the first occurrence as ``first_row_id``."""
    # A struct key makes the join null-safe. Adding zero gives -0.0 and 0.0 the same hash.
    dedup_key = F.struct(
        *[(F.col(column) + 0).alias(column) for column in LINE_DEDUP_KEYS]
    )
    lines_df = items_df.select("order_item_id", dedup_key.alias("line"))
    duplicate_keys_df = materialize(
        items_df.groupBy(*LINE_DEDUP_KEYS)
        .agg(F.min("order_item_id").alias("first_row_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .select(dedup_key.alias("line"), "first_row_id"),
        "repeats",
    )
    return (
        lookup_join(lines_df, duplicate_keys_df, "line", ["order_item_id"])
        .where(F.col("order_item_id") > F.col("first_row_id"))
        .select("order_item_id", "first_row_id")
    )


def find_violations(
    reviews_df: DataFrame, items_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return one row per violated rule and offending raw row."""

    def build_violation_cols(
        rule_name: str, id_col: str, value_col: str | None = None
    ) -> list[Column]:
        value = F.col(value_col) if value_col else F.lit(None)
        return [
            F.lit(rule_name).alias("rule_name"),
            F.col(id_col).alias("row_id"),
            value.cast("double").alias("bad_value"),
        ]

    overpriced_df = products_df.where(is_overpriced())
    invalid_values_df = overpriced_df.select(
        *build_violation_cols("price_markup", "product_id", "unit_price")
    ).union(
        reviews_df.where(~is_valid_rating()).select(
            *build_violation_cols("rating_range", "review_id", "rating")
        )
    )
    return (
        repeated_lines(items_df)
        .select(
            *build_violation_cols("duplicate_item", "order_item_id"), "first_row_id"
        )
        .unionByName(invalid_values_df, allowMissingColumns=True)
    )


def audit_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting null and orphaned foreign key values, and unreferenced parents."""
    reference_counts_df = child_df.groupBy(key).agg(F.count("*").alias("uses"))
    parent_keys_df = parent_df.select(key, F.lit(True).alias("is_known"))
    is_orphan = F.isnotnull(key) & F.isnull("is_known")
    return reference_counts_df.join(parent_keys_df, key, "full").agg(
        total("uses").alias("child_rows"),
        total(F.when(F.isnull(key), F.col("uses"))).alias("null_rows"),
        total(F.when(is_orphan, F.col("uses"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(F.isnull("uses")).alias("unused_parents"),
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows that violate any of three proposed database constraints.

    Ratings must be between 1 and 5, order lines must not be duplicated, and markups must not
    exceed 1000%.
    """
    sources = Sources(spark, data_dir)
    return find_violations(
        sources["reviews"], sources["order_items"], sources["products"]
    )


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the shop's six foreign keys for null and orphaned values."""
    sources = Sources(spark, data_dir)
    audit_dfs = [
        audit_foreign_key(sources[child], sources[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(key).alias("child_column"), "*"
        )
        for child, key, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, audit_dfs)
