"""Build the product master: cap list price outliers and join supplier stock levels."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.text import strip
from tillwise.operators.quantiles import exact_quantiles, integer_median
from tillwise.sources.tables import Sources

# Tukey's rule: outliers lie more than this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class PriceFence:
    """List price quartiles and the upper Tukey fence; all None if there are no prices."""

    q1: float | None = None
    q3: float | None = None
    upper: float | None = None

    @classmethod
    def of(cls, products: DataFrame) -> PriceFence:
        quartiles = exact_quantiles(products, {"unit_price": [0.25, 0.75]})[
            "unit_price"
        ]
        if not quartiles:
            return cls()
        q1, q3 = quartiles
        return cls(
            float(q1), float(q3), float(q3 + Fraction(IQR_MULTIPLIER) * (q3 - q1))
        )

    def limit(self) -> Column:
        return F.lit(self.upper).cast("double")


def cap_price(price_col: str, upper_bound: Column) -> Column:
    """Cap a price at ``upper_bound``. Null prices stay null, and a null bound applies no cap."""
    return F.when(F.col(price_col) > upper_bound, upper_bound).otherwise(
        F.col(price_col)
    )


def normalise_products(products: DataFrame, fence: PriceFence) -> DataFrame:
    """Trim text columns and cap list prices at the upper Tukey fence."""
    return products.withColumns(
        {
            "unit_price": cap_price("unit_price", fence.limit()),
            **{column: strip(column) for column in ("name", "category", "subcategory")},
        }
    )


def catalog_stock(catalog: DataFrame) -> DataFrame:
    """Return each SKU's catalog row count and, as a conservative estimate, its minimum stock."""
    return (
        catalog.where(F.isnotnull("sku"))
        .groupBy("sku")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.min("in_stock_units").alias("in_stock_units"),
        )
    )


def with_supplier_stock(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_stock_units`` from the supplier catalog, leaving missing values null."""
    stock = catalog_stock(catalog).select(
        F.col("sku").alias("product_id"), "in_stock_units"
    )
    return products.join(stock, "product_id", "left")


def with_imputed_stock(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_stock_units``, imputing missing values with the catalog-wide median."""
    median_stock = F.lit(integer_median(catalog, "in_stock_units")).cast("int")
    return with_supplier_stock(products, catalog).withColumn(
        "in_stock_units", F.coalesce("in_stock_units", median_stock)
    )


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the product master, one row per product.

    List prices above Q3 + 1.5 * IQR are treated as data entry errors and capped at that value.
    """
    sources = Sources(spark, data_dir)
    store = sources.stamping_store(output_dir, "products", "supplier_catalog")
    capped_products = normalise_products(
        sources["products"], PriceFence.of(sources["products"])
    )
    product_master = with_imputed_stock(capped_products, sources["supplier_catalog"])
    return store.replace("clean_products", product_master)
