"""Empirical reorder points based on historical demand, with no distributional assumptions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.cleaning.products import with_supplier_stock
from tillwise.cleaning.shop import Shop
from tillwise.functions.money import to_decimal, total
from tillwise.inventory.demand import daily_demand, demand_profiles_over, trading_days
from tillwise.inventory.risk import (
    LEAD_TIME_DAYS,
    SERVICE_LEVEL,
    demand_quantile,
    with_lead_time_demand,
)
from tillwise.session import concurrently
from tillwise.sources.scratch import materialize


def compute_rolling_demand(
    daily: DataFrame, products: DataFrame, window_days: int, calendar: range
) -> DataFrame:
    """Compute each product's demand over rolling ``window_days`` windows, run-length encoded.

    Each row represents ``windows`` consecutive windows with the same ``demand``. A day's units
    are added at one window and subtracted at another, so a product has about two rows per day
    with purchases rather than one per calendar day, and never more rows than calendar days.
    """
    end = (
        calendar.stop - window_days + 1
    )  # Exclusive bound; windows are keyed by their start day.
    first_window = F.greatest(F.col("day") - window_days + 1, F.lit(calendar.start))
    deltas = daily.where(F.col("day") >= calendar.start).select(
        "product_id",
        F.stack(
            F.lit(2), first_window, "units", F.col("day") + 1, -F.col("units")
        ).alias("at", "step"),
    )
    baseline = products.select("product_id", F.lit(calendar.start), F.lit(0))
    product_window = Window.partitionBy("product_id").orderBy("at")
    return (
        deltas.union(baseline)
        .where(F.col("at") < end)
        .select(
            "product_id",
            F.sum("step").over(product_window).alias("demand"),
            (F.lead("at", 1, end).over(product_window) - F.col("at"))
            .cast("bigint")
            .alias("windows"),
        )
        .where(F.col("windows") > 0)
    )


def compute_reorder_alerts(
    daily: DataFrame, products: DataFrame, window_days: int = LEAD_TIME_DAYS
) -> DataFrame:
    """Compare each cleaned product's stock level with its historical lead-time demand."""
    stock = F.col("in_stock_units")
    reorder_point = F.col("reorder_point")
    stockout_windows = (F.col("demand") > stock).cast("int") * F.col("windows")
    # Round only to remove floating-point error, which could flip the comparison with integer stock.
    percentile = F.round(F.percentile("demand", SERVICE_LEVEL, F.col("windows")), 6)
    return (
        compute_rolling_demand(daily, products, window_days, trading_days(daily))
        .join(products.select("product_id", "in_stock_units"), "product_id")
        .groupBy("product_id", "in_stock_units")
        .agg(
            percentile.alias("reorder_point"),
            F.max("demand").alias("peak_demand"),
            (F.sum(stockout_windows) / F.sum("windows")).alias("stockout_share"),
        )
        .withColumn(
            "restock",
            F.when(stock.isNotNull(), (reorder_point > 0) & (stock <= reorder_point)),
        )
    )


def reorder_alerts_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each product's reorder point to the 95th percentile of its historical 30-day demand.

    ``restock`` flags products whose stock is at or below that point. Returns no rows if the
    history is shorter than 30 days.
    """
    shop = Shop(spark, data_dir)
    daily, products = concurrently(
        spark,
        lambda: materialize(daily_demand(shop.purchases), "demand"),
        lambda: shop.stock,
    )
    return compute_reorder_alerts(daily, products)


def excess_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products stocked above their reorder point, with the purchase cost of the surplus.

    Reorder points come from :func:`reorder_alerts_from_history`, rounded up to whole units.
    Missing supplier stock levels are not imputed: those products are listed with null stock,
    surplus and capital.
    """
    shop = Shop(spark, data_dir)
    costs = shop.raw["products"].select("product_id", "cost")
    stock = with_supplier_stock(shop.product_ids, shop.raw["supplier_catalog"])
    surplus = (
        compute_reorder_alerts(
            materialize(daily_demand(shop.purchases), "demand"), stock
        )
        .select("product_id", "in_stock_units", "reorder_point")
        .withColumn("excess_units", F.col("in_stock_units") - F.ceil("reorder_point"))
        .where((F.col("excess_units") > 0) | F.isnull("in_stock_units"))
    )
    capital = (
        (F.col("excess_units") * to_decimal("cost"))
        .cast("double")
        .alias("tied_up_capital")
    )
    return surplus.join(costs, "product_id").select(*surplus.columns, capital)


def reorder_point_backtest(
    spark: SparkSession, data_dir: str, start: date = date(2024, 7, 1)
) -> DataFrame:
    """Backtest the modelled reorder points against the target stockout rate of under 5%.

    Reorder points are computed as in :func:`stockout_risk` from the days before ``start``, then
    compared with actual demand in all later 30-day windows. Returns no rows if there are no
    training days or no test windows.
    """
    shop = Shop(spark, data_dir)
    daily = materialize(daily_demand(shop.purchases), "demand")
    calendar = trading_days(daily)
    split_day = (start - date(1970, 1, 1)).days
    train_days = range(calendar.start, split_day)
    test_days = range(split_day, calendar.stop)
    products = shop.product_ids.where(F.lit(bool(train_days)))
    reorder_points = with_lead_time_demand(
        demand_profiles_over(train_days, daily, products)
    ).select(
        "product_id",
        F.col("mean_daily_demand").alias("past_mean"),
        F.col("std_daily_demand").alias("past_std"),
        demand_quantile().alias("reorder_point"),
    )
    breaches = total(F.when(F.col("demand") > F.col("reorder_point"), F.col("windows")))
    return (
        compute_rolling_demand(daily, products, LEAD_TIME_DAYS, test_days)
        .join(reorder_points, "product_id")
        .groupBy(*reorder_points.columns)
        .agg(
            F.sum("windows").cast("int").alias("window_count"),
            F.max("demand").alias("peak_demand"),
            breaches.cast("int").alias("breach_count"),
            (breaches / F.sum("windows") < round(1 - SERVICE_LEVEL, 9)).alias(
                "target_met"
            ),
        )
    )
