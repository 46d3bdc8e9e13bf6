"""KPIs for the executive summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop
from tillwise.customers.rfm import Segmentation, rfm_measures
from tillwise.functions.money import safe_divide, total
from tillwise.operators.regression import line_value
from tillwise.operators.reshape import side_by_side
from tillwise.revenue.forecast import trend_fit
from tillwise.revenue.margins import margins_by_category
from tillwise.revenue.monthly import monthly_revenue
from tillwise.sources.scratch import materialize


def headline_figures(
    scores_df: DataFrame, fit_df: DataFrame, margins_df: DataFrame
) -> DataFrame:
    """Build one row of KPIs from the RFM scores, revenue trend and category margins."""
    is_champion = F.col("rfm_segment") == "Champions"
    champions_spend = total(F.when(is_champion, F.col("monetary")))
    champions_df = scores_df.agg(
        safe_divide(F.count_if(is_champion), F.count("*")).alias(
            "champions_customer_share"
        ),
        safe_divide(champions_spend, F.sum("monetary")).alias(
            "champions_revenue_share"
        ),
    )
    trend_df = fit_df.select(
        F.col("slope").alias("monthly_growth"),
        "r2",
        line_value(F.col("month_count") + 1).alias("next_month_revenue"),
    )
    margin_extremes_df = margins_df.where(F.isnotnull("margin")).agg(
        F.min_by("category", F.struct(-F.col("margin"), "category")).alias(
            "best_category"
        ),
        F.max("margin").alias("best_margin"),
        F.min_by("category", F.struct("margin", "category")).alias("worst_category"),
        F.min("margin").alias("worst_margin"),
    )
    return side_by_side(champions_df, trend_df, margin_extremes_df)


def executive_summary_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Champions' shares, revenue trend, next-month forecast, best and worst margins."""
    shop = Shop(spark, data_dir)
    sum_exprs = [F.sum(column).alias(column) for column in ("net_revenue", "profit")]
    grouped_sales = shop.sales.groupBy(
        "order_id", "customer_id", "order_date", "category"
    )
    sales_df = materialize(grouped_sales.agg(*sum_exprs), "sales")
    return headline_figures(
        Segmentation(rfm_measures(sales_df, shop.accounts)).scores(),
        trend_fit(monthly_revenue(sales_df)),
        margins_by_category(sales_df),
    )
