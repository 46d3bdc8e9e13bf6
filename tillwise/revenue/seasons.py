"""Seasonal revenue forecasting.

A linear trend fitted to a history that ends in the holiday peak overestimates January.
This model fits a separate intercept for each calendar month and one shared slope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop
from tillwise.functions.money import zero_if_null, safe_divide
from tillwise.revenue.monthly import monthly_revenue
from tillwise.sources.scratch import materialize


def seasonal_forecast(monthly: DataFrame, series_col: str) -> DataFrame:
    """Forecast each non-null series by least squares for the 12 months after the data ends.

    After a series' first sale, months in which only other series had sales are zero-filled. The
    slope is estimated from the same calendar month across years, and is 0 until some calendar
    month has two observations. Calendar months with no observations fall back to the series'
    average level. Negative forecasts are clipped to 0.
    """
    x, y = F.col("x"), F.col("y")
    month_index = (12 * F.year("month") + F.month("month") - 1).alias("x")
    sales = materialize(
        monthly.select(series_col, month_index, F.col("net_revenue").alias("y")),
        "months",
    )
    observed_months = sales.agg(F.collect_set("x")).first()[0]
    last_month = max(observed_months, default=0)
    first_months = (
        sales.where(F.isnotnull(series_col))
        .groupBy(series_col)
        .agg(F.min("x").alias("first"))
    )
    all_months = F.explode(
        F.lit([*observed_months, *range(last_month + 1, last_month + 13)])
    )
    observed_x = F.when(x <= last_month, x)
    observed_y = F.when(x <= last_month, zero_if_null(y.cast("double")))
    seasonal_stats = (
        first_months.withColumn("x", all_months)
        .where(x >= F.col("first"))
        .join(sales, [series_col, "x"], "left")
        .groupBy(series_col, x % 12)
        .agg(
            F.count(observed_x).alias("years_seen"),
            F.max(x).alias("x"),
            F.sum(observed_x).alias("sum_x"),
            F.sum(observed_y).alias("sum_y"),
            F.regr_sxy(observed_y, x).alias("covariation"),
            F.regr_sxx(observed_y, x).alias("spread"),
        )
    )

    def sum_over_series(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy(series_col))

    def seasonal_mean(column: str) -> Column:
        series_mean = safe_divide(
            sum_over_series(column), sum_over_series("years_seen")
        )
        return F.coalesce(safe_divide(column, "years_seen"), series_mean)

    slope = zero_if_null(
        safe_divide(sum_over_series("covariation"), sum_over_series("spread"))
    )
    prediction = F.greatest(
        seasonal_mean("sum_y") + slope * (x - seasonal_mean("sum_x")), F.lit(0.0)
    )
    return seasonal_stats.select(
        series_col,
        F.format_string("%04d-%02d", F.floor(x / 12), x % 12 + 1).alias("order_month"),
        "years_seen",
        slope.alias("monthly_growth"),
        prediction.alias("predicted_revenue"),
    )


def seasonal_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 12 months of revenue per category from its trend and seasonality."""
    return seasonal_forecast(
        monthly_revenue(Shop(spark, data_dir).sales, "category"), "category"
    )
