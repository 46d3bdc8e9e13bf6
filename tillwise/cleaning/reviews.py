"""Clean product reviews, repairing or dropping ratings outside the range 1 to 5."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import concurrently
from tillwise.sources.tables import Sources

LOWEST_RATING, HIGHEST_RATING = 1, 5


def is_valid_rating() -> Column:
    """Return whether the raw rating is in range, or null for a null rating."""
    return F.col("rating").between(LOWEST_RATING, HIGHEST_RATING)


def is_repairable() -> Column:
    """Return whether the rating is one above the maximum and so treated as the top rating."""
    return F.col("rating") == HIGHEST_RATING + 1


def repair_rating() -> Column:
    """Return the valid or repaired rating (1 to 5), or null if it cannot be repaired."""
    return F.when(is_valid_rating(), F.col("rating")).when(
        is_repairable(), HIGHEST_RATING
    )


def normalise_reviews(reviews: DataFrame) -> DataFrame:
    """Repair ratings, drop reviews that remain invalid and fill null text with an empty string."""
    return reviews.where(F.isnotnull(repair_rating())).withColumns(
        {"rating": repair_rating(), "review_text": F.coalesce("review_text", F.lit(""))}
    )


def summarise_ratings(reviews: DataFrame, group_col: str) -> DataFrame:
    """Compute ``review_count`` and ``avg_rating`` of cleaned reviews per product or customer."""
    return reviews.groupBy(group_col).agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("avg_rating")
    )


def review_cleaning_report(reviews: DataFrame) -> DataFrame:
    """Return one row with the counts of raw reviews, invalid ratings and repairable ratings."""
    return reviews.agg(
        F.count("*").alias("review_rows_before"),
        F.count_if(~is_valid_rating().eqNullSafe(True)).alias("invalid_ratings"),
        F.count_if(is_repairable()).alias("repaired_ratings"),
    )


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reviews with ratings of 6 corrected to 5 and other invalid ratings dropped.

    The invalid rating count is written to ``review_cleaning_report``.
    """
    sources = Sources(spark, data_dir)
    store = sources.stamping_store(output_dir, "reviews")
    reviews = sources["reviews"]
    cleaned, _ = concurrently(
        spark,
        lambda: store.replace("clean_reviews", normalise_reviews(reviews)),
        lambda: store.replace(
            "review_cleaning_report", review_cleaning_report(reviews)
        ),
    )
    return cleaned
