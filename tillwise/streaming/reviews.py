"""Streaming validation and aggregation of product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.reviews import is_repairable, repair_rating, normalise_reviews
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources
from tillwise.streaming.sinks import (
    BATCH_BYTES,
    await_streams,
    start_append_sink,
    start_upsert_sink,
)


def aggregate_ratings(reviews: DataFrame) -> DataFrame:
    """Count accepted, repaired and rejected reviews and average accepted ratings per product."""
    rating = repair_rating()
    return reviews.groupBy("product_id").agg(
        F.count(rating).alias("accepted_count"),
        F.count_if(is_repairable()).alias("repaired_count"),
        F.count_if(F.isnull(rating)).alias("rejected_count"),
        F.avg(rating).alias("avg_rating"),
    )


def stream_review_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate the ratings of incoming reviews and maintain each product's average rating.

    Valid and repaired reviews are appended to ``accepted_reviews``. The rest go unchanged to
    ``quarantined_reviews``. Each of the three tables has its own streaming query and checkpoint.
    """
    store = Store(spark, output_dir)
    reviews = Sources(spark, data_dir).stream("reviews", batch_bytes)
    rating_stats = aggregate_ratings(reviews)
    await_streams(
        start_upsert_sink(rating_stats, store, "product_ratings", ["product_id"]),
        start_append_sink(normalise_reviews(reviews), store, "accepted_reviews"),
        start_append_sink(
            reviews.where(F.isnull(repair_rating())), store, "quarantined_reviews"
        ),
    )
    return store.read_or_create("product_ratings", rating_stats.schema, ["product_id"])
