"""Churn prediction: identify buyers who will not order in the next six months."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop
from tillwise.functions.dates import date_literal, parse_date, utc_date
from tillwise.functions.money import zero_if_null
from tillwise.learning.logistic import LogisticModel, evaluate_predictions
from tillwise.session import concurrently
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store

PREDICTION_DAY = date(2024, 7, 1)
HORIZON_MONTHS = 6
# Training snapshot offsets, in months before the prediction day. The first is the latest snapshot
# with complete labels, and the second covers the same season as the prediction horizon.
TRAINING_MONTHS_BACK = (6, 12)
RECENT_DAYS = 90
NEUTRAL_RATING = 3


def _build_event_log(shop: Shop) -> DataFrame:
    """Union orders, visits and reviews into one event log of (customer_id, day, kind, rating)."""
    events_by_type = {
        "order": shop.sold_orders.select(
            "customer_id", utc_date("order_date").alias("day")
        ),
        "visit": shop.sessions.select(
            "customer_id", utc_date("session_date").alias("day")
        ),
        "review": shop.reviews.select(
            "customer_id", parse_date("review_date").alias("day"), "rating"
        ),
    }
    event_dfs = [
        df.withColumn("kind", F.lit(event_type))
        for event_type, df in events_by_type.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)


def _days_ago(event_type: str) -> Column:
    """Return the days from an event to the snapshot; null unless it is a prior ``event_type``."""
    is_prior_event = (F.col("kind") == event_type) & (F.col("day") < F.col("snapshot"))
    return F.when(is_prior_event, F.datediff("snapshot", "day"))


def _build_feature_aggregates() -> dict[str, Column]:
    """Build point-in-time feature aggregates from a customer's events before the snapshot."""
    order_age = _days_ago("order")
    visit_age = _days_ago("visit")
    review_age = _days_ago("review")
    centred_rating = F.when(review_age.isNotNull(), F.col("rating") - NEUTRAL_RATING)
    return {
        "years_since_order": F.min(order_age) / 365,
        "log_days_since_order": F.log1p(F.min(order_age)),
        "log_days_since_first_order": F.log1p(F.max(order_age)),
        "log_days_since_any_activity": F.log1p(
            F.min(F.coalesce(order_age, visit_age, review_age))
        ),
        "log_orders": F.log1p(F.count(order_age)),
        "log_recent_orders": F.log1p(F.count_if(order_age <= RECENT_DAYS)),
        "log_visits": F.log1p(F.count(visit_age)),
        "log_recent_visits": F.log1p(F.count_if(visit_age <= RECENT_DAYS)),
        "log_reviews": F.log1p(F.count(review_age)),
        "rating_above_neutral": zero_if_null(F.avg(centred_rating)),
        "is_other_season": (F.col("months_back") % 12 != 0).cast("double"),
    }


def snapshots(shop: Shop, day: date) -> DataFrame:
    """Compute each buyer's features and churn label as of ``day`` and each training snapshot."""
    horizon_end = F.add_months("snapshot", HORIZON_MONTHS)
    in_horizon = (F.col("day") >= F.col("snapshot")) & (F.col("day") < horizon_end)
    return (
        _build_event_log(shop)
        .withColumn("months_back", F.explode(F.lit([0, *TRAINING_MONTHS_BACK])))
        .withColumn("snapshot", F.add_months(date_literal(day), -F.col("months_back")))
        .groupBy("customer_id", "months_back")
        .agg(
            F.count(_days_ago("order")).alias("past_orders"),
            F.min(_days_ago("order")).alias("days_since_order"),
            (F.count_if((F.col("kind") == "order") & in_horizon) == 0).alias("churned"),
            *[expr.alias(name) for name, expr in _build_feature_aggregates().items()],
        )
        .where(F.col("past_orders") > 0)
        .join(shop.accounts.select("customer_id"), "customer_id")
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = PREDICTION_DAY,
) -> DataFrame:
    """Predict the six-month churn probability of each customer who ordered before ``day``.

    Features and training labels use only data before ``day``; later data appears only in
    ``churned``. Also writes ``churn_model_quality``, with metrics for the prediction horizon,
    and ``churn_model_features``, with feature importances.
    """
    store = Store(spark, output_dir)
    examples = materialize(snapshots(Shop(spark, data_dir), day), "snapshots")
    is_training = F.col("months_back") > 0
    model = LogisticModel.fit(
        examples.where(is_training), list(_build_feature_aggregates()), "churned"
    )
    predictions = examples.where(~is_training).select(
        "customer_id",
        "past_orders",
        "days_since_order",
        "churned",
        model.probability().alias("churn_probability"),
    )
    metrics = evaluate_predictions(predictions, "churned", "churn_probability")
    stored_predictions, *_ = concurrently(
        spark,
        lambda: store.replace("churn_prediction", predictions),
        lambda: store.replace("churn_model_quality", metrics),
        lambda: store.replace("churn_model_features", model.influences(spark)),
    )
    return stored_predictions
