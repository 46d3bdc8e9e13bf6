"""Predict which order lines are likely to be returns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.shop import Shop, dated
from tillwise.functions.dates import is_before
from tillwise.functions.money import zero_if_null
from tillwise.learning.logistic import LogisticModel, base_rate, evaluate_predictions
from tillwise.operators.grouping import figures_by
from tillwise.operators.joins import lookup_join
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store

TRAINING_END = date(2024, 7, 1)
NUM_FOLDS = 4
# Smoothing strength: at this many lines, a key's return rate and the prior have equal weight.
PRIOR_LINES = 40
FEATURES = ("category_odds", "product_odds", "customer_odds", "discount", "log_price")


def _log_odds(rate: str) -> Column:
    return F.log(F.col(rate) / (1 - F.col(rate)))


def _aggregate_return_counts(base_df: DataFrame, key: str) -> DataFrame:
    """Materialize each key's training line and return counts, overall and per fold."""
    train_df = base_df.where(F.isnotnull("fold"))
    conditions = {"lines": "true", "returns": "is_return"}
    counts = {
        f"{metric}_{fold}": F.count_if((F.col("fold") == fold) & F.expr(condition))
        for metric, condition in conditions.items()
        for fold in range(NUM_FOLDS)
    }
    if key == "category":
        # Category has low cardinality, so map-side partial aggregation is enough.
        counts_df = train_df.groupBy(key).agg(
            *[count.alias(name) for name, count in counts.items()]
        )
    else:
        aggregations = {name: (count, F.sum) for name, count in counts.items()}
        counts_df = figures_by(train_df, key, aggregations, ["order_item_id"], base_df)
    for metric in conditions:
        fold_cols = [F.col(f"{metric}_{fold}") for fold in range(NUM_FOLDS)]
        counts_df = counts_df.withColumns(
            {f"_{metric}": sum(fold_cols), f"_fold_{metric}": F.array(*fold_cols)}
        )
    return materialize(counts_df.drop(*counts), "records")


def _with_return_rate(
    lines: DataFrame, base_df: DataFrame, key: str, prior: Column
) -> DataFrame:
    """Add ``<key>_rate``: the key's training return rate in ``base_df``, smoothed towards ``prior``.

    Training lines use out-of-fold target encoding. A line's own label would otherwise leak
    into the feature, and the model would overfit to the rate.
    """
    counts_df = _aggregate_return_counts(base_df, key)
    line_count, return_count = (
        zero_if_null(f"_{metric}") - zero_if_null(F.get(f"_fold_{metric}", "fold"))
        for metric in ("lines", "returns")
    )
    rate = (return_count + PRIOR_LINES * prior) / (line_count + PRIOR_LINES)
    joined_df = lookup_join(
        lines, counts_df, key, ["order_item_id"], "left", census=base_df
    )
    return joined_df.select(*lines.columns, rate.alias(f"{key}_rate"))


def build_return_examples(sales: DataFrame, day: date) -> DataFrame:
    """Materialize features for the dated sales. Rows on or after ``day`` have a null ``fold``."""
    fold = F.pmod(F.hash("order_id"), NUM_FOLDS)
    lines = base_df = materialize(
        dated(sales)
        .where(F.col("quantity") != 0)
        .select(
            "order_item_id",
            "customer_id",
            "product_id",
            F.struct("category").alias(
                "category"
            ),  # Wrap so that null is a valid join key.
            zero_if_null("discount").alias("discount"),
            F.log1p(F.greatest("unit_price", F.lit(0))).alias("log_price"),
            (F.col("quantity") < 0).alias("is_return"),
            F.when(is_before("order_date", day), fold).alias("fold"),
        ),
        "lines",
    )
    train_df = base_df.where(F.isnotnull("fold"))
    global_rate = F.lit(
        base_rate(*train_df.agg(F.count_if("is_return"), F.count("*")).first())
    )
    priors = {
        "category": global_rate,
        "product_id": F.col("category_rate"),
        "customer_id": global_rate,
    }
    for key, prior in priors.items():
        lines = _with_return_rate(lines, base_df, key, prior)
    log_odds = {
        "category_odds": _log_odds("category_rate"),
        "product_odds": _log_odds("product_id_rate") - _log_odds("category_rate"),
        "customer_odds": _log_odds("customer_id_rate"),
    }
    examples = lines.withColumns(log_odds).select(
        "order_item_id", "is_return", "fold", *FEATURES
    )
    return materialize(examples, "examples")


def return_risk_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = TRAINING_END,
) -> DataFrame:
    """Train on sales before ``day`` and predict the return probability of lines from then on.

    The features are a line's price and discount, and the historical return rates of its
    category, product and customer. Also writes ``return_model_quality``.
    """
    examples = build_return_examples(Shop(spark, data_dir).sales, day)
    model = LogisticModel.fit(
        examples.where(F.isnotnull("fold")), FEATURES, "is_return"
    )
    predictions = examples.where(F.isnull("fold")).select(
        "order_item_id", "is_return", model.probability().alias("return_probability")
    )
    store = Store(spark, output_dir)
    stored_df = store.replace("return_risk_prediction", predictions)
    metrics_df = evaluate_predictions(stored_df, "is_return", "return_probability")
    store.replace("return_model_quality", metrics_df)
    return stored_df
