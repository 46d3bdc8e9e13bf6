"""Classify reviews as positive or negative from their text alone."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.reviews import repair_rating
from tillwise.functions.dates import date_literal, parse_date
from tillwise.functions.text import strip
from tillwise.learning.logistic import base_rate, evaluate_predictions
from tillwise.sources.scratch import materialize
from tillwise.sources.store import Store
from tillwise.sources.tables import Sources

TRAINING_END = date(2024, 7, 1)
# Terms are hashed into this many features, so the model's size doesn't grow with the vocabulary.
NUM_HASH_BUCKETS = 2**17
# L2 penalty relative to the summed loss, so its effect shrinks as the training set grows.
REGULARISATION_STRENGTH = 4.0
# A word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}']++|\p{So}"


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed unigrams and bigrams of the full text. Bigrams distinguish "not bad" from "bad"."""
    tokens = F.regexp_extract_all(F.lower("review_text"), F.lit(_TOKEN_PATTERN), 0)
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    bigrams_df = ngram.transform(reviews.withColumn("words", tokens))
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_BUCKETS,
        binary=True,
    )
    return hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )


def score_texts(train_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fit a classifier on the labelled ``train_df`` and add ``positive_probability`` to ``reviews``."""
    # Materialize the features: MLlib reads its input twice, and tokenization is the costliest step.
    label = F.col("is_positive").cast("double").alias("label")
    examples = materialize(
        _with_features(train_df).select("features", label), "examples"
    )
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < num_positives < num_examples:
        return reviews.withColumn(
            "positive_probability", F.lit(base_rate(num_positives, num_examples))
        )
    # Without standardisation, rare terms are penalised most, which prevents overfitting to them.
    estimator = LogisticRegression(
        regParam=REGULARISATION_STRENGTH / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    scored_df = estimator.fit(examples).transform(_with_features(reviews))
    probability = vector_to_array(F.col("probability"))[1]
    return scored_df.select(*reviews.columns, probability.alias("positive_probability"))


def review_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = TRAINING_END,
) -> DataFrame:
    """Train on reviews before ``day`` and score the text of all reviews from then on.

    Ratings above 3 are labelled positive and those below negative. Reviews with a neutral or
    invalid rating are excluded from training but still scored. Also writes
    ``sentiment_model_quality``.
    """
    rating = repair_rating()
    reviews = (
        Sources(spark, data_dir)["reviews"]
        .where(strip("review_text") != "")
        .withColumn("is_positive", F.when(rating != 3, rating > 3))
    )
    is_before_cutoff = parse_date("review_date") < date_literal(day)
    train_df = reviews.where(is_before_cutoff & F.isnotnull("is_positive"))
    scored_df = score_texts(train_df, reviews.where(~is_before_cutoff))
    store = Store(spark, output_dir)
    stored_df = store.replace(
        "review_sentiment",
        scored_df.select("review_id", "is_positive", "positive_probability"),
    )
    metrics_df = evaluate_predictions(stored_df, "is_positive", "positive_probability")
    store.replace("sentiment_model_quality", metrics_df)
    return stored_df
