"""MLlib logistic regression over named feature columns, with evaluation metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.money import safe_divide, total
from tillwise.sources.scratch import literal_rows

# Number of probability bins used to compute the area under the ROC curve.
ROC_BINS = 10_000


def base_rate(num_positives: int, num_examples: int) -> float:
    """Return the positive rate, smoothed to avoid 0 and 1; 0.5 if there are no examples."""
    return (num_positives + 0.5) / (num_examples + 1)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with each feature's weight and training standard deviation (``spreads``)."""

    intercept: float
    weights: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float = 1e-3,
        repeats: str | None = None,
    ) -> LogisticModel:
        """Fit a model on a materialized table with a boolean label and non-null numeric features.

        ``repeats`` optionally names a frequency weight column: the number of identical examples
        each row represents. Unless both classes are present, the model predicts the base rate.
        """
        sample_weight = F.col(repeats).cast("double") if repeats else F.lit(1.0)

        def compute_stddev(feature: Column) -> Column:
            if repeats is None:
                return F.stddev_pop(feature)
            mean, mean_square = (
                safe_divide(F.sum(sample_weight * feature**n), F.sum(sample_weight))
                for n in (1, 2)
            )
            return F.sqrt(F.greatest(mean_square - mean**2, F.lit(0.0)))

        num_examples, sum_squared_weights, num_positives, *raw_stddevs = examples.agg(
            total(sample_weight),
            total(sample_weight * sample_weight),
            total(F.when(F.col(label_col), sample_weight)),
            *[compute_stddev(F.col(feature)) for feature in feature_cols],
        ).first()
        stddevs = {
            feature: stddev or 0.0 for feature, stddev in zip(feature_cols, raw_stddevs)
        }
        if not 0 < num_positives < num_examples:
            rate = base_rate(num_positives, num_examples)
            return cls(
                math.log(rate / (1 - rate)), dict.fromkeys(feature_cols, 0.0), stddevs
            )
        training_data = examples.select(
            array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            F.col(label_col).cast("double").alias("label"),
            sample_weight.alias("times"),
        )
        # MLlib scales regularisation by variances that do not treat weights as row frequencies.
        reg_param *= (num_examples - sum_squared_weights / num_examples) / (
            num_examples - 1
        )
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=50, tol=1e-4, weightCol="times"
        )
        model = estimator.fit(training_data)
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients))),
            stddevs,
        )

    def probability(self) -> Column:
        """Return the predicted probability as a native expression over the feature columns."""
        terms = (weight * F.col(feature) for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def influences(self, spark: SparkSession) -> DataFrame:
        """Return each feature's weight and ``effect`` on the log-odds per standard deviation."""
        rows = [
            (name, weight, weight * self.spreads[name])
            for name, weight in self.weights.items()
        ]
        rows.sort(key=lambda row: -abs(row[2]))
        return literal_rows(
            spark, rows, "feature: string, weight: double, effect: double"
        )


def evaluate_predictions(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of metrics for the labelled predictions: calibration, Brier score and ROC AUC.

    The ROC curve is computed from a histogram of the probabilities to avoid sorting the rows.
    """
    p = F.col(probability_col)
    label = F.col(label_col)
    histogram = (
        predictions.where(label.isNotNull())
        .groupBy(F.floor(p * ROC_BINS).alias("step"))
        .agg(
            F.count_if(label).alias("yes"),
            F.count_if(~label).alias("no"),
            F.sum(p).alias("expected"),
            F.sum((p - label.cast("int")) ** 2).alias("error"),
        )
    )
    positives, negatives = F.col("yes"), F.col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    num_rows = total(positives + negatives)
    return histogram.withColumn("wins", positives * negatives_below).agg(
        num_rows.alias("labelled_rows"),
        safe_divide(F.sum(positives), num_rows).alias("positive_share"),
        safe_divide(F.sum("expected"), num_rows).alias("mean_probability"),
        safe_divide(F.sum("error"), num_rows).alias("brier_score"),
        safe_divide(
            F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )
