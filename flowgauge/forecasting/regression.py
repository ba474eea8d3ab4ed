"""Regression models fitted with MLlib and scored with plain DataFrame functions.

Training examples with identical features are first aggregated into one weighted row, so the input
is scanned once regardless of the number of solver iterations.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowgauge.functions.values import indicator, total
from flowgauge.sources.files import staged

# Shrink each category's coefficient as if it had this many extra samples with zero effect.
_PRIOR_SAMPLES = 10
_NUM_HASH_FEATURES = 2**22
_MIN_SAMPLES_PER_CLASS = 5
_FEATURE_BIN_WIDTH = 0.05


def with_prediction(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit a ridge regression on the labelled rows and add a `prediction` of `label_col` to all rows.

    Features are categorical. Every category is kept, and regularisation shrinks the rare ones.
    Hashing into a fixed number of buckets bounds the model size. Unseen categories have no effect.
    """
    hashes = (F.hash(F.lit(col_name), col_name) for col_name in feature_cols)
    buckets = [
        F.pmod(hash_value, F.lit(_NUM_HASH_FEATURES)).cast("string")
        for hash_value in hashes
    ]
    grouped = df.where(F.col(label_col).isNotNull()).groupBy(
        F.array(*buckets).alias("slots")
    )
    grouped = grouped.agg(F.avg(label_col).alias("label"), F.count("*").alias("weight"))
    with staged(grouped, "cohorts") as weighted_examples:
        num_examples, _ = _count_examples_and_positives(weighted_examples)
        if not num_examples:
            return df.withColumn("prediction", F.lit(0.0))
        encoder = CountVectorizer(
            inputCol="slots", outputCol="features", vocabSize=_NUM_HASH_FEATURES
        )
        encoder = encoder.fit(weighted_examples)
        ridge_params = {
            "regParam": _PRIOR_SAMPLES / num_examples,
            "standardization": False,
        }
        model = LinearRegression(weightCol="weight", **ridge_params).fit(
            encoder.transform(weighted_examples)
        )
    coefficients = pa.table(
        {"_slot": encoder.vocabulary, "_effect": model.coefficients.toArray()}
    )
    coefficient_lookup = F.broadcast(df.sparkSession.createDataFrame(coefficients))
    df = df.withColumn("prediction", F.lit(model.intercept))
    for bucket in buckets:
        df = (
            df.withColumn("_slot", bucket)
            .join(coefficient_lookup, "_slot", "left")
            .withColumn(
                "prediction", F.col("prediction") + F.coalesce("_effect", F.lit(0.0))
            )
            .drop("_slot", "_effect")
        )
    return df


def fit_logistic_regression(
    examples: DataFrame, outcome: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression on numeric `features` and return the probability of `outcome`.

    Falls back to the smoothed positive rate if either class has too few examples.
    """
    binned_features = F.array(
        *(
            F.rint(feature / _FEATURE_BIN_WIDTH) * _FEATURE_BIN_WIDTH
            for feature in features
        )
    )
    grouped = examples.groupBy(
        binned_features.alias("features"), indicator(outcome).alias("label")
    )
    with staged(
        grouped.agg(F.count("*").alias("weight")), "cohorts"
    ) as weighted_examples:
        num_examples, num_positives = _count_examples_and_positives(weighted_examples)
        if min(num_positives, num_examples - num_positives) < _MIN_SAMPLES_PER_CLASS:
            return F.lit((num_positives + 1) / (num_examples + 2))
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-3, tol=1e-4, maxIter=25
        )
        model = estimator.fit(
            weighted_examples.withColumn("features", array_to_vector("features"))
        )
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-_build_linear_predictor(model.intercept, terms)))


def _count_examples_and_positives(weighted_examples: DataFrame) -> tuple[int, float]:
    """Return the number of examples and the sum of their labels."""
    return weighted_examples.agg(
        total("weight"), total(F.col("label") * F.col("weight"))
    ).first()


def _build_linear_predictor(intercept: float, terms: Iterable[Column]) -> Column:
    return sum(terms, F.lit(intercept))
