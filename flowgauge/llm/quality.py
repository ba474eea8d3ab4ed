"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989)."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.llm.common.arrays import Batches, column_to_numpy
from flowgauge.llm.common.documents import DOC_TYPE, get_valid_labels
from flowgauge.llm.text_statistics import STATISTICS, text_statistics
from flowgauge.sources.files import materialize, staged

SHRINKAGES = (0.99, 0.95, 0.9, 0.75, 0.5, 0.25, 0.1)

_NUM_FOLDS = 5
_RIDGE = 1e-5
_CELL_SCHEMA = "cell long, value double"
# A moment matrix is the sum of x x^T with x = (1, statistics): the count, sums and cross-products.
_MOMENTS_SHAPE = (_NUM_FOLDS, 2, len(STATISTICS) + 1, len(STATISTICS) + 1)


class QualityModel(NamedTuple):
    """One Gaussian per label, with each covariance matrix factorised once at fit time.

    `whiteners` are the inverse Cholesky factors, and `offsets` are the log-priors minus the
    log-determinants of the Cholesky factors.
    """

    shrinkage: float
    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds of label 1 versus label 0 for each row."""
        whitened = (features - self.means[:, None]) @ self.whiteners.transpose(0, 2, 1)
        negative_score, positive_score = (
            self.offsets[:, None] - np.square(whitened).sum(axis=2) / 2
        )
        return positive_score - negative_score


def classify_quality(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.5
) -> DataFrame:
    """Train on `labels` (`doc_id, label`) and score every row, reading the texts only once."""
    statistics = materialize(text_statistics(docs), "text-statistics")
    return score_quality(
        statistics, fit_quality(statistics, labels), threshold=threshold
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    shrinkages: Sequence[float] = SHRINKAGES,
) -> QualityModel:
    """Fit on all labelled rows of `text_statistics`, collecting only aggregates to the driver.

    Each label's covariance is shrunk towards the pooled covariance, using the first of `shrinkages`
    with the lowest cross-validation error. Invalid labels are ignored. If either class is missing,
    the model scores every text with the smoothed prior of label 1, or 0.5 if there are no labels.
    """
    fold = F.pmod(F.col("doc.text_hash"), F.lit(_NUM_FOLDS)).alias("fold")
    with_folds = statistics.select("doc.doc_id", fold, *STATISTICS)
    labelled = with_folds.join(get_valid_labels(labels), "doc_id")
    with staged(labelled, "quality-examples") as examples:
        fold_moments = _compute_moments(examples)
        total = fold_moments.sum(axis=0)
        trials = [
            [
                _fit_from_moments(total - held_out, shrinkage)
                for held_out in fold_moments
            ]
            for shrinkage in shrinkages
        ]
        return _fit_from_moments(
            total, shrinkages[int(_count_validation_errors(examples, trials).argmin())]
        )


def score_quality(
    statistics: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id, score, predicted, log_odds, doc` for every row.

    `score` is the probability of label 1. Null texts, empty texts and duplicate rows are scored
    like any other row.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "log_odds": model.log_odds(_to_feature_matrix(batch)),
                }
            )

    probability = (1 + F.tanh(F.col("log_odds") / 2)) / 2
    return statistics.mapInArrow(
        score_batches, f"doc {DOC_TYPE}, log_odds double"
    ).select(
        "doc.doc_id",
        probability.alias("score"),
        (probability >= threshold).cast("int").alias("predicted"),
        "log_odds",
        "doc",
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column_to_numpy(batch, name) for name in STATISTICS])


def _compute_moments(examples: DataFrame) -> np.ndarray:
    def accumulate_moments(batches: Batches) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(_MOMENTS_SHAPE)
        for batch in batches:
            design_matrix = np.insert(_to_feature_matrix(batch), 0, 1, axis=1)
            folds = column_to_numpy(batch, "fold")
            labels = column_to_numpy(batch, "label")
            for fold, label in np.ndindex(_NUM_FOLDS, 2):
                subset = design_matrix[(folds == fold) & (labels == label)]
                moments[fold, label] += subset.T @ subset
        yield _to_cells(moments)

    return _sum_cells(
        examples.mapInArrow(accumulate_moments, _CELL_SCHEMA), _MOMENTS_SHAPE
    )


def _count_validation_errors(
    examples: DataFrame, trials: list[list[QualityModel]]
) -> np.ndarray:
    """Count the out-of-fold misclassifications for each trial."""

    def count_errors(batches: Batches) -> Iterator[pa.RecordBatch]:
        errors = np.zeros(len(trials))
        for batch in batches:
            for fold, models in enumerate(zip(*trials)):
                held_out = batch.filter(column_to_numpy(batch, "fold") == fold)
                features, labels = _to_feature_matrix(held_out), column_to_numpy(
                    held_out, "label"
                )
                errors += [
                    ((model.log_odds(features) >= 0) != labels).sum()
                    for model in models
                ]
        yield _to_cells(errors)

    return _sum_cells(examples.mapInArrow(count_errors, _CELL_SCHEMA), (len(trials),))


def _to_cells(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"cell": np.arange(values.size), "value": values.ravel()})


def _sum_cells(cells: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    total = np.zeros(shape)
    for cell, value in cells.groupBy("cell").sum("value").collect():
        total.flat[cell] = value
    return total


def _fit_from_moments(moments: np.ndarray, shrinkage: float) -> QualityModel:
    counts = moments[:, 0, 0].round()
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            shrinkage, 0 * moments[:, 0, 1:], 0 * moments[:, 1:, 1:], log_priors
        )
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None]
    )
    pooled = np.average(covariances, axis=0, weights=counts)
    shrunk = (
        (1 - shrinkage) * covariances
        + shrinkage * pooled
        + _RIDGE * np.eye(len(pooled))
    )
    factors = np.linalg.cholesky(shrunk)
    log_determinants = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QualityModel(
        shrinkage, means, np.linalg.inv(factors), log_priors - log_determinants
    )
