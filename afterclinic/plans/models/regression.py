"""Regression helpers that also handle small or single-class training sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit, when

# Round coefficients to this many decimals to mask floating-point differences from task ordering.
COEFFICIENT_DECIMALS = 8


def fit_probability(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float = 5.0
) -> Column:
    """Fit a ridge logistic regression of a 0/1 label, and return its prediction as an expression.

    If either class is missing, the prediction is the smoothed positive rate.
    """
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col(label) == 1)
    ).first()
    if num_positives in (0, num_rows):
        return lit((num_positives + 0.5) / (num_rows + 1))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=penalty / num_rows, tol=1e-4
    )
    return 1 / (1 + exp(-_linear_score(estimator, train_df, features, label)))


def fit_weighted_mean(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    penalty: float = 1.0,
) -> Column:
    """Fit a weighted ridge regression with no intercept, and return its prediction as an expression."""
    if train_df.filter(col(label) != 0).isEmpty():
        return lit(0.0)
    estimator = GeneralizedLinearRegression(
        fitIntercept=False, weightCol=weight, regParam=penalty
    )
    return _linear_score(estimator, train_df, features, label)


def cross_fit_means(
    df: DataFrame,
    sample_filters: Sequence[Column],
    features: Sequence[Column],
    label: Column,
    weight: Column,
    fold: Column,
    folds: int,
) -> list[Column]:
    """Cross-fit a ridge regression on each sample, and return the out-of-fold predictions.

    One pass computes the sufficient statistics for all fits. The penalty has the weight of one
    average row.

    Args:
        sample_filters: Mutually exclusive conditions, one per sample. Rows that match none are
            excluded from training.
        fold: Each row's fold, from 0 to `folds - 1`.
    """
    sample = coalesce(
        *[
            when(condition, sample_id)
            for sample_id, condition in enumerate(sample_filters)
        ]
    )
    products = [F.sum(weight * x * y) for x in features for y in [*features, label]]
    fold_stats = (
        df.filter(sample.isNotNull()).groupBy(sample, fold).agg(count("*"), *products)
    )
    sums = np.zeros((len(sample_filters), folds, 1 + len(products)))
    for sample_id, fold_id, *values in fold_stats.collect():
        sums[sample_id, fold_id] = values

    def solve_ridge(totals: np.ndarray) -> list[float]:
        gram, moments = np.hsplit(totals[1:].reshape(len(features), -1), [-1])
        penalised_gram = gram + np.diag(
            gram.diagonal() / max(totals[0], 1) + (gram.diagonal() == 0)
        )
        return (
            np.linalg.solve(penalised_gram, moments)
            .ravel()
            .round(COEFFICIENT_DECIMALS)
            .tolist()
        )

    def predict_out_of_fold(fold_sums: np.ndarray) -> Column:
        fits = [
            solve_ridge(np.delete(fold_sums, held_out, axis=0).sum(axis=0))
            for held_out in range(folds)
        ]
        return sum(
            lit(list(coefficients))[fold] * x
            for coefficients, x in zip(zip(*fits), features)
        )

    return [predict_out_of_fold(fold_sums) for fold_sums in sums]


def _linear_score(
    estimator: GeneralizedLinearRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> Column:
    feature_vector = array_to_vector(array(*features).cast("array<double>"))
    model = estimator.setLabelCol(label).fit(
        train_df.withColumn("features", feature_vector)
    )
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], COEFFICIENT_DECIMALS
    )
    terms = (float(weight) * col(name) for weight, name in zip(weights, features))
    return sum(terms, lit(float(intercept)))
