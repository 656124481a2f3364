"""Logistic regression on arrays or on a whole table, which is then applied to any rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ITERATIONS = 50
# Just enough to keep the intercept finite when all labels are alike.
_INTERCEPT_PENALTY = 0.01
# A feature that varies less than this is taken for a constant.
_MIN_STDDEV = 1e-9


@dataclass(frozen=True)
class LogisticModel:
    """The log-odds of label 1 are `weights` times the features, plus `intercept`."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> LogisticModel:
        """Newton's method with a ridge penalty on standardised features. No rows give even odds."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        spread = features.std(axis=0)
        spread[spread < _MIN_STDDEV] = 1
        design = np.column_stack([(features - mean) / spread, np.ones(len(labels))])

        def derivatives(fitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            chance = (1 + np.tanh(design @ fitted / 2)) / 2
            return (
                design.T @ (labels - chance),
                (design.T * (chance * (1 - chance))) @ design,
            )

        return cls._newton(derivatives, mean, spread, penalty)

    @classmethod
    def fit_table(
        cls, cases: DataFrame, feature: str, penalty: float = 1.0
    ) -> LogisticModel:
        """Like `fit`, for one `feature` and the `label` of any number of rows.

        Each step is one aggregation of all `cases`, so they should be stored.
        """
        mean, spread = cases.agg(F.avg(feature), F.stddev_pop(feature)).first()
        if mean is None:
            return cls(np.zeros(1), 0.0)
        spread = 1.0 if spread < _MIN_STDDEV else spread
        value = (F.col(feature) - mean) / spread

        def derivatives(fitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            slope, intercept = fitted.tolist()
            chance = (1 + F.tanh((value * slope + intercept) / 2)) / 2
            miss = F.col("label") - chance
            weight = chance * (1 - chance)
            terms = (miss * value, miss, weight * value * value, weight * value, weight)
            sums = np.array(cases.agg(*map(F.sum, terms)).first())
            return sums[:2], np.array([sums[2:4], sums[3:]])

        return cls._newton(derivatives, np.array([mean]), np.array([spread]), penalty)

    @classmethod
    def _newton(
        cls,
        derivatives: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        mean: np.ndarray,
        spread: np.ndarray,
        penalty: float,
    ) -> LogisticModel:
        """`derivatives` gives the likelihood's gradient and curvature on standardised features."""
        ridge = np.append(np.full(len(mean), penalty), _INTERCEPT_PENALTY)
        fitted = np.zeros(len(ridge))
        for _ in range(_MAX_ITERATIONS):
            gradient, curvature = derivatives(fitted)
            step = np.linalg.solve(
                curvature + np.diag(ridge), gradient - ridge * fitted
            )
            # A full step can overshoot where the classes barely overlap.
            fitted += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                break
        weights = fitted[:-1] / spread
        return cls(weights, float(fitted[-1] - weights @ mean))

    def then(self, calibration: LogisticModel) -> LogisticModel:
        """This model followed by one whose only feature is this model's log-odds."""
        (slope,) = calibration.weights
        return LogisticModel(
            slope * self.weights, float(slope * self.intercept + calibration.intercept)
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept

    def log_odds_column(self, features: Column) -> Column:
        weights = F.lit(self.weights.tolist())
        terms = F.zip_with(features, weights, lambda feature, weight: feature * weight)
        return F.aggregate(
            terms, F.lit(self.intercept), lambda total, term: total + term
        )

    def probability(self, features: Column) -> Column:
        return 1 / (1 + F.exp(-self.log_odds_column(features)))
