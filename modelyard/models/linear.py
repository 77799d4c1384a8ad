"""Linear and logistic models on unscaled features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param.shared import HasFitIntercept, HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import quoted
from modelyard.models.features import FeatureVector
from modelyard.models.stage import Stage, param
from modelyard.operators.labels import FEATURES, LABEL, PREDICTION, PREDICTIONS
from modelyard.operators.moments import Moments, compute_moments

# Directions below this fraction of the feature variance are treated as rounding noise from collinear columns.
_COLLINEARITY_TOLERANCE = 1e-12


class Ridge(Stage, Estimator, HasInputCols, HasFitIntercept):
    """Ridge regression that minimises the mean squared error plus ``alpha`` times the sum of squared weights.

    ``alpha=0`` gives ordinary least squares. The intercept is not penalised. All candidates in a hyperparameter
    search are solved from the same moments, which are computed once.
    """

    alpha = param("alpha", "the weight of the penalty")
    defaults = {"alpha": 0.0}

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, LinearModel]]:
        candidates = [self.copy(params) for params in paramMaps]
        feature_cols = list(
            dict.fromkeys(
                name for candidate in candidates for name in candidate["inputCols"]
            )
        )
        moments = compute_moments(dataset, [*feature_cols, LABEL])
        if not np.isfinite(moments.covariance).all():
            raise ValueError(
                "A linear model needs at least one row, and finite features and labels."
            )
        return enumerate(
            [candidate._solve(moments, feature_cols) for candidate in candidates]
        )

    def _solve(self, moments: Moments, feature_cols: list[str]) -> LinearModel:
        indices = [feature_cols.index(name) for name in self["inputCols"]]
        gram = (
            moments.covariance
            if self["fitIntercept"]
            else moments.covariance + np.outer(moments.mean, moments.mean)
        )
        system = gram[np.ix_(indices, indices)] + self["alpha"] * np.eye(len(indices))
        scale = np.sqrt(np.where(np.diag(system) > 0, np.diag(system), 1.0))
        weights = (
            np.linalg.lstsq(
                system / np.outer(scale, scale),
                gram[indices, -1] / scale,
                _COLLINEARITY_TOLERANCE,
            )[0]
            / scale
        )
        intercept = (
            moments.mean[-1] - moments.mean[indices] @ weights
            if self["fitIntercept"]
            else 0.0
        )
        return LinearModel(
            inputCols=self["inputCols"],
            weights=weights.tolist(),
            intercept=float(intercept),
        )


class LinearModel(Stage, Model, HasInputCols):
    """Fitted model that adds a ``prediction`` column: the intercept plus a weighted sum of the input columns."""

    weights = param("weights", "one weight per input column")
    intercept = param("intercept", "the prediction where all inputs are 0")

    @staticmethod
    def transformMultiple(
        dataset: DataFrame, models: Sequence[LinearModel]
    ) -> DataFrame:
        """Add a ``predictions`` array column with one element per model."""
        return dataset.withColumn(
            PREDICTIONS, F.expr(f"array({', '.join(model._sql() for model in models)})")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PREDICTION, F.expr(self._sql()))

    def _sql(self) -> str:
        terms = zip(self["weights"], self["inputCols"], strict=True)
        return " + ".join(
            [
                f"{self['intercept']!r}D",
                *[f"{weight!r}D * double({quoted(x)})" for weight, x in terms],
            ]
        )


class Logistic(Stage, Estimator, HasInputCols):
    """L2-regularised logistic regression, trained to convergence.

    Minimises the summed log loss plus ``penalty`` times half the sum of squared weights. Features are read from
    ``inputCols``, which defaults to the ``features`` vector column.
    """

    penalty = param(
        "penalty", "the weight of the penalty against the loss of all rows together"
    )
    defaults = {"penalty": 1.0, "inputCols": [FEATURES]}

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        feature_stages = (
            []
            if FEATURES in self["inputCols"]
            else [FeatureVector(inputCols=self["inputCols"])]
        )
        # MLlib's regParam is relative to the mean loss rather than the summed loss.
        reg_param = self["penalty"] / dataset.count()
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-14, maxIter=1000
        )
        return PipelineModel(
            [
                *feature_stages,
                estimator.fit(PipelineModel(feature_stages).transform(dataset)),
            ]
        )
