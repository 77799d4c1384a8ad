"""Model families, each combining an estimator, a feature transformer and a hyperparameter search."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param

from modelyard.models.features import TabularFeatures
from modelyard.models.forest import DeepForest
from modelyard.models.linear import Logistic, Ridge
from modelyard.tuning.search import (
    AdaptiveSearch,
    Choice,
    GridSearch,
    IntRange,
    Params,
    Search,
)

DEFAULT_TRANSFORMER = TabularFeatures()

# Search space for the default random forest family; None means unlimited depth.
FOREST_SEARCH_SPACE = {
    "n_estimators": IntRange(50, 300, step=50),
    "max_depth": Choice((5, 10, 20, None)),
}


@dataclass(frozen=True)
class Family:
    """An estimator and its hyperparameter tuning configuration.

    ``estimator`` is any ``pyspark.ml`` estimator that trains on the ``label`` column and adds ``prediction``. If it has
    an ``inputCols`` parameter, it reads the transformed features by name; otherwise it receives them as the
    ``features`` vector. ``settings`` maps a candidate from ``search`` to estimator parameter values. ``transformer``
    is fitted once on the training features, excluding the label, and is saved as part of every model.
    """

    name: str
    estimator: Estimator
    search: Search = GridSearch({})
    settings: Callable[[Params], Mapping[str | Param, Any]] = dict
    transformer: Estimator | Transformer = DEFAULT_TRANSFORMER
    parallel_fits: int = 1


def random_forest_family(
    name: str = "forest", n_trials: int = 10, seed: int = 42
) -> Family:
    """Return a random forest regression family that searches 50 to 300 trees and four maximum depths."""
    return Family(
        name,
        DeepForest(seed=seed),
        AdaptiveSearch(FOREST_SEARCH_SPACE, n_trials, seed),
        lambda params: {
            "numTrees": params["n_estimators"],
            "maxDepth": params["max_depth"],
        },
    )


def least_squares_family(name: str = "linear") -> Family:
    """Return a single-candidate linear regression family with an intercept and no regularisation."""
    return Family(name, Ridge())


def logistic(name: str = "logistic") -> Family:
    """Return a single-candidate logistic regression family with the default light regularisation."""
    return Family(name, Logistic())
