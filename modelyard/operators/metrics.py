"""Evaluation metrics as grouped aggregations, so that one pass evaluates many runs, splits or versions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import column, is_finite
from modelyard.operators.joins import null_safe_join
from modelyard.operators.labels import CLASSIFICATION, LABEL, PREDICTION, REGRESSION
from modelyard.operators.quantiles import exact_quantiles

POSITIVE_CLASS = "1"
METRIC_ALIASES = {"f1_score": "f1"}


def regression_aggregates(label: Column, prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions for ``n``, ``mae``, ``mse``, ``rmse`` and ``r2``, ignoring rows with a null label.

    R squared is null for fewer than two rows. For a constant label it is 1 if every prediction is exact, else 0.
    """
    y = label.cast("double")
    error = y - F.coalesce(prediction, F.lit(math.nan))
    n = F.count(y)
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    # var_pop stays accurate for large labels, but merging partitions can leave it just above 0 for a constant label.
    r2 = F.when(F.min(y) == F.max(y), (mae == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, F.var_pop(y))
    )
    return {
        "n": n,
        "mae": mae,
        "mse": mse,
        "rmse": F.sqrt(mse),
        "r2": F.when(n > 1, r2),
    }


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Compute :func:`regression_aggregates` for each group.

    A null or non-finite prediction invalidates its group's metrics, so a model cannot improve its score by failing
    on hard rows. To exclude such rows instead, use :func:`filter_finite_pairs`.
    """
    aggregates = regression_aggregates(column(label), column(prediction))
    return scored.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def filter_finite_pairs(
    scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Return the rows whose label and prediction are both finite."""
    return scored.filter(is_finite(column(label)) & is_finite(column(prediction)))


def classification_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = LABEL,
    prediction: str = PREDICTION,
    positive: str = POSITIVE_CLASS,
) -> DataFrame:
    """Compute accuracy and F1 per group, after dropping rows with a null label or prediction.

    ``n_classes`` counts the distinct classes across labels and predictions, and ``f1_macro`` is the unweighted mean
    of their F1 scores. ``tp``, ``fp``, ``fn`` and ``f1_binary`` refer to the positive class. If that class never
    occurs, ``f1_binary`` is 0 for a single class and null for several, which indicates a misconfigured ``positive``.
    ``f1`` is the binary F1 for up to two classes and the macro F1 otherwise.
    """
    y_true, y_pred = column(label), column(prediction)
    class_entries = F.array(
        F.struct(y_true.alias("_class"), F.lit(True).alias("_is_label")),
        F.struct(y_pred.alias("_class"), F.lit(False).alias("_is_label")),
    )
    is_label = F.col("_is_label")
    class_counts = (
        scored.filter(y_true.isNotNull() & y_pred.isNotNull())
        .select(*by, (y_true == y_pred).alias("_correct"), F.inline(class_entries))
        .groupBy(*by, "_class")
        .agg(
            F.count_if(is_label).alias("as_label"),
            F.count_if(~is_label).alias("as_prediction"),
            F.count_if(is_label & F.col("_correct")).alias("correct"),
        )
    )
    n_actual = F.col("as_label")
    n_predicted = F.col("as_prediction")
    n_correct = F.col("correct")
    is_positive = F.col("_class").eqNullSafe(
        F.lit(positive).try_cast(class_counts.schema["_class"].dataType)
    )
    class_f1 = 2 * n_correct / (n_actual + n_predicted)
    n_classes = F.count("*")
    f1_binary = F.coalesce(
        F.max(F.when(is_positive, class_f1)), F.when(n_classes == 1, 0.0)
    )
    confusion_counts = {
        "tp": n_correct,
        "fp": n_predicted - n_correct,
        "fn": n_actual - n_correct,
    }
    return class_counts.groupBy(*by).agg(
        F.coalesce(F.sum(n_actual), F.lit(0)).alias("n"),
        F.sum(n_correct).alias("n_correct"),
        (F.sum(n_correct) / F.sum(n_actual)).alias("accuracy"),
        n_classes.alias("n_classes"),
        *[
            F.sum(F.when(is_positive, count).otherwise(0)).alias(name)
            for name, count in confusion_counts.items()
        ],
        f1_binary.alias("f1_binary"),
        F.avg(class_f1).alias("f1_macro"),
        F.when(n_classes > 2, F.avg(class_f1)).otherwise(f1_binary).alias("f1"),
    )


def median_absolute_error(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact median of ``|label - prediction|`` per group, as column ``median_ae``."""
    errors_df = scored.select(
        *by, F.abs(F.col(LABEL) - F.col(PREDICTION)).alias("error")
    )
    return exact_quantiles(errors_df, by, "error", {"median_ae": 0.5})


@dataclass(frozen=True)
class Metric:
    """A named evaluation metric and its optimisation direction.

    ``compute(scored, by)`` takes a DataFrame with ``label`` and ``prediction`` columns, and returns one row per group
    with a column named after the metric. Metrics that share a ``compute`` function are computed in one pass.
    """

    name: str
    greater_is_better: bool
    compute: Callable[[DataFrame, Sequence[str]], DataFrame]
    task: str = REGRESSION

    def __post_init__(self) -> None:
        if not isinstance(self.greater_is_better, bool):
            raise ValueError(
                f"Metric {self.name!r} has no direction: greater_is_better must be True or False."
            )

    def loss(self, score: Column | float) -> Column | float:
        """Convert a score to a loss, so that lower is always better."""
        return -score if self.greater_is_better else score

    def passes(self, score: Column, threshold: float) -> Column:
        """Return whether a score is at least as good as the threshold. Null and NaN scores always fail."""
        return (
            score.isNotNull()
            & ~F.isnan(score)
            & (self.loss(score) <= self.loss(threshold))
        )


class MetricRegistry:
    """Registry of the metrics that jobs can look up by name."""

    def __init__(self, metrics: Iterable[Metric]) -> None:
        self._by_name = {metric.name: metric for metric in metrics}

    def __iter__(self) -> Iterator[Metric]:
        return iter(self._by_name.values())

    def __getitem__(self, name: str) -> Metric:
        metric = self._by_name.get(METRIC_ALIASES.get(name, name))
        if metric is None:
            raise ValueError(
                f"Unknown metric {name!r}. Known metrics: {', '.join(sorted(self._by_name))}."
            )
        return metric

    def plus(self, *metrics: Metric) -> MetricRegistry:
        """Return a new registry with ``metrics`` added, replacing any existing metrics of the same name."""
        return MetricRegistry([*self, *metrics])


STANDARD_METRICS = MetricRegistry(
    [
        Metric("accuracy", True, classification_metrics, CLASSIFICATION),
        Metric("f1", True, classification_metrics, CLASSIFICATION),
        Metric("mae", False, regression_metrics),
        Metric("mse", False, regression_metrics),
        Metric("rmse", False, regression_metrics),
        Metric("r2", True, regression_metrics),
    ]
)

# Used for string labels, which have no positive class even when there are only two classes.
MACRO_F1 = Metric("f1_macro", True, classification_metrics, CLASSIFICATION)


def compute_metrics(
    scored: DataFrame, by: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Return one row per ``by`` group, with one column per metric."""
    names_by_fn: dict[Callable, list[str]] = {}
    for metric in metrics:
        names_by_fn.setdefault(metric.compute, []).append(metric.name)
    metric_dfs = [
        compute(scored, by).select(*by, *columns)
        for compute, columns in names_by_fn.items()
    ]
    return reduce(
        lambda left, right: null_safe_join(left, right, by, "left"), metric_dfs
    )
