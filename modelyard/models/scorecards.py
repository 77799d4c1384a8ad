"""Linear models of subscriber value, with coefficients stored as columns of the trial or version table."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions import payloads
from modelyard.functions.columns import finite_or_null, is_finite
from modelyard.models.kinds import ModelKind
from modelyard.operators.joins import cross_join_models, null_safe_join
from modelyard.operators.labels import LABEL, PREDICTION
from modelyard.operators.metrics import STANDARD_METRICS, Metric
from modelyard.operators.moments import Moments, compute_moments_by_key, pool_moments
from modelyard.operators.requests import parse_and_validate_requests
from modelyard.runtime import materialize, ensure_min_parallelism

INPUT_SCHEMA = (
    StructType()
    .add("plan_type", "string")
    .add("monthly_spend", "double")
    .add("tenure_months", "double")
)

_SQUARED_ERROR_METRICS = {STANDARD_METRICS[name] for name in ("mse", "rmse", "r2")}

# Excluding the intercept and plan weight, a scorecard's residual is a weighted sum of these terms (term -> weight).
_SPEND_IS_FINITE = "abs(monthly_spend) < double('inf')"
_ERROR_TERMS = {
    LABEL: "1D",
    f"if({_SPEND_IS_FINITE}, monthly_spend, 0)": "(-spend_weight)",
    f"if({_SPEND_IS_FINITE}, 0, 1)": "(-spend_weight * spend_median)",
    "nvl(tenure_months, 0)": "(-tenure_weight)",
}
_TERM_NAMES = [f"term{index}" for index in range(len(_ERROR_TERMS))]

# An MSE below this fraction of its terms' magnitude has lost too much precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class Scorecards(ModelKind):
    """``intercept + spend_weight * monthly_spend + tenure_weight * tenure_months + plan_weights[plan_type]``.

    Null or non-finite spend is imputed with ``spend_median``. Null tenure and plans without a weight contribute 0.
    """

    columns = (
        "spend_median",
        "intercept",
        "spend_weight",
        "tenure_weight",
        "plan_weights",
    )

    def is_complete(self) -> Column:
        return F.least(
            *[is_finite(F.col(name)) for name in self.columns if name != "plan_weights"]
        )

    def predict(
        self, models: DataFrame, key_cols: Sequence[str], df: DataFrame
    ) -> DataFrame:
        joined_df = cross_join_models(
            ensure_min_parallelism(df), models.select(*key_cols, *self.columns)
        )
        return joined_df.withColumn(
            PREDICTION, _score_record(F.struct(*INPUT_SCHEMA.names))
        ).drop(*self.columns)

    def answer(self, requests: DataFrame) -> DataFrame:
        response = payloads.response_body(F.transform("records", _score_record))
        return parse_and_validate_requests(requests, INPUT_SCHEMA).select(
            *requests.columns, "verdict", response.alias("response")
        )

    def score(
        self,
        models: DataFrame,
        key_cols: Sequence[str],
        labelled_df: DataFrame,
        metrics: Sequence[Metric],
    ) -> DataFrame:
        if not _SQUARED_ERROR_METRICS.issuperset(metrics):
            return super().score(models, key_cols, labelled_df, metrics)
        return self.evaluate(models, key_cols, labelled_df, metrics).drop("n_test")

    def evaluate(
        self,
        models: DataFrame,
        key_cols: Sequence[str],
        test_df: DataFrame,
        metrics: Sequence[Metric],
    ) -> DataFrame:
        """Compute squared-error metrics from per-plan moments in one pass, avoiding a cross join with the models.

        Falls back to row-level scoring for other metrics, and for models where the moments are not precise enough.
        """
        if not _SQUARED_ERROR_METRICS.issuperset(metrics):
            return super().evaluate(models, key_cols, test_df, metrics)
        terms_df = test_df.selectExpr("plan_type", *_ERROR_TERMS).toDF(
            "plan_type", *_TERM_NAMES
        )
        plan_moments = materialize(
            compute_moments_by_key(terms_df, "plan_type", _TERM_NAMES)
        )
        pooled = pool_moments(plan_moments, len(_TERM_NAMES))
        models = models.withColumn("n_test", F.lit(pooled.n).cast("long"))
        label_variance = float(pooled.covariance[0, 0])
        if label_variance == 0 or not np.isfinite(pooled.covariance).all():
            return super().score(models, key_cols, test_df, metrics)

        scored = materialize(
            _with_mean_squared_error(models, key_cols, plan_moments, pooled)
        )
        mse = F.col("_mse")
        metric_exprs = {"mse": mse, "rmse": F.sqrt(mse), "r2": 1 - mse / label_variance}
        stable_df = scored.filter(mse.isNotNull()).withColumns(
            {metric.name: metric_exprs[metric.name] for metric in metrics}
        )
        fallback_df = scored.filter(mse.isNull()).drop("_mse")
        if fallback_df.isEmpty():
            return stable_df.drop("_mse")
        return stable_df.drop("_mse").unionByName(
            super().score(fallback_df, key_cols, test_df, metrics)
        )


def _score_record(record: Column) -> Column:
    spend = F.coalesce(finite_or_null(record["monthly_spend"]), "spend_median")
    tenure = F.coalesce(record["tenure_months"], F.lit(0))
    plan_weight = F.coalesce(
        F.try_element_at("plan_weights", record["plan_type"]), F.lit(0.0)
    )
    return (
        F.col("intercept")
        + F.col("spend_weight") * spend
        + F.col("tenure_weight") * tenure
        + plan_weight
    )


def _with_mean_squared_error(
    models: DataFrame, key_cols: Sequence[str], plan_moments: DataFrame, pooled: Moments
) -> DataFrame:
    """Add an ``_mse`` column, which is null where the result is non-finite or numerically unstable.

    Without plan weights, the MSE is the residual variance plus the squared bias. A plan weight ``w`` then adjusts
    the sum of squared errors by ``w * (w - 2 * mean residual of the plan)`` for each row in that plan.
    """
    weights = list(_ERROR_TERMS.values())

    def build_bias_sql(means: Sequence[str]) -> str:
        return f"({' + '.join(f'{w} * {mean}' for w, mean in zip(weights, means, strict=True))} - intercept)"

    plan_moments = plan_moments.selectExpr(
        "plan_type",
        "n AS _n",
        *(f"mean[{i}] AS {name}" for i, name in enumerate(_TERM_NAMES)),
    )
    plan_weights_df = models.select(
        "*", F.explode("plan_weights").alias("plan_type", "_w")
    ).join(plan_moments, "plan_type")
    adjustments_df = plan_weights_df.groupBy(*key_cols).agg(
        F.expr(f"sum(_n * _w * (_w - 2 * {build_bias_sql(_TERM_NAMES)})) AS _change"),
        F.expr("sum(_n * _w * _w) AS _size"),
    )

    covariances = np.ndenumerate(pooled.covariance)
    variance = " + ".join(
        f"{weights[i]} * {weights[j]} * {float(value)}D"
        for (i, j), value in covariances
    )
    bias = build_bias_sql([f"{mean}D" for mean in pooled.mean.tolist()])
    mse = F.expr(f"{variance} + pow({bias}, 2) + nvl(_change, 0) / {pooled.n}")
    mean_squares = (pooled.mean**2 + np.diag(pooled.covariance)).tolist()
    magnitude = sum(
        F.expr(f"pow({w}, 2)") * square
        for w, square in zip(weights, mean_squares, strict=True)
    )
    magnitude += F.expr(f"pow(intercept, 2) + nvl(_size, 0) / {pooled.n}")
    stable_mse = F.when(
        is_finite(mse) & (mse > _CANCELLATION_THRESHOLD * magnitude), mse
    )
    return (
        null_safe_join(models, adjustments_df, key_cols, "left")
        .withColumn("_mse", stable_mse)
        .drop("_change", "_size")
    )
