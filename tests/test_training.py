import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from modelyard.models.features import FeatureVector, Identity
from modelyard.models.linear import Ridge
from modelyard.operators.moments import compute_moments
from modelyard.runtime import TASK_ROWS_CONF
from modelyard.tuning.families import DEFAULT_TRANSFORMER, Family
from modelyard.tuning.study import fit_model
from tests.support import INF, NAN, assert_rows_equal, settings


@pytest.fixture
def rows(spark):
    """Return training data with ``y = 0.5 + 2x``, plus 3 for plan ``b``; the last three labels are null or non-finite."""
    values = [(i, float(i), "ab"[i % 2], 0.5 + 2 * i + 3 * (i % 2)) for i in range(20)]
    values += [(20, None, None, None), (21, NAN, "a", NAN), (22, INF, "a", INF)]
    return spark.createDataFrame(values, "id int, x double, plan string, y double")


def test_least_squares_handles_constant_and_collinear_features(spark, rows):
    collinear_df = rows.withColumns(
        {"constant": F.lit(7), "far twin": 1e9 + 2 * F.col("x")}
    )
    model = fit_model(collinear_df, "y", ["x", "plan", "constant", "far twin"], Ridge())
    assert (
        model.predict(collinear_df.filter("id < 20"))
        .filter("abs(y - prediction) > 1e-5")
        .isEmpty()
    )


@pytest.mark.parametrize("width", [3, 14])
def test_moments_match_numpy_for_narrow_and_wide_tables(spark, width):
    values = np.random.default_rng(5).normal(size=(300, width)).cumsum(axis=1) + 1e6
    values[:, 1] = 0.1
    columns = [f"x.{i}" for i in range(width)]
    moments = compute_moments(spark.createDataFrame(values.tolist(), columns), columns)
    np.testing.assert_allclose(moments.mean, values.mean(axis=0))
    np.testing.assert_allclose(moments.covariance, np.cov(values.T, ddof=0), atol=1e-8)
    assert not moments.covariance[1].any()


def test_fit_model_requires_labelled_rows(rows):
    with pytest.raises(ValueError, match="at least one row"):
        fit_model(rows.filter("id >= 20"), "y", ["x"], Ridge())


def test_prediction_depends_only_on_row_features(spark, rows):
    model = fit_model(rows, "y", ["x", "plan"], Ridge())
    values = [("b", 9, 100, 1.0), ("a", 9, None, 1.0)]
    inference_df = spark.createDataFrame(
        values, "plan string, y int, x int, prediction double"
    )
    assert_rows_equal(
        model.predict(inference_df), [("b", 9, 100, 203.5), ("a", 9, None, 19.5)]
    )


def test_predict_rejects_signature_mismatch(rows):
    model = fit_model(rows, "y", ["x", "plan"], Ridge())
    with pytest.raises(ValueError, match="x is string, not double; plan is absent"):
        model.predict(rows.select(F.col("x").cast("string")))


def spy_on_partition_sizes(monkeypatch, estimator_cls):
    """Patch ``estimator_cls._fit`` and return a list that records each fit's training row counts per partition."""
    partition_sizes = []
    original_fit = estimator_cls._fit

    def record_and_fit(self, dataset):
        partition_sizes.append(
            [
                size
                for _, size in dataset.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return original_fit(self, dataset)

    monkeypatch.setattr(estimator_cls, "_fit", record_and_fit)
    return partition_sizes


@pytest.mark.parametrize(
    "transformer",
    [Identity(), FeatureVector(inputCols=["x"])],
    ids=["columns", "vector"],
)
def test_regressor_partition_size_is_bounded_with_duplicate_rows(
    spark, monkeypatch, transformer
):
    partition_sizes = spy_on_partition_sizes(monkeypatch, RandomForestRegressor)
    n_rows = 250 * spark.sparkContext.defaultParallelism
    duplicates_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "double(id % 2) AS x", "0.5D + id % 2 AS y"
    )
    with settings(spark, {TASK_ROWS_CONF: 50}):
        model = fit_model(
            duplicates_df, "y", ["x"], RandomForestRegressor(numTrees=2), transformer
        )
    assert sum(partition_sizes[0]) == n_rows
    assert max(partition_sizes[0]) <= 100
    assert model.predict(duplicates_df).filter("prediction = y").count() == n_rows


@pytest.mark.parametrize(
    ("n_plans", "n_trees", "as_vector"),
    [(150, 50, False), (2, 198, False), (150, 50, True)],
    ids=["many plans", "many trees", "long vector"],
)
def test_partition_size_shrinks_when_forest_caches_more_per_row(
    spark, monkeypatch, n_plans, n_trees, as_vector
):
    partition_sizes = spy_on_partition_sizes(monkeypatch, RandomForestRegressor)
    n_rows = 200 * spark.sparkContext.defaultParallelism
    train_df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"string(id % {n_plans}) AS plan", "0.5D + id % 2 AS y"
    )
    transformer = (
        FeatureVector(inputCols=["plan"] * n_plans)
        if as_vector
        else DEFAULT_TRANSFORMER
    )
    with settings(spark, {TASK_ROWS_CONF: 100}):
        fit_model(
            train_df,
            "y",
            ["plan"],
            RandomForestRegressor(numTrees=n_trees, maxDepth=1),
            transformer,
        )
    assert sum(partition_sizes[0]) == n_rows
    assert max(partition_sizes[0]) <= 100
