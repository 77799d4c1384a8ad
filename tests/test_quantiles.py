import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators.quantiles import exact_quantiles, compute_medians
from modelyard.runtime import TASK_ROWS_CONF
from tests.support import INF, NAN, assert_rows_equal, settings

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "q999": 0.999, "highest": 1.0}


@pytest.mark.parametrize("task_rows", [100_000, 500, 4])
def test_exact_quantiles_match_numpy(spark, task_rows):
    rng = np.random.default_rng(1)
    groups = {
        "skewed": rng.lognormal(0, 3, 20_001),
        "far from zero": 1e9 + rng.normal(size=5_000),
        "mostly one value": np.where(
            rng.random(9_000) < 0.6, 2.5, rng.normal(size=9_000)
        ),
        "outliers": np.append(rng.normal(size=3_001), [-1e308, 1e150, 1e308]),
        "every magnitude": rng.choice([-1, 1], 4_001)
        * 10 ** rng.uniform(-300, 300, 4_001),
        "two values": np.repeat([1.0, 2.0], 400),
        "constant": np.full(700, -3.0),
        "few": np.array([1.0, 2.0, 3.0, 10.0, 11.0, 50.0]),
        None: np.array([4.0]),
    }
    values = [(name, float(x)) for name, xs in groups.items() for x in xs] + [
        ("skewed", None),
        ("empty", None),
    ]
    df = spark.createDataFrame(values, "name string, x double")
    with settings(spark, {TASK_ROWS_CONF: task_rows}):
        result_df = exact_quantiles(df, ["name"], "x", QUANTILES, [F.count("x")])
    expected = [
        (name, len(xs), *np.quantile(xs, list(QUANTILES.values())).tolist())
        for name, xs in groups.items()
    ]
    assert_rows_equal(
        result_df, [*expected, ("empty", 0, *[None] * len(QUANTILES))], tolerance=1e-13
    )


@pytest.mark.usefixtures("either_plan")
def test_medians_ignore_null_and_nan_but_include_infinity(spark):
    values = [
        (1.0, 1.0, None),
        (2.0, INF, None),
        (3.0, 2.0, NAN),
        (10.0, INF, None),
        (NAN, -INF, None),
        (None,) * 3,
    ]
    df = spark.createDataFrame(values, "a double, b double, c double")
    assert compute_medians(df, {name: F.col(name) for name in df.columns}) == {
        "a": 2.5,
        "b": 2.0,
        "c": None,
    }


@pytest.mark.usefixtures("either_plan")
def test_exact_quantiles_without_grouping_keys(spark):
    assert_rows_equal(
        exact_quantiles(spark.range(10), [], "id", {"q1": 0.25}), [(2.25,)]
    )


def test_approximate_median_has_bounded_rank_error(spark):
    df = spark.range(200_000, numPartitions=7).select(
        (F.col("id") * 7919 % 200_000).alias("x")
    )
    assert abs(compute_medians(df, {"x": F.col("x")}, exact=False)["x"] - 100_000) <= 21
