import pytest
from pyspark.sql import functions as F

from modelyard.operators.metrics import (
    STANDARD_METRICS,
    Metric,
    classification_metrics,
    filter_finite_pairs,
    compute_metrics,
    median_absolute_error,
    regression_metrics,
)
from tests.support import INF, NAN, assert_rows_equal


def make_scored_df(spark, labels, predictions, data_type="double"):
    pairs = list(zip(labels, predictions, strict=True))
    return spark.createDataFrame(pairs, f"label {data_type}, prediction {data_type}")


@pytest.mark.parametrize("shift", [0.0, 1e9])
def test_regression_metrics_on_finite_pairs_are_shift_invariant(spark, shift):
    labels = [10 + shift, 20 + shift, 30 + shift, 40 + shift, NAN, 1.0, None]
    predictions = [12 + shift, 18 + shift, 33 + shift, 39 + shift, 1.0, INF, 1.0]
    assert_rows_equal(
        regression_metrics(
            filter_finite_pairs(make_scored_df(spark, labels, predictions))
        ),
        [(4, 2.0, 4.5, 4.5**0.5, 0.964)],
    )


@pytest.mark.parametrize(("failed", "rmse"), [(None, NAN), (NAN, NAN), (INF, INF)])
def test_failed_predictions_propagate_to_rmse(spark, failed, rmse):
    assert_rows_equal(
        regression_metrics(make_scored_df(spark, [1.0, 9.0], [1.0, failed])).select(
            "n", "rmse"
        ),
        [(2, rmse)],
    )


@pytest.mark.parametrize(
    ("labels", "predictions", "r2"),
    [
        ([0.1] * 3, [0.1] * 3, 1.0),
        ([0.1] * 3, [0.1, 0.1, 0.2], 0.0),
        ([1.0], [1.0], None),
        ([1.0, 3.0], [3.0, 1.0], -3.0),
    ],
)
def test_r_squared_edge_cases(spark, labels, predictions, r2):
    assert (
        regression_metrics(make_scored_df(spark, labels, predictions)).first().r2 == r2
    )


def test_constant_label_is_detected_across_partitions(spark):
    runs_df = spark.range(100_000, numPartitions=7).selectExpr(
        "pmod(xxhash64(id), 500) AS run"
    )
    scored_df = runs_df.selectExpr(
        "run", "run * 0.37D + 0.1D AS label", "0D AS prediction"
    )
    assert_rows_equal(
        regression_metrics(scored_df, ["run"]).select("r2").distinct(), [(0.0,)]
    )


@pytest.mark.parametrize(
    ("labels", "predictions", "accuracy", "f1"),
    [
        ("11100", "11010", 0.6, 2 / 3),
        ("00", "00", 1.0, 0.0),
        ("ny", "nn", 0.5, None),
        ("000112", "001122", 2 / 3, (0.8 + 0.5 + 2 / 3) / 3),
        ("01", "02", 0.5, 1 / 3),
        (["1", None, "1"], ["1", "0", None], 1.0, 1.0),
    ],
)
def test_accuracy_and_f1(spark, labels, predictions, accuracy, f1):
    result_df = classification_metrics(
        make_scored_df(spark, labels, predictions, "string")
    )
    assert_rows_equal(result_df.select("accuracy", "f1"), [(accuracy, f1)])


@pytest.mark.parametrize(
    ("data_type", "yes", "no", "positive"),
    [
        ("int", 1, 0, "1"),
        ("double", 1.0, 0.0, "1"),
        ("boolean", True, False, "1"),
        ("string", "yes", "no", "yes"),
    ],
)
def test_positive_class_is_matched_for_any_label_type(
    spark, data_type, yes, no, positive
):
    scored_df = make_scored_df(
        spark, [yes, yes, yes, no], [yes, no, no, yes], data_type
    )
    assert_rows_equal(
        classification_metrics(scored_df, positive=positive).select(
            "tp", "fp", "fn", "f1"
        ),
        [(1, 1, 2, 0.4)],
    )


def test_metric_lookup_by_name_or_alias():
    assert STANDARD_METRICS["f1_score"] is STANDARD_METRICS["f1"]
    with pytest.raises(ValueError, match="'RMSE'.*accuracy, f1, mae, mse, r2, rmse"):
        STANDARD_METRICS["RMSE"]


@pytest.mark.parametrize("direction", [None, "False", 0])
def test_metric_requires_boolean_direction(direction):
    with pytest.raises(ValueError, match="no direction"):
        Metric("median_ae", direction, median_absolute_error)


def test_custom_metric_is_computed_with_standard_metrics(spark):
    metrics = STANDARD_METRICS.plus(Metric("median_ae", False, median_absolute_error))
    scored_df = make_scored_df(spark, [0.0] * 4, [1.0, -2.0, 3.0, 10.0]).withColumn(
        "run", F.lit(None).cast("string")
    )
    assert_rows_equal(
        compute_metrics(scored_df, ["run"], [metrics["mae"], metrics["median_ae"]]),
        [(None, 4.0, 2.5)],
    )


@pytest.mark.parametrize(
    ("name", "passed"), [("rmse", [True, True, False]), ("r2", [False, True, True])]
)
def test_threshold_is_inclusive_and_respects_metric_direction(spark, name, passed):
    scores_df = spark.createDataFrame(
        [(-1.0,), (0.0,), (1.0,), (NAN,), (None,)], "score double"
    )
    rows = scores_df.select(STANDARD_METRICS[name].passes(F.col("score"), 0)).collect()
    assert [meets_threshold for (meets_threshold,) in rows] == [*passed, False, False]
