"""Evaluation metrics for past runs, computed from the labels and predictions in ``scored_rows``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import is_finite
from modelyard.operators.labels import CLASSIFICATION, REGRESSION
from modelyard.operators.metrics import (
    classification_metrics,
    filter_finite_pairs,
    regression_aggregates,
    regression_metrics,
)
from modelyard.queries.tables import load

RUN_SPLIT_KEY = ["run_id", "split_name"]


def _compute_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return classification_metrics(
        load(spark, folder, "scored_rows"), RUN_SPLIT_KEY, "y_class", "p_class"
    )


def _compute_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return regression_metrics(
        filter_finite_pairs(load(spark, folder, "scored_rows"), "y", "p"),
        RUN_SPLIT_KEY,
        "y",
        "p",
    )


def compute_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the metrics for each run's task type. A run with any class label is treated as classification."""
    scored_df = load(spark, folder, "scored_rows")
    y, p = F.col("y"), F.col("p")
    regression_aggs = regression_aggregates(F.when(is_finite(y) & is_finite(p), y), p)
    is_regression = F.count("y_class") == 0
    runs_df = scored_df.groupBy("run_id").agg(
        F.when(is_regression, REGRESSION).otherwise(CLASSIFICATION).alias("task_type"),
        F.when(is_regression, regression_aggs["n"]).alias("n_numbers"),
        *[
            F.when(is_regression, regression_aggs[name]).alias(name)
            for name in ("mae", "rmse", "r2")
        ],
    )
    classification_df = classification_metrics(
        scored_df, ["run_id"], "y_class", "p_class"
    )
    n = F.coalesce("n_numbers", "n", F.lit(0)).alias("n")
    return runs_df.join(classification_df, "run_id", "left").select(
        "run_id", "task_type", n, "accuracy", "f1", "mae", "rmse", "r2"
    )


def metric_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute classification accuracy per run and split."""
    return _compute_classification_metrics(spark, folder).select(
        *RUN_SPLIT_KEY, "n", "n_correct", "accuracy"
    )


def metric_f1_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute binary F1 (positive class ``1``) for each run and split with at most two classes."""
    return (
        _compute_classification_metrics(spark, folder)
        .filter(F.col("n_classes") <= 2)
        .select(*RUN_SPLIT_KEY, "tp", "fp", "fn", "f1")
    )


def metric_f1_macro(spark: SparkSession, folder: str) -> DataFrame:
    """Compute macro-averaged F1 per run and split, over all classes in the labels or predictions."""
    return _compute_classification_metrics(spark, folder).select(
        *RUN_SPLIT_KEY, "n", "n_classes", "f1_macro"
    )


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean absolute error per run and split."""
    return _compute_regression_metrics(spark, folder).select(*RUN_SPLIT_KEY, "n", "mae")


def metric_mse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean squared error per run and split."""
    return _compute_regression_metrics(spark, folder).select(*RUN_SPLIT_KEY, "n", "mse")


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Compute R squared per run and split."""
    return _compute_regression_metrics(spark, folder).select(*RUN_SPLIT_KEY, "n", "r2")


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the root mean squared error per run, pivoted into validation and test columns."""
    y, p = F.col("y"), F.col("p")
    agg_exprs = []
    for split in ("val", "test"):
        regression_aggs = regression_aggregates(
            F.when(F.col("split_name") == split, y), p
        )
        agg_exprs += [
            regression_aggs["n"].alias(f"n_{split}"),
            regression_aggs["rmse"].alias(f"{split}_rmse"),
        ]
    return (
        filter_finite_pairs(load(spark, folder, "scored_rows"), "y", "p")
        .groupBy("run_id")
        .agg(*agg_exprs)
    )
