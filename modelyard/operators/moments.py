"""Means and covariances, the sufficient statistics for least squares."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import column, quoted

# Up to this many columns, one SQL aggregate per column pair is faster than transferring the data to NumPy.
_MAX_SINGLE_PASS_COLUMNS = 10


class Moments(NamedTuple):
    """The row count, the column means and their population covariance matrix."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the moments of non-null numeric columns in one pass (two for wide inputs), without shuffling rows."""
    exprs = [f"double({quoted(name)})" for name in cols]
    upper_indices = np.triu_indices(len(cols))
    single_pass = len(cols) <= _MAX_SINGLE_PASS_COLUMNS
    aggregates = [
        [f"avg({expr})" for expr in exprs],
        [f"min({expr}) = max({expr})" for expr in exprs],
        (
            [
                f"covar_pop({exprs[i]}, {exprs[j]})"
                for i, j in _upper_triangle_indices(len(cols))
            ]
            if single_pass
            else []
        ),
    ]
    n, means, is_constant, upper = df.selectExpr(
        "count(*)", *[f"array({', '.join(sql)})" for sql in aggregates]
    ).first()
    mean = np.array(means, float)
    covariance = np.full((len(cols), len(cols)), np.nan)
    if n:
        covariance[upper_indices] = (
            upper
            if single_pass
            else _sum_deviation_products(df.selectExpr(*exprs), mean) / n
        )
        covariance.T[upper_indices] = covariance[upper_indices]
    # Zero out constant columns: merging partitions leaves rounding noise that scaling would amplify into a feature.
    has_variance = ~np.array(is_constant, bool)
    return Moments(n, mean, covariance * np.outer(has_variance, has_variance))


def compute_moments_by_key(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Compute the row count ``n`` and the ``mean``, ``low``, ``high`` and ``covariance`` arrays for each key.

    Intended for a small number of columns. ``covariance`` holds the upper triangle in row-major order.
    """
    exprs = [column(name).cast("double") for name in cols]
    covariances = (
        F.covar_pop(exprs[i], exprs[j]) for i, j in _upper_triangle_indices(len(cols))
    )
    agg_fns = {"mean": F.avg, "low": F.min, "high": F.max}
    aggregates = (
        F.array(*map(agg_fn, exprs)).alias(name) for name, agg_fn in agg_fns.items()
    )
    return df.groupBy(key).agg(
        F.count("*").alias("n"), *aggregates, F.array(*covariances).alias("covariance")
    )


def pool_moments(moments_df: DataFrame, n_cols: int) -> Moments:
    """Combine materialized :func:`compute_moments_by_key` output into global moments without rescanning the source."""
    means_sql = ", ".join(f"sum(n * mean[{i}]) / sum(n)" for i in range(n_cols))
    has_variance_sql = ", ".join(
        f"min(low[{i}]) != max(high[{i}])" for i in range(n_cols)
    )
    n, mean, has_variance = moments_df.selectExpr(
        "sum(n)", f"array({means_sql})", f"array({has_variance_sql})"
    ).first()
    covariance = np.full((n_cols, n_cols), np.nan)
    if not n:
        return Moments(0, np.full(n_cols, np.nan), covariance)
    deltas = [f"(mean[{i}] - double('{value}'))" for i, value in enumerate(mean)]
    sums = (
        f"sum(n * (covariance[{index}] + {deltas[i]} * {deltas[j]}))"
        for index, (i, j) in enumerate(_upper_triangle_indices(n_cols))
    )
    upper_indices = np.triu_indices(n_cols)
    covariance[upper_indices] = covariance.T[upper_indices] = (
        np.array(moments_df.selectExpr(*sums).first()) / n
    )
    return Moments(n, np.array(mean), covariance * np.outer(has_variance, has_variance))


def _upper_triangle_indices(n_cols: int) -> Iterator[tuple[int, int]]:
    return combinations_with_replacement(range(n_cols), 2)


def _sum_deviation_products(df: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum the products of deviations from the mean for each column pair in the upper triangle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((len(mean), len(mean)))
        for batch in batches:
            deviations = (
                np.column_stack([np.asarray(column) for column in batch.columns]) - mean
            )
            products += deviations.T @ deviations
        upper = products[np.triu_indices(len(mean))]
        yield pa.record_batch({"pair": np.arange(len(upper)), "product": upper})

    renamed_df = df.toDF(*[f"x{index}" for index in range(len(mean))])
    sums = (
        renamed_df.mapInArrow(aggregate_partition, "pair bigint, product double")
        .groupBy("pair")
        .sum("product")
        .collect()
    )
    return np.array([total for _, total in sorted(sums)])
