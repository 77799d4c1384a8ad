"""Fit a transformer on the train split only, and validate its output on every split."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from modelyard.functions.columns import is_floating, quoted
from modelyard.operators.splitting import union_splits
from modelyard.runtime import create_literal_df

_SHAPE_SCHEMA = "split string, n_rows bigint, n_cols int, n_missing bigint"


def fit_transformer(transformer: Any, train_df: DataFrame) -> Transformer:
    """Fit an estimator on ``train_df``. A transformer with no ``fit`` method is returned unchanged."""
    name = type(transformer).__name__
    if not callable(getattr(transformer, "fit", None)):
        if not callable(getattr(transformer, "transform", None)):
            raise AttributeError(
                f"{name} is no transformer: it lacks the methods fit and transform."
            )
        return transformer
    fitted = transformer.fit(train_df)
    if not callable(getattr(fitted, "transform", None)):
        raise AttributeError(
            f"{name}.fit returned {type(fitted).__name__}, which lacks the method transform."
        )
    return fitted


def transform_splits(
    transformer: Any, splits: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Fit the transformer once on the ``train`` split and apply it to every split."""
    fitted = fit_transformer(transformer, splits["train"])
    results = {name: fitted.transform(df) for name, df in splits.items()}
    for name, result in results.items():
        if not isinstance(result, DataFrame):
            raise ValueError(
                f"Transforming {name} gave {type(result).__name__} instead of a DataFrame."
            )
        if not result.columns:
            raise ValueError(f"Transforming {name} left no columns.")
    return results


def compute_split_shapes(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows``, ``n_cols`` and ``n_missing`` (the count of null or NaN values) for each ``split``."""
    return union_splits({name: _compute_shape(df) for name, df in splits.items()}).drop(
        "checksum"
    )


def dry_run(transformer: Any, splits: Mapping[str, DataFrame]) -> DataFrame:
    """Fit and apply a transformer, and return the output shapes as in :func:`compute_split_shapes`.

    Raises if any transformed split is empty. Every value is evaluated to surface errors in the transformer's
    expressions early, but nothing is written.
    """
    results = transform_splits(transformer, splits)
    shapes = union_splits(
        {name: _compute_shape(df) for name, df in results.items()}
    ).collect()
    if empty_splits := [shape.split for shape in shapes if shape.n_rows == 0]:
        raise ValueError(f"Transforming {' and '.join(empty_splits)} left no rows.")
    return create_literal_df(
        results["train"].sparkSession,
        [shape.asDict() for shape in shapes],
        _SHAPE_SCHEMA,
    )


def _compute_shape(df: DataFrame) -> DataFrame:
    missing_exprs = [
        f"int({quoted(field.name)} IS NULL{f' OR isnan({quoted(field.name)})' if is_floating(field.dataType) else ''})"
        for field in df.schema
    ]
    hashable_exprs = [
        (
            f"string({quoted(name)})"
            if "map<" in data_type or "variant" in data_type
            else quoted(name)
        )
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{len(df.columns)} AS n_cols",
        f"aggregate(array({', '.join(f'sum({expr})' for expr in missing_exprs)}), 0L, (a, b) -> a + nvl(b, 0)) AS n_missing",
        f"max(xxhash64({', '.join(hashable_exprs)})) AS checksum",
    )
