"""Fit a single model, or fit a model family's candidates and evaluate them on a fixed validation set."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence, Sized
from typing import Any, NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
)

from modelyard.functions.columns import column
from modelyard.models.features import PROBABILITIES, ClassNames, FeatureVector
from modelyard.models.packaged import PackagedModel, Signature
from modelyard.operators.labels import (
    FEATURES,
    LABEL,
    PREDICTION,
    PREDICTIONS,
    select_labelled_rows,
)
from modelyard.operators.metrics import Metric, compute_metrics
from modelyard.operators.transform_checks import fit_transformer
from modelyard.runtime import (
    TASK_ROWS_CONF,
    run_concurrently,
    limit,
    ensure_min_parallelism,
)
from modelyard.tuning.families import DEFAULT_TRANSFORMER

ParamSettings = Mapping[str | Param, Any]

# Each MLlib forest task shuffles aggregates for every node regardless of its row count, so use larger partitions.
_VECTORS_PER_ROW = 2
# When the feature count plus the tree count exceeds this, rows per task are scaled down proportionally.
_FULL_TASK_FEATURE_COUNT = 100


class Candidate(NamedTuple):
    """The result of one trial: a model and its validation scores."""

    model: PackagedModel
    scores: dict[str, float | None]


def fit_model(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    regressor: Estimator,
    transformer: Estimator | Transformer = DEFAULT_TRANSFORMER,
) -> PackagedModel:
    """Fit a transformer on the features of all rows, then a regressor on the rows with a valid label."""
    fitted_transformer = fit_transformer(transformer, df.select(*map(column, features)))
    study = Study(
        regressor, fitted_transformer, select_labelled_rows(df, label, features)
    )
    return study.package(study.fit([{}]))[0]


class Study:
    """Fit and evaluate candidates that share an estimator, a fitted transformer and labelled training data.

    Pass ``classes`` for classification. ``folder`` is forwarded to estimators that store their models in tables.
    """

    def __init__(
        self,
        estimator: Estimator,
        transformer: Transformer,
        train: DataFrame,
        classes: ClassNames | None = None,
        folder: str | None = None,
    ) -> None:
        self._estimator = estimator
        self._inputs = train.drop(LABEL).schema
        self._before = [transformer]
        self._after = [classes] if classes else []
        self._train = transformer.transform(train)

        feature_schema = self._train.drop(LABEL).schema
        if FEATURES in feature_schema.names:
            self._train = (
                _repartition_for_training(
                    self._train, _vector_size(self._train), estimator
                )
                or self._train
            )
        else:
            _require_numeric_features(feature_schema)
            if not estimator.hasParam("inputCols"):
                self._before.append(FeatureVector(inputCols=feature_schema.names))
                repartitioned_df = _repartition_for_training(
                    self._train, len(feature_schema), estimator
                ) or ensure_min_parallelism(self._train)
                self._train = self._before[-1].transform(repartitioned_df)
        if classes:
            self._train = classes.numbered(self._train)
        self._presets = {
            name: value
            for name, value in {
                "inputCols": feature_schema.names,
                "folder": folder,
            }.items()
            if value and estimator.hasParam(name) and not estimator.isSet(name)
        }

    def run(
        self,
        param_batch: Sequence[ParamSettings],
        val_df: DataFrame,
        metrics: Sequence[Metric],
        parallelism: int = 1,
    ) -> list[Candidate]:
        """Fit a batch of candidates and score them all in a single pass over the labelled validation data."""
        models = self.fit(param_batch, parallelism)
        predictions_df = _predict_multiple(
            models,
            PipelineModel(self._before).transform(ensure_min_parallelism(val_df)),
        )
        # With a non-outer posexplode, Spark adds a filter on the array size that would compute every prediction twice.
        exploded_df = predictions_df.select(
            LABEL, F.posexplode_outer(PREDICTIONS).alias("candidate", PREDICTION)
        )
        metric_rows = compute_metrics(
            PipelineModel(self._after).transform(exploded_df), ["candidate"], metrics
        ).collect()
        scores = {
            row.candidate: {metric.name: row[metric.name] for metric in metrics}
            for row in metric_rows
        }
        return [
            Candidate(model, scores.get(index, {}))
            for index, model in enumerate(self.package(models))
        ]

    def fit(
        self, param_batch: Sequence[ParamSettings], parallelism: int = 1
    ) -> list[Transformer]:
        """Fit one model per parameter set, using ``fitMultiple`` so the estimator can share work across fits."""
        param_maps = [
            {
                key if isinstance(key, Param) else self._estimator.getParam(key): value
                for key, value in {**self._presets, **params}.items()
            }
            for params in param_batch
        ]
        model_iter = self._estimator.fitMultiple(self._train, param_maps)
        models_by_index = dict(
            run_concurrently(
                self._train.sparkSession,
                [lambda: next(model_iter)] * len(param_batch),
                parallelism,
            )
        )
        return [models_by_index[index] for index in range(len(param_batch))]

    def package(self, models: Sequence[Transformer]) -> list[PackagedModel]:
        """Package each fitted model as an end-to-end pipeline from raw columns to prediction."""
        result_schema = (
            PipelineModel([models[0], *self._after]).transform(self._train).schema
            if self._after
            else []
        )
        output_fields = [
            field
            for field in result_schema
            if field.name in (PREDICTION, PROBABILITIES)
        ]
        signature = Signature(
            self._inputs,
            StructType(output_fields or [StructField(PREDICTION, DoubleType())]),
        )
        return [
            PackagedModel([*self._before, model, *self._after], signature)
            for model in models
        ]


def _repartition_for_training(
    df: DataFrame, n_features: int, estimator: Estimator
) -> DataFrame | None:
    """Repartition evenly into partitions of bounded size, or return None if one partition per core is enough.

    MLlib caches its input per partition. For a forest, it stores a bin per row and feature, plus a count and a node
    per row and tree. That is many times the size of the input files, so neither the scan's partitioning nor a fixed
    row count bounds memory usage.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_width = n_features + sum(
        value
        for key, value in estimator.extractParamMap().items()
        if key.name == "numTrees"
    )
    max_rows_per_task = _VECTORS_PER_ROW * max(
        limit(df.sparkSession, TASK_ROWS_CONF), 1
    )
    rows_per_task = math.ceil(
        max_rows_per_task
        * _FULL_TASK_FEATURE_COUNT
        / max(row_width, _FULL_TASK_FEATURE_COUNT)
    )
    tasks_per_core = math.ceil(df.count() / (cores * rows_per_task))
    return df.repartition(cores * tasks_per_core) if tasks_per_core > 1 else None


def _vector_size(df: DataFrame) -> int:
    return sum(
        len(vector)
        for (vector,) in df.select(FEATURES).take(1)
        if isinstance(vector, Sized)
    )


def _require_numeric_features(schema: StructType) -> None:
    if non_numeric_cols := [
        field.name
        for field in schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    ]:
        raise ValueError(
            f"The transformer leaves {', '.join(non_numeric_cols)} non-numeric; encode them or set them aside."
        )


def _predict_multiple(models: Sequence[Transformer], df: DataFrame) -> DataFrame:
    """Add a ``predictions`` array with one element per model, using the cheaper ``transformMultiple`` if available."""
    if hasattr(models[0], "transformMultiple"):
        return models[0].transformMultiple(df, models)
    prediction_cols = [f"_prediction{index}" for index in range(len(models))]
    for name, model in zip(prediction_cols, models, strict=True):
        df = model.transform(df).select(
            *map(column, df.columns), F.col(PREDICTION).alias(name)
        )
    return df.withColumn(PREDICTIONS, F.array(*prediction_cols))
