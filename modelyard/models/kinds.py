"""Representations of models as rows in trial and version tables.

Evaluation, promotion and serving operate on these rows and delegate inference to a :class:`ModelKind`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions import payloads
from modelyard.models.packaged import PackagedModel
from modelyard.operators.joins import null_safe_join, lookup_join, union_all
from modelyard.operators.labels import PREDICTION
from modelyard.operators.metrics import Metric, compute_metrics
from modelyard.operators.requests import parse_and_validate_requests
from modelyard.runtime import materialize, materialize_as_parquet

_MAX_LOADED_MODELS = 16


class ModelKind(ABC):
    """Runs inference for a table of models, where each row's ``columns`` define one model."""

    columns: Sequence[str]

    @abstractmethod
    def is_complete(self) -> Column:
        """Return a predicate that is true for rows holding a usable model."""

    @abstractmethod
    def predict(
        self, models: DataFrame, key: Sequence[str], rows: DataFrame
    ) -> DataFrame:
        """Return each input row once per model, with that model's ``key`` and ``prediction``."""

    @abstractmethod
    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``verdict`` and a JSON ``response`` to deduplicated requests joined to their model's columns, if any."""

    def score(
        self,
        models: DataFrame,
        key: Sequence[str],
        labelled: DataFrame,
        metrics: Sequence[Metric],
    ) -> DataFrame:
        """Add one column per metric to ``models``, computed on rows with a ``label``; null if there are none."""
        return null_safe_join(
            models,
            compute_metrics(self.predict(models, key, labelled), key, metrics),
            key,
            "left",
        )

    def evaluate(
        self,
        models: DataFrame,
        key: Sequence[str],
        test: DataFrame,
        metrics: Sequence[Metric],
    ) -> DataFrame:
        """Like :meth:`score`, but also add the test row count as ``n_test``."""
        return self.score(models, key, test, metrics).withColumn(
            "n_test", test.agg(F.count("*")).scalar()
        )


class SavedModels(ModelKind):
    """Models referenced by the path of a :class:`PackagedModel`, as written by the training job."""

    columns = ("model_path",)

    def is_complete(self) -> Column:
        return F.col("model_path").isNotNull()

    def predict(
        self, models: DataFrame, key: Sequence[str], rows: DataFrame
    ) -> DataFrame:
        predictions = self._each(models, partial(_predict_rows, rows))
        keys = models.select(*key, "model_path")
        return lookup_join(
            union_all(predictions or [_empty_predictions(rows)]), keys, self.columns
        ).drop("model_path")

    def score(
        self,
        models: DataFrame,
        key: Sequence[str],
        labelled: DataFrame,
        metrics: Sequence[Metric],
    ) -> DataFrame:
        def compute_scores(predictions: DataFrame) -> DataFrame:
            return compute_metrics(predictions, self.columns, metrics)

        scores = self._each(
            models,
            lambda path, model: compute_scores(_predict_rows(labelled, path, model)),
        )
        return null_safe_join(
            models,
            union_all(scores or [compute_scores(_empty_predictions(labelled))]),
            self.columns,
            "left",
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        requests = materialize(requests)
        unrouted = requests.filter(~self.is_complete()).selectExpr(
            "*", "NULL AS verdict", "NULL AS response"
        )
        return union_all(
            [*self._each(requests, partial(_predict_requests, requests)), unrouted]
        )

    def inputs(self, models: DataFrame) -> StructType:
        """Return the union of the models' raw input schemas."""
        fields = {
            field.name: field
            for _, model in self._load(models)
            for field in model.signature.inputs
        }
        return StructType(list(fields.values()))

    def fit_rows(self, models: DataFrame, rows: DataFrame) -> bool:
        """Return whether the schema of ``rows`` is compatible with every model's saved signature."""
        return not any(
            model.signature.problems(rows.schema) for _, model in self._load(models)
        )

    def _each(
        self, models: DataFrame, apply: Callable[[str, PackagedModel], DataFrame]
    ) -> list[DataFrame]:
        """Apply every model, materializing results in batches so that loaded models can be released from memory."""
        materialized, pending = [], []
        for path, model in self._load(models):
            pending.append(apply(path, model))
            if len(pending) == _MAX_LOADED_MODELS:
                materialized = [
                    *materialized,
                    materialize_as_parquet(union_all(pending)),
                ]
                pending = []
        return materialized + pending

    def _load(self, models: DataFrame) -> Iterator[tuple[str, PackagedModel]]:
        for (path,) in (
            models.filter(self.is_complete())
            .select("model_path")
            .distinct()
            .toLocalIterator()
        ):
            yield path, PackagedModel.load(models.sparkSession, path)


def _predict_rows(rows: DataFrame, path: str, model: PackagedModel) -> DataFrame:
    other_outputs = set(model.signature.outputs.names) - {PREDICTION}
    return (
        model.predict(rows).drop(*other_outputs).withColumn("model_path", F.lit(path))
    )


def _empty_predictions(rows: DataFrame) -> DataFrame:
    return rows.filter("false").selectExpr(
        "*", f"double(NULL) AS {PREDICTION}", "string(NULL) AS model_path"
    )


def _predict_requests(
    requests: DataFrame, path: str, model: PackagedModel
) -> DataFrame:
    """Run batch inference on the records in one model's requests, then collect each request's predictions in order."""
    validated = materialize(
        parse_and_validate_requests(
            requests.filter(F.col("model_path") == path), model.signature.inputs
        )
    )
    records = validated.selectExpr(
        "request_id AS _request", "posexplode(records) AS (_position, _record)"
    )
    predictions = model.predict(records.select("_request", "_position", "_record.*"))
    ordered_predictions = F.sort_array(
        F.collect_list(F.struct("_position", PREDICTION))
    )[PREDICTION]
    by_request = predictions.groupBy(F.col("_request").alias("request_id"))
    responses = by_request.agg(
        payloads.response_body(ordered_predictions).alias("response")
    )
    return validated.select(*requests.columns, "verdict").join(
        responses, "request_id", "left"
    )
