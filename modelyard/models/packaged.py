"""Model packaging for storage and serving: fitted stages, a signature and example inputs."""

from __future__ import annotations

import json
import pkgutil
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from modelyard.functions.columns import column
from modelyard.models.stage import Stage, StageWithFiles

_PASSTHROUGH_COLUMN = "_carried"


@dataclass(frozen=True)
class Signature:
    """The schemas of a model's raw input columns and its output columns."""

    inputs: StructType
    outputs: StructType

    def check(self, schema: StructType) -> None:
        """Raise ``ValueError`` if :meth:`problems` reports any schema mismatches."""
        if errors := self.problems(schema):
            raise ValueError(
                f"The rows do not fit the model's signature: {'; '.join(errors)}."
            )

    def problems(self, schema: StructType) -> list[str]:
        """Return a message for each missing or incompatible input column. All numeric types are compatible."""
        errors = []
        for field in self.inputs:
            if field.name not in schema.names:
                errors.append(f"{field.name} is absent")
                continue
            expected = field.dataType
            actual = schema[field.name].dataType
            both_numeric = isinstance(expected, NumericType) and isinstance(
                actual, NumericType
            )
            if expected.simpleString() != actual.simpleString() and not both_numeric:
                errors.append(
                    f"{field.name} is {actual.simpleString()}, not {expected.simpleString()}"
                )
        return errors

    def to_json(self) -> str:
        return json.dumps(
            {"inputs": self.inputs.jsonValue(), "outputs": self.outputs.jsonValue()}
        )

    @classmethod
    def from_json(cls, text: str) -> Signature:
        return cls(
            **{
                name: StructType.fromJson(schema)
                for name, schema in json.loads(text).items()
            }
        )


@dataclass(frozen=True)
class PackagedModel:
    """Fitted stages that transform raw columns into a prediction. ``examples`` are JSON-encoded input rows."""

    stages: Sequence[Transformer]
    signature: Signature
    examples: Sequence[str] = ()

    def predict(self, df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Append the model's output columns and any intermediate stage columns listed in ``extra_cols``.

        The stages see only the signature's inputs. The original columns pass through unchanged.
        """
        self.signature.check(df.schema)
        output_cols = [*extra_cols, *self.signature.outputs.names]
        passthrough = F.struct(
            *[column(name) for name in df.columns if name not in output_cols]
        ).alias(_PASSTHROUGH_COLUMN)
        input_df = df.select(*map(column, self.signature.inputs.names), passthrough)
        return (
            PipelineModel(list(self.stages))
            .transform(input_df)
            .select(f"{_PASSTHROUGH_COLUMN}.*", *map(column, output_cols))
        )

    def save(self, spark: SparkSession, path: str, share_files: bool = False) -> None:
        """Save the model to a new directory, self-contained unless ``share_files`` is set (see :func:`save_stages`)."""
        metadata = {
            "signature": self.signature.to_json(),
            "examples": list(self.examples),
        }
        save_stages(spark, path, self.stages, metadata, share_files)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PackagedModel:
        """Load a model written by :meth:`save`."""
        manifest = _read_manifest(spark, path)
        return cls(
            _restore_stages(spark, path, manifest),
            Signature.from_json(manifest["signature"]),
            manifest["examples"],
        )


def save_stages(
    spark: SparkSession,
    path: str,
    stages: Sequence[Transformer],
    metadata: Mapping[str, Any] | None = None,
    share_files: bool = False,
) -> None:
    """Save fitted stages to a new directory.

    This package's stages and their versions are stored in a single manifest, which takes one Spark job instead of
    one per stage. Other stages use their own writers. The manifest is written last and acts as a commit marker.

    A stage's artifact files are copied into the directory. With ``share_files``, artifacts in a sibling directory,
    such as trees shared by a batch of trials, are referenced instead. All references are relative paths.
    """
    entries = []
    for index, stage in enumerate(_flatten_stages(stages)):
        entry: dict[str, Any] = {
            "class": f"{type(stage).__module__}:{type(stage).__qualname__}"
        }
        if isinstance(stage, Stage):
            entry["version"] = stage.version
            entry["params"] = {
                param.name: value for param, value in stage.extractParamMap().items()
            }
            if isinstance(stage, StageWithFiles):
                entry["params"]["folder"] = _save_stage_files(
                    spark, stage, path, f"stages/{index}", share_files
                )
        else:
            stage.save(f"{path}/stages/{index}")
        entries.append(entry)
    manifest = json.dumps({**(metadata or {}), "stages": entries})
    spark.range(1, numPartitions=1).select(F.lit(manifest)).write.text(
        f"{path}/manifest"
    )


def load_stages(spark: SparkSession, path: str) -> PipelineModel:
    """Load the stages written by :func:`save_stages`."""
    return PipelineModel(_restore_stages(spark, path, _read_manifest(spark, path)))


def _save_stage_files(
    spark: SparkSession,
    stage: StageWithFiles,
    path: str,
    subfolder: str,
    share_files: bool,
) -> str:
    parent, name = posixpath.split(stage["folder"])
    if share_files and parent == posixpath.dirname(path.rstrip("/")):
        return f"../{name}"
    stage.copy_files(spark, f"{path}/{subfolder}")
    return subfolder


def _resolve_path(path: str, relative_path: str) -> str:
    base = (
        posixpath.dirname(path.rstrip("/")) if relative_path.startswith("../") else path
    )
    return f"{base}/{relative_path.removeprefix('../')}"


def _flatten_stages(stages: Sequence[Transformer]) -> Iterator[Transformer]:
    for stage in stages:
        yield from (
            _flatten_stages(stage.stages)
            if isinstance(stage, PipelineModel)
            else [stage]
        )


def _read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    [(text,)] = spark.read.text(f"{path}/manifest", wholetext=True).collect()
    return json.loads(text)


def _restore_stages(
    spark: SparkSession, path: str, manifest: Mapping[str, Any]
) -> list[Transformer]:
    stages = []
    for index, entry in enumerate(manifest["stages"]):
        stage_class = pkgutil.resolve_name(entry["class"])
        if not (isinstance(stage_class, type) and issubclass(stage_class, Transformer)):
            raise ValueError(
                f"{path} names {entry['class']}, which is no fitted stage."
            )
        if "params" not in entry:
            stages.append(
                stage_class.read().session(spark).load(f"{path}/stages/{index}")
            )
        elif entry["version"] == stage_class.version:
            if issubclass(stage_class, StageWithFiles):
                entry["params"]["folder"] = _resolve_path(
                    path, entry["params"]["folder"]
                )
            stages.append(stage_class(**entry["params"]))
        else:
            raise ValueError(
                f"{path} holds version {entry['version']} of {entry['class']}, but this is {stage_class.version}."
            )
    return stages
