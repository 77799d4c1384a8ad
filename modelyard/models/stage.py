"""Base classes for this package's ``pyspark.ml`` stages."""

from __future__ import annotations

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import SparkSession


def param(name: str, doc: str) -> Param:
    """Declare a parameter in a class body."""
    return Param(Params._dummy(), name, doc)


class Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Mixin for stages that store all their state in JSON-serializable params.

    Params are passed as keyword arguments and read with ``stage["name"]``. Bump ``version`` when a change is
    incompatible with previously saved stages; loading those stages then raises an error.
    """

    version: ClassVar[str] = "1.0"
    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)


class StageWithFiles(Stage):
    """A stage whose ``folder`` param points to artifact files holding state that is too large for JSON."""

    def copy_files(self, spark: SparkSession, target_dir: str) -> None:
        """Copy the artifact files this stage needs to a new directory."""
        raise NotImplementedError
