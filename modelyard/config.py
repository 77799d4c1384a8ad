"""Read a project and its workspace from a TOML file. See ``examples/subscriber_value.toml``."""

from __future__ import annotations

import pkgutil
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from modelyard.operators.metrics import STANDARD_METRICS
from modelyard.operators.splitting import SplitSpec
from modelyard.plans.lifecycle import Project
from modelyard.plans.preparation import Tables
from modelyard.runtime import is_local
from modelyard.sources.readers import Source
from modelyard.sources.workspace import Workspace
from modelyard.tuning import families

_SECTIONS = {"workspace", "project", "source", "tables", "split", "families", "plugins"}


def load_config(spark: SparkSession, path: str | Path) -> tuple[Project, Workspace]:
    """Load the project and workspace from a config file. Unknown sections and keys are rejected to catch typos."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_sections := set(config) - _SECTIONS:
        raise ValueError(
            f"{path} has unknown sections: {', '.join(sorted(unknown_sections))}."
        )
    try:
        return _build_project(config), _build_workspace(spark, **config["workspace"])
    except (KeyError, TypeError) as error:
        raise ValueError(
            f"{path} lacks a setting or has an unknown one: {error}"
        ) from error


def _build_project(config: Mapping[str, Any]) -> Project:
    settings = {**config["project"], **_load_plugins(**config.get("plugins", {}))}
    if "families" in config:
        settings["families"] = [_build_family(**entry) for entry in config["families"]]
    if "source" in config:
        settings["source"] = Source(**config["source"])
    return Project(
        tables=Tables(**config.get("tables", {})),
        split=SplitSpec(**config.get("split", {})),
        **settings,
    )


def _load_plugins(
    readers: Mapping[str, str] | None = None, metrics: list[str] | None = None
) -> dict[str, Any]:
    return {
        "readers": {
            source_type: pkgutil.resolve_name(name)
            for source_type, name in (readers or {}).items()
        },
        "metrics": STANDARD_METRICS.plus(*map(pkgutil.resolve_name, metrics or [])),
    }


def _build_family(use: str, **kwargs: Any) -> families.Family:
    """Call the model family factory given by ``use``: a built-in name or a ``module:function`` reference."""
    return pkgutil.resolve_name(use if ":" in use else f"{families.__name__}:{use}")(
        **kwargs
    )


def _build_workspace(
    spark: SparkSession, schema: str, folder: str, table_format: str = "parquet"
) -> Workspace:
    if not urlparse(folder).scheme and not Path(folder).is_absolute():
        if not is_local(spark):
            raise ValueError(
                f"On a cluster the workspace needs a folder that all executors share, not {folder!r}."
            )
        folder = str(Path(folder).absolute())
    return Workspace(spark, schema, folder, table_format)
