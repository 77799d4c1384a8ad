"""The jobs before training: land a source, write its splits and write their transformed versions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from modelyard.functions.columns import sanitize_column_names
from modelyard.operators.splitting import SPLIT_NAMES, SplitSpec, split_rows
from modelyard.operators.transform_checks import transform_splits
from modelyard.runtime import run_concurrently
from modelyard.sources.readers import Reader, Source, read_source
from modelyard.sources.workspace import Workspace

INGESTED_TABLE = "ingested_data"
TRANSFORMED_SUFFIX = "_transformed"


@dataclass(frozen=True)
class Tables:
    """What a project's data tables are called. A name with a dot is a catalog table elsewhere, and is only read."""

    ingested: str = INGESTED_TABLE
    train: str = "train"
    val: str = "val"
    test: str = "test"

    def splits(self) -> dict[str, str]:
        """The table of each split."""
        return {name: getattr(self, name) for name in SPLIT_NAMES}


def ingest(
    workspace: Workspace,
    source: Source,
    readers: Mapping[str, Reader] | None = None,
    table: str = INGESTED_TABLE,
) -> DataFrame:
    """Land a source unchanged as a table and return it. The last load is replaced only if this one succeeds."""
    workspace.overwrite(
        _require_workspace_table(table), read_source(workspace.spark, source, readers)
    )
    return workspace.read(table)


def split(
    workspace: Workspace, rows: DataFrame, spec: SplitSpec, tables: Tables = Tables()
) -> dict[str, DataFrame]:
    """Replace the split tables from one assignment, all or none, and return those that were written.

    A split without validation leaves no ``val`` table behind: its rows would now also be in the other two.
    """
    return _overwrite_splits(workspace, split_rows(rows, spec), tables.splits())


def read_table(workspace: Workspace, table: str) -> DataFrame:
    """One of the :class:`Tables`."""
    return workspace.spark.table(table) if "." in table else workspace.read(table)


def read_splits(
    workspace: Workspace, tables: Tables = Tables()
) -> dict[str, DataFrame]:
    """The split tables, without those that the workspace does not have."""
    named = tables.splits().items()
    return {
        name: read_table(workspace, table)
        for name, table in named
        if "." in table or workspace.exists(table)
    }


def write_transformed(
    workspace: Workspace,
    splits: Mapping[str, DataFrame],
    transformer: Any,
    name: str | None = None,
) -> dict[str, DataFrame]:
    """Fit on train, write each split as ``<split>_transformed`` and return those tables.

    Their properties say which transformer made them, and when. Column names are made portable.
    """
    transformed = {
        part: sanitize_column_names(rows)
        for part, rows in transform_splits(transformer, splits).items()
    }
    empty = run_concurrently(
        workspace.spark, [rows.isEmpty for rows in transformed.values()]
    )
    if any(empty):
        raise ValueError(
            f"Transforming {list(transformed)[empty.index(True)]} left no rows."
        )
    properties = {
        "data_transformed": "true",
        "transformer": name or type(transformer).__name__,
        "transformed_at": datetime.now(UTC).isoformat(),
    }
    tables = {part: part + TRANSFORMED_SUFFIX for part in SPLIT_NAMES}
    return _overwrite_splits(workspace, transformed, tables, properties)


def _overwrite_splits(
    workspace: Workspace,
    splits: Mapping[str, DataFrame],
    tables: Mapping[str, str],
    properties: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    workspace.replace(
        {
            _require_workspace_table(table): splits.get(name)
            for name, table in tables.items()
        },
        properties,
    )
    return {name: workspace.read(tables[name]) for name in splits}


def _require_workspace_table(table: str) -> str:
    if "." in table:
        raise ValueError(
            f"{table} lies outside the workspace, so it can be read but not replaced."
        )
    return table
