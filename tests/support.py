"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAN, INF = math.nan, math.inf


def data_folder(name: str) -> str:
    """Return the path of the named dataset directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def march_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime:
    """Return a UTC timestamp in March 2025."""
    return datetime(2025, 3, day, hour, minute, tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, with timezone-aware timestamps."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns, strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    NaN equals NaN but not null, and doubles are compared within ``tolerance``.
    """
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} is not {right}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path}{'/*.parquet' if path.is_dir() else ''}'"
            )
        result = conn.sql(sql)
        assert df.columns == list(result.columns)
        assert_rows_equal(df, result.fetchall(), tolerance=1e-8)


def assert_quartiles_are_close(
    profile_df: DataFrame, predictions_df: DataFrame
) -> None:
    """Assert that each day's approximate quartiles have a rank error of at most 1% plus one row."""
    daily_df = predictions_df.groupBy("model_id", "window_day").agg(
        F.collect_list("prediction")
    )
    values = {
        (model_id, day): predictions
        for model_id, day, predictions in daily_df.collect()
        if predictions
    }
    rows = profile_df.where("min_value IS NOT NULL").collect()
    assert len(rows) == len(values)
    for row in rows:
        xs = values[row.model_id, row.window_day]
        assert (
            min(xs)
            == row.min_value
            <= row.q1
            <= row.median
            <= row.q3
            <= row.max_value
            == max(xs)
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert sum(x < estimate for x in xs) <= (quantile + 0.01) * len(xs) + 1
            assert sum(x > estimate for x in xs) <= (1.01 - quantile) * len(xs) + 1


def logical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plan of every query run in the block, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    plans = []
    listener_bus.waitUntilEmpty()
    prior_executions = status_store.executionsList()
    first_id = (
        prior_executions.last().executionId() + 1 if prior_executions.nonEmpty() else 0
    )
    yield plans
    listener_bus.waitUntilEmpty()
    executions = map(
        status_store.execution,
        range(first_id, status_store.executionsList().last().executionId() + 1),
    )
    plans.extend(
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )


def shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file that a local session has on disk."""
    sizes = {}
    for local_dir in spark._jsc.sc().env().blockManager().getLocalDiskDirs():
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with exact values first, so floating-point noise does not change the row order."""
    exact_values = [
        str(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not _is_finite_float(value)
    ]
    return (
        exact_values,
        [_is_finite_float(value) for value in row],
        [float(f"{value:.7g}") for value in row if _is_finite_float(value)],
    )


def _is_finite_float(value: Any) -> bool:
    return isinstance(value, float) and math.isfinite(value)


def _values_equal(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            left != left and right != right
        )
    return left == right
