"""Evaluation and promotion jobs, and the model registry tables they maintain.

``model_versions`` and ``promotion_decisions`` are append-only, so a failure cannot lose a version. The current
champion is derived from both tables; see :func:`read_versions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import column
from modelyard.models.kinds import ModelKind
from modelyard.operators.metrics import STANDARD_METRICS, Metric, MetricRegistry
from modelyard.operators.promotion import (
    VERSION_KEY,
    get_champions_and_challengers,
    decide_promotions,
)
from modelyard.operators.selection import best_per_batch, get_scored_trials
from modelyard.runtime import materialize
from modelyard.sources.workspace import Workspace

TEST_SCORES_TABLE = "test_scores"
VERSIONS_TABLE = "model_versions"
DECISIONS_TABLE = "promotion_decisions"

# Source of the champion's score: rescored on the challenger's test set, or recorded during its own validation.
RESCORED, RECORDED = "rescored", "recorded"

_MODEL_BATCH_KEY = ["model_name", "batch_id"]


def import_versions(workspace: Workspace, versions: DataFrame) -> None:
    """Import versions from another registry, preserving ``promoted_at``."""
    workspace.append_unseen(
        VERSIONS_TABLE,
        versions.withColumn("batch_id", F.lit(None).cast("string")),
        VERSION_KEY,
    )


def read_versions(workspace: Workspace) -> DataFrame:
    """Return all versions, with ``promoted_at`` set for any that have been promoted to champion."""
    versions = workspace.read(VERSIONS_TABLE)
    if not workspace.exists(DECISIONS_TABLE):
        return versions
    promotions = (
        workspace.read(DECISIONS_TABLE)
        .filter("promoted")
        .select(
            "model_name", F.col("challenger_version").alias("version"), "decided_at"
        )
    )
    promoted_at = F.coalesce("promoted_at", "decided_at")
    return (
        versions.join(promotions, VERSION_KEY, "left")
        .withColumn("promoted_at", promoted_at)
        .drop("decided_at")
    )


def score_best_runs(
    workspace: Workspace,
    trials: DataFrame,
    kind: ModelKind,
    test_df: DataFrame,
    metric: str = "rmse",
    metrics: MetricRegistry = STANDARD_METRICS,
) -> DataFrame:
    """Score each batch's best run on labelled test data, without refitting, and upsert into ``test_scores``.

    Returns the runs with their validation ``score``, ``n_test`` and ``test_score``.
    """
    metric_def = metrics[metric]
    best_trials = best_per_batch(
        get_scored_trials(trials.filter(kind.is_complete()), metric, metrics)
    )
    runs = materialize(
        best_trials.select(
            "experiment", "batch_id", "run_id", "family", "score", *kind.columns
        )
    )
    evaluated_runs = materialize(
        kind.evaluate(runs, ["run_id"], test_df, [metric_def]).withColumnRenamed(
            metric_def.name, "test_score"
        )
    )
    test_scores = evaluated_runs.select(
        "run_id",
        F.lit(f"test_{metric_def.name}").alias("metric"),
        "n_test",
        "test_score",
    )
    workspace.upsert(TEST_SCORES_TABLE, test_scores, ["run_id", "metric"])
    return evaluated_runs


def register_runs(workspace: Workspace, runs: DataFrame, kind: ModelKind) -> DataFrame:
    """Register each run as a challenger of the model named after its experiment, and return the runs with ``version``.

    Batches that already have a version are not registered again.
    """
    runs = runs.withColumn("model_name", F.col("experiment"))
    new_runs = workspace.unseen(VERSIONS_TABLE, runs, _MODEL_BATCH_KEY)
    next_version = (
        F.row_number()
        .over(Window.partitionBy("model_name").orderBy("batch_id"))
        .cast("long")
    )
    if workspace.exists(VERSIONS_TABLE):
        max_versions = (
            workspace.read(VERSIONS_TABLE)
            .groupBy("model_name")
            .agg(F.max("version").alias("highest"))
        )
        new_runs = new_runs.join(max_versions, "model_name", "left")
        next_version += F.coalesce("highest", F.lit(0))
    versions = new_runs.select(
        "model_name",
        next_version.alias("version"),
        "run_id",
        F.current_timestamp().alias("registered_at"),
        F.lit(None).cast("timestamp").alias("promoted_at"),
        *kind.columns,
        "batch_id",
    )
    workspace.append(VERSIONS_TABLE, versions)
    return runs.join(
        workspace.read(VERSIONS_TABLE).select(*_MODEL_BATCH_KEY, "version"),
        _MODEL_BATCH_KEY,
    )


def evaluate_challengers(
    workspace: Workspace,
    kind: ModelKind,
    test_df: DataFrame,
    metric: Metric,
    model_name: str | None = None,
) -> DataFrame:
    """Compare challenger and champion on the same labelled data, for one or all models, and record the decisions."""
    versions = read_versions(workspace)
    if model_name is not None:
        versions = versions.filter(F.col("model_name") == model_name)
    return record_decisions(
        workspace,
        kind.score(
            materialize(get_champions_and_challengers(versions)),
            VERSION_KEY,
            test_df,
            [metric],
        ),
        metric,
    )


def record_decisions(
    workspace: Workspace,
    scored_versions: DataFrame,
    metric: Metric,
    basis: str = RESCORED,
) -> DataFrame:
    """Return all promotion decisions for scored champions and challengers, appending new ones to the registry.

    Stored decisions also include ``basis``, the source of the champion's score, or ``none`` if there is no champion.
    """
    decisions = materialize(
        decide_promotions(
            scored_versions.select(*VERSION_KEY, "promoted_at", column(metric.name)),
            metric,
        )
    )
    audit_cols = {
        "basis": F.when(F.col("champion_version").isNull(), "none").otherwise(basis),
        "decided_at": F.now(),
    }
    decision_key = ["model_name", "challenger_version", "new_champion"]
    workspace.append_unseen(
        DECISIONS_TABLE, decisions.withColumns(audit_cols), decision_key
    )
    return decisions
