"""Select the best recorded trials and registered model versions, and deploy the champions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.scorecards import Scorecards
from modelyard.operators import promotion, selection
from modelyard.operators.labels import select_labelled_rows
from modelyard.operators.metrics import STANDARD_METRICS, Metric, median_absolute_error
from modelyard.operators.promotion import VERSION_KEY
from modelyard.plans import deployment, registry
from modelyard.queries.tables import FEATURES, TARGET, load
from modelyard.sources.workspace import Workspace

RMSE = STANDARD_METRICS["rmse"]
R2 = STANDARD_METRICS["r2"]
THRESHOLDS = {RMSE: 5000, R2: 0}


def _load_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    return select_labelled_rows(load(spark, folder, "test_set"), TARGET, FEATURES)


def _score_versions(
    spark: SparkSession, folder: str, metrics: Sequence[Metric]
) -> DataFrame:
    return Scorecards().score(
        load(spark, folder, "model_versions"),
        VERSION_KEY,
        _load_test_rows(spark, folder),
        metrics,
    )


def _load_scored_trials(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    scored_df = selection.get_scored_trials(load(spark, folder, "trials"))
    return scored_df.select(
        *selection.STUDY_KEY, "run_id", "trial_number", "score", "loss", *extra_cols
    )


def best_trial_per_family(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score, parameters and run of each study's best trial, ranked by each trial's own primary metric."""
    best_df = selection.best_per_study(_load_scored_trials(spark, folder, "params"))
    params = selection.format_params(F.col("params")).alias("best_params")
    study_key = ["experiment", "batch_id", "family", "metric"]
    return best_df.select(
        *study_key, "run_id", "trial_number", "score", params, "n_scored"
    )


def best_run_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best run of each training batch across all model families."""
    best_df = selection.best_per_batch(_load_scored_trials(spark, folder))
    return best_df.select(
        *selection.BATCH_KEY, "family", "run_id", "trial_number", "score", "n_families"
    )


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the best run of each experiment's latest batch on the test set, and register it as the challenger."""
    workspace = Workspace.scratch(spark, "registry")
    registry.import_versions(workspace, load(spark, folder, "model_versions"))
    trials_df = selection.filter_latest_batches(load(spark, folder, "trials"))
    scored_df = registry.score_best_runs(
        workspace, trials_df, Scorecards(), _load_test_rows(spark, folder), "rmse"
    )
    registered_df = registry.register_runs(workspace, scored_df, Scorecards())
    renamed_df = registered_df.withColumnsRenamed(
        {"score": "val_rmse", "test_score": "test_rmse"}
    )
    return renamed_df.select(
        "experiment",
        "batch_id",
        "run_id",
        "family",
        "val_rmse",
        "n_test",
        "test_rmse",
        "version",
    )


def champion_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Promote each challenger if there is no champion, or if it has a lower RMSE on the same test set."""
    workspace = Workspace.scratch(spark, "registry")
    registry.import_versions(workspace, load(spark, folder, "model_versions"))
    decisions_df = registry.evaluate_challengers(
        workspace, Scorecards(), _load_test_rows(spark, folder), RMSE
    ).drop("metric")
    return decisions_df.withColumnsRenamed(
        {"challenger_score": "challenger_rmse", "champion_score": "champion_rmse"}
    )


def threshold_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each version against two separate test set thresholds: RMSE <= 5000 and R squared >= 0."""
    return promotion.check_thresholds(
        _score_versions(spark, folder, list(THRESHOLDS)), THRESHOLDS
    )


def evaluate_custom_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each model's versions by median absolute error, a custom metric registered by name."""
    metrics = STANDARD_METRICS.plus(
        Metric("median_ae", greater_is_better=False, compute=median_absolute_error)
    )
    ranked_df = promotion.flag_best_version(
        _score_versions(spark, folder, [metrics["median_ae"]]), metrics["median_ae"]
    )
    n_test = _load_test_rows(spark, folder).agg(F.count("*")).scalar()
    return ranked_df.select(
        *VERSION_KEY,
        n_test.alias("n_test"),
        F.col("median_ae").alias("score"),
        "is_best",
    )


def promotion_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the registry by replaying the promotion rule on current R squared scores, alongside actual promotions."""
    simulated_df = promotion.simulate_promotions(
        _score_versions(spark, folder, [R2]), R2
    )
    was_promoted = F.col("promoted_at").isNotNull().alias("was_promoted")
    return simulated_df.select(
        *VERSION_KEY, "r2", "promoted", "champion_after", was_promoted
    )


def deploy_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy each champion to its endpoint and return the resulting deployments."""
    workspace = Workspace.scratch(spark, "deployments")
    deployment.import_served_entities(workspace, load(spark, folder, "served_entities"))
    return deployment.deploy(workspace, load(spark, folder, "model_versions"))
