"""Monitor traffic, predictions and drift from the inference log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models.scorecards import Scorecards
from modelyard.operators import drift, inference_log, profiles
from modelyard.operators.inference_log import (
    MODEL_DAY,
    daily_predictions,
    parse_log,
    successful,
    with_served_model,
)
from modelyard.operators.joins import null_safe_join
from modelyard.operators.labels import PREDICTION
from modelyard.plans import monitoring
from modelyard.plans.serving import INFERENCE_LOG
from modelyard.queries.tables import FEATURES, load, table_path
from modelyard.runtime import run_concurrently, materialize_as_parquet
from modelyard.sources.workspace import Workspace

INITIAL_LOAD_CUTOFF = datetime(2025, 3, 25, tzinfo=UTC)


def _load_inference_log(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "inference_log")


def _load_first_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return materialize_as_parquet(
        daily_predictions(parse_log(_load_inference_log(spark, folder)))
    )


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each log row into its request ID, timestamp, model ID and first prediction."""
    return parse_log(_load_inference_log(spark, folder))


def parse_all_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each logged request into one row per prediction, with its position."""
    return inference_log.explode_predictions(_load_inference_log(spark, folder))


def filter_successful(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed log rows for requests with status 200."""
    return parse_log(successful(_load_inference_log(spark, folder)))


def attach_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parsed log rows that match a served entity, enriched with model name and version."""
    matched_df = with_served_model(
        _load_inference_log(spark, folder), load(spark, folder, "served_entities")
    )
    return parse_log(matched_df, ["model_name", "model_version"])


def usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, records and errors per model and day."""
    usage_df = _load_inference_log(spark, folder).select(
        *inference_log.model_day(), *inference_log.usage_columns()
    )
    return inference_log.aggregate_usage(usage_df, MODEL_DAY)


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts, mean, stddev, min, max and exact quartiles of the first predictions per model and day."""
    return profiles.exact_profile(_load_first_predictions(spark, folder))


def daily_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute min, max and approximate quartiles of all predictions per model and day in a single pass."""
    predictions_df = daily_predictions(
        inference_log.explode_predictions(_load_inference_log(spark, folder))
    )
    profile_df = profiles.sketch_profile(
        predictions_df.filter(F.col(PREDICTION).isNotNull())
    )
    return profile_df.select(
        *MODEL_DAY,
        F.col("n_rows").alias("n"),
        "min_value",
        *profiles.QUARTILES,
        "max_value",
    )


def version_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all predictions from deduplicated successful requests per model version and day."""
    return profiles.profile_versions(
        _load_inference_log(spark, folder), load(spark, folder, "served_entities")
    )


def daily_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's prediction drift against its previous day with predictions."""
    return drift.day_to_day_drift(_load_first_predictions(spark, folder))


def baseline_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily prediction drift against the baseline request sent to each model at deployment."""
    return drift.drift_from_first_request(_load_inference_log(spark, folder)).drop(
        "mean_change"
    )


def validation_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each served version's daily drift against its predictions on the full validation set."""
    version_key = ["model_name", "model_version"]
    entities_df = load(spark, folder, "served_entities")
    served_df = entities_df.selectExpr(
        "entity_name AS model_name", "entity_version AS model_version"
    )
    models_df = load(spark, folder, "model_versions").withColumnRenamed(
        "version", "model_version"
    )
    baseline_df = Scorecards().predict(
        models_df.join(served_df, version_key, "semi"),
        version_key,
        load(spark, folder, "val_set"),
    )
    log_df = with_served_model(
        successful(_load_inference_log(spark, folder)), entities_df
    )
    return drift.drift_from_baseline(
        daily_predictions(parse_log(log_df, version_key), version_key),
        baseline_df,
        version_key,
    )


def monitor_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Set up monitoring on the inference log, and return the profile table left-joined to the drift table."""
    workspace = Workspace.scratch(spark, "monitor")
    workspace.link(INFERENCE_LOG, table_path(folder, "inference_log"))
    val_df = load(spark, folder, "val_set")
    run_concurrently(
        spark,
        [
            lambda: monitoring.save_baseline(workspace, "baseline", val_df, FEATURES),
            lambda: monitoring.set_up(workspace),
        ],
    )
    joined_df = null_safe_join(
        workspace.read(monitoring.PROFILE),
        workspace.read(monitoring.DRIFT),
        MODEL_DAY,
        "left",
    )
    return joined_df.select(
        *MODEL_DAY, "n_rows", "n_null", "mean", "stddev", "mean_change"
    )


def monitor_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the rows logged before 25 March 2025, then incrementally refresh with the rows logged since."""
    workspace = Workspace.scratch(spark, "monitor")
    log_df = _load_inference_log(spark, folder)
    monitoring.refresh(
        workspace, log_df.filter(F.col("logged_at") < INITIAL_LOAD_CUTOFF)
    )
    profile_df = monitoring.refresh(workspace, log_df, since=INITIAL_LOAD_CUTOFF)
    return profile_df.select(*MODEL_DAY, "n_rows", "mean", "median", "change")
