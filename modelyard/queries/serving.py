"""Queries that build, validate and score requests with the champion models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from modelyard.functions.payloads import RECORDS_KEY
from modelyard.models import scorecards
from modelyard.models.kinds import SavedModels
from modelyard.models.linear import Ridge
from modelyard.models.scorecards import Scorecards
from modelyard.operators import requests
from modelyard.operators.inference_log import STATUS_OK, request_day
from modelyard.operators.labels import PREDICTION
from modelyard.operators.promotion import VERSION_KEY, get_champions
from modelyard.operators.routing import champion_routes, endpoint_name
from modelyard.plans.serving import INFERENCE_LOG, answered_records, serve
from modelyard.queries.tables import FEATURES, KEY, TARGET, load
from modelyard.runtime import new_scratch_path
from modelyard.sources.workspace import Workspace
from modelyard.tuning.study import fit_model


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new deployment's baseline request from ten random validation rows, excluding the label and key."""
    return requests.build_baseline_request(load(spark, folder, "val_set"), FEATURES)


def pack_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Batch all subscribers into ten-record requests, write them for replay, and return the parsed records."""
    workspace = Workspace.scratch(spark, "replay")
    subscribers = load(spark, folder, "subscribers")
    workspace.overwrite(
        "requests", requests.batch_rows_into_requests(subscribers, FEATURES)
    )
    body_schema = StructType().add(
        RECORDS_KEY, ArrayType(subscribers.select(*FEATURES).schema)
    )
    records = F.posexplode(F.from_json("request", body_schema)[RECORDS_KEY]).alias(
        "position", "record"
    )
    return (
        workspace.read("requests")
        .select("request_id", records)
        .select("request_id", "position", "record.*")
    )


def check_request_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each pending request against the model input schema and report the reason for any failure."""
    pending_df = load(spark, folder, "scoring_requests").select("request_id", "request")
    return (
        requests.parse_and_validate_requests(pending_df, scorecards.INPUT_SCHEMA)
        .drop("request", "records")
        .distinct()
    )


def score_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Score every subscriber with every champion, tagging predictions with the model version and endpoint."""
    champions_df = get_champions(load(spark, folder, "model_versions"))
    tag_cols = [*VERSION_KEY, "endpoint_name"]
    tagged_df = champions_df.withColumn(
        "endpoint_name", endpoint_name(F.col("model_name"))
    )
    return (
        Scorecards()
        .predict(tagged_df, tag_cols, load(spark, folder, "subscribers"))
        .select(*tag_cols, KEY, PREDICTION)
    )


def _build_serving_workspace(spark: SparkSession, folder: str) -> Workspace:
    workspace = Workspace.scratch(spark, "serving")
    routes = champion_routes(load(spark, folder, "model_versions"))
    serve(workspace, load(spark, folder, "scoring_requests"), routes, Scorecards())
    return workspace


def log_inferences(spark: SparkSession, folder: str) -> DataFrame:
    """Score and log the pending requests, and return one log row per prediction or rejected request."""
    records = answered_records(
        _build_serving_workspace(spark, folder).read(INFERENCE_LOG)
    )
    return records.select(
        "request_id",
        "position",
        "request_time",
        "status_code",
        *VERSION_KEY,
        PREDICTION,
    )


def replay_on_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, replay the pending requests on it, and return validation results and predictions.

    Requests are validated against the model's own signature, which here includes all five features.
    """
    path = new_scratch_path(spark, "model")
    fit_model(
        load(spark, folder, "train_set"), TARGET, FEATURES, Ridge(alpha=1e-3)
    ).save(spark, path)
    requests_df = (
        load(spark, folder, "scoring_requests")
        .select("request_id", "request")
        .distinct()
    )
    scored_df = SavedModels().answer(requests_df.withColumn("model_path", F.lit(path)))
    return answered_records(scored_df).select(
        "request_id", "position", "verdict", PREDICTION
    )


def score_and_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Score and log the pending requests, then build a daily profile of each champion from the log."""
    workspace = _build_serving_workspace(spark, folder)
    log_df = workspace.read(INFERENCE_LOG).filter(F.col("model_name").isNotNull())
    profile_df = (
        answered_records(log_df)
        .filter(F.col("position") <= 0)
        .groupBy("model_name", request_day(), "version")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("status_code") != STATUS_OK).alias("n_errors"),
            F.avg(PREDICTION).alias("mean"),
            F.min(PREDICTION).alias("min_value"),
            F.max(PREDICTION).alias("max_value"),
        )
    )
    workspace.overwrite("champion_profile", profile_df)
    return workspace.read("champion_profile")
