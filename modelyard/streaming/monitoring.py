"""Incrementally update monitoring tables from the inference log.

The jobs use no watermark, because a row counts towards its request date no matter how late it arrives. They also keep
no per-row streaming state: row-level history is stored in tables that each micro-batch reads only in part.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modelyard.operators import drift, inference_log
from modelyard.operators.inference_log import (
    MODEL_DAY,
    daily_predictions,
    parse_log,
    with_served_model,
)
from modelyard.operators.joins import null_safe_join, lookup_join, union_all
from modelyard.operators.labels import PREDICTION
from modelyard.operators.profiles import sketch_profile
from modelyard.plans.monitoring import DRIFT, upsert_days
from modelyard.runtime import materialize, materialize_as_parquet
from modelyard.sources.workspace import Workspace, count_rows_per_partition
from modelyard.streaming.sinks import append_to_table, for_each_batch

PARSED_PREDICTIONS_TABLE = "parsed_predictions"
SKETCH_PROFILE_TABLE = "daily_profile_sketch"
USAGE_TABLE = "daily_usage"
COUNTED_REQUESTS_TABLE = "counted_requests"
PREDICTION_HISTORY_TABLE = "prediction_history"
HISTOGRAM_SLOTS_TABLE = "histogram_slots"

_DAY_COLUMN = "window_day"
_ENDPOINT_DAY_KEY = ["endpoint_name", _DAY_COLUMN]
_BUCKET_COLUMN = "model_bucket"
_N_BUCKETS = 32


def start_parsed_predictions_stream(
    log_df: DataFrame,
    workspace: Workspace,
    served_entities: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the first prediction and the model version of each successful request to ``parsed_predictions``."""
    enriched_df = with_served_model(inference_log.successful(log_df), served_entities)
    return append_to_table(
        parse_log(enriched_df, ["model_version"]),
        workspace,
        PARSED_PREDICTIONS_TABLE,
        trigger_interval,
    )


def start_profile_stream(
    log_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_profile_sketch``. The streaming state is one small sketch per model and day."""

    def upsert_changed_days(changed_df: DataFrame, _: int) -> None:
        upsert_days(workspace, SKETCH_PROFILE_TABLE, changed_df)

    profile_df = sketch_profile(daily_predictions(parse_log(log_df)))
    return for_each_batch(
        profile_df,
        workspace,
        SKETCH_PROFILE_TABLE,
        upsert_changed_days,
        trigger_interval,
        "update",
    )


def start_usage_stream(
    log_df: DataFrame,
    workspace: Workspace,
    served_entities: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``daily_usage`` per endpoint, deduplicating requests that were logged more than once.

    ``counted_requests`` holds a digest and two usage metrics per request, partitioned by day. Each batch stores its new
    requests under its batch ID and adds their sums to the totals. ``last_batch`` prevents double counting on retry.
    """

    def update_usage(batch_df: DataFrame, batch_id: int) -> None:
        metrics_df = batch_df.select(
            inference_log.delivery_digest(batch_df),
            "served_entity_id",
            "request_time",
            *inference_log.usage_columns(),
            F.lit(batch_id).cast("long").alias("batch_no"),
            inference_log.request_day(),
        )
        affected_days = workspace.append_first_deliveries(
            COUNTED_REQUESTS_TABLE,
            materialize_as_parquet(metrics_df),
            "digest",
            _DAY_COLUMN,
            "request_time",
        )
        day_filter = F.col(_DAY_COLUMN).isin(affected_days)
        new_requests_df = workspace.read(COUNTED_REQUESTS_TABLE).filter(
            day_filter & (F.col("batch_no") == batch_id)
        )
        usage_df = inference_log.aggregate_usage(
            with_served_model(new_requests_df, served_entities, "left"),
            _ENDPOINT_DAY_KEY,
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in usage_df.columns
            if name not in _ENDPOINT_DAY_KEY
        ]
        usage_df = usage_df.withColumn("last_batch", F.lit(-1))
        if workspace.exists(USAGE_TABLE):
            usage_df = usage_df.unionByName(
                workspace.read(USAGE_TABLE).filter(day_filter)
            )
        totals_df = usage_df.groupBy(*_ENDPOINT_DAY_KEY).agg(
            *sum_exprs, F.max("last_batch").alias("last_batch")
        )
        updates_df = totals_df.filter(F.col("last_batch") < batch_id).withColumn(
            "last_batch", F.lit(batch_id).cast("long")
        )
        upsert_days(workspace, USAGE_TABLE, updates_df, _ENDPOINT_DAY_KEY)

    return for_each_batch(
        log_df, workspace, USAGE_TABLE, update_usage, trigger_interval
    )


def start_drift_stream(
    log_df: DataFrame, workspace: Workspace, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_drift``, recomputing days affected by late data or a wider prediction range."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_drift(workspace, batch_df, batch_id)

    predictions = daily_predictions(parse_log(log_df)).filter(
        F.col(PREDICTION).isNotNull()
    )
    return for_each_batch(
        predictions, workspace, DRIFT, process_batch, trigger_interval
    )


def update_drift(workspace: Workspace, predictions: DataFrame, batch_id: int) -> None:
    """Merge a batch of predictions into the daily histograms and derive the drift table from them.

    Usually the batch's histograms are just added to the stored ones. A model is rebinned only if its range has widened,
    and only then is its bucket of ``prediction_history`` read. Histogram writes alternate between two slots, so a
    retried batch starts from the same state as its first attempt.
    """
    unbinned_df = materialize_as_parquet(predictions)
    metadata_cols = {
        "batch_no": F.lit(batch_id).cast("long"),
        "attempt": F.lit(time.time_ns()),
        _BUCKET_COLUMN: _model_bucket(),
    }
    workspace.append(
        PREDICTION_HISTORY_TABLE, unbinned_df.withColumns(metadata_cols), _BUCKET_COLUMN
    )
    if batch_id == 0:
        bounds = materialize(drift.ranges(unbinned_df))
        reusable_histograms = []
    else:
        previous_histograms = _read_histogram_slot(workspace, batch_id - 1)
        bounds = materialize(drift.widened_ranges(previous_histograms, unbinned_df))
        reusable_histograms = [
            null_safe_join(previous_histograms, bounds, bounds.columns, "semi")
        ]
        stale_histograms = null_safe_join(
            previous_histograms, bounds, bounds.columns, "anti"
        )
        unbinned_df = unbinned_df.unionByName(
            read_prediction_history(workspace, stale_histograms, batch_id)
        )

    group_cols = [*MODEL_DAY, "lo", "hi"]
    new_histograms = drift.histograms(
        lookup_join(unbinned_df, bounds, ["model_id"]), group_cols
    )
    merged_df = drift.merge_histograms(
        union_all([new_histograms, *reusable_histograms]), group_cols
    )
    workspace.replace_partitions(
        HISTOGRAM_SLOTS_TABLE, merged_df.withColumn("slot", F.lit(batch_id % 2)), "slot"
    )
    upsert_days(
        workspace, DRIFT, drift.between_days(_read_histogram_slot(workspace, batch_id))
    )


def read_prediction_history(
    workspace: Workspace, models: DataFrame, batch_id: int
) -> DataFrame:
    """Read the given models' predictions from batches before ``batch_id``, scanning only their history buckets.

    A retried batch is appended again, so only its latest attempt is returned.
    """
    models = materialize(
        models.select("model_id", _model_bucket().alias(_BUCKET_COLUMN)).distinct()
    )
    bucket_filter = F.col(_BUCKET_COLUMN).isin(
        list(count_rows_per_partition(models, _BUCKET_COLUMN))
    )
    history_df = workspace.read(PREDICTION_HISTORY_TABLE).filter(
        bucket_filter & (F.col("batch_no") < batch_id)
    )
    latest_attempts = history_df.groupBy("batch_no").agg(
        F.max("attempt").alias("attempt")
    )
    predictions = lookup_join(
        lookup_join(history_df, models, models.columns, "semi"),
        latest_attempts,
        latest_attempts.columns,
        "semi",
    )
    return predictions.select(*MODEL_DAY, PREDICTION)


def _model_bucket() -> Column:
    return F.pmod(F.hash("model_id"), F.lit(_N_BUCKETS))


def _read_histogram_slot(workspace: Workspace, batch_id: int) -> DataFrame:
    return (
        workspace.read(HISTOGRAM_SLOTS_TABLE)
        .filter(F.col("slot") == batch_id % 2)
        .drop("slot")
    )
