"""Views over the inference log, which has one row per served request with its JSON request and response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions import payloads
from modelyard.functions.columns import evaluate_once, serialize_row, utc_day
from modelyard.operators.joins import lookup_join

STATUS_OK = 200
MODEL_DAY = ["model_id", "window_day"]

_REQUEST_COLUMNS = (
    "request_id",
    "request_time AS `timestamp`",
    "served_entity_id AS model_id",
)


def parsed_columns(extra_cols: Sequence[str] = ()) -> list[str]:
    """Return the SQL expressions selected by :func:`parse_log`."""
    return [
        *_REQUEST_COLUMNS,
        *extra_cols,
        f"{payloads.first_prediction_sql()} AS prediction",
    ]


def parse_log(log_df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``request_id``, ``timestamp``, ``model_id``, any ``extra_cols`` and the first ``prediction`` per row."""
    return log_df.selectExpr(*parsed_columns(extra_cols))


def explode_predictions(log_df: DataFrame) -> DataFrame:
    """Like :func:`parse_log`, but return one row per prediction, with its ``position`` in the response."""
    predictions = F.posexplode(payloads.all_predictions()).alias(
        "position", "prediction"
    )
    return log_df.select(*map(F.expr, _REQUEST_COLUMNS), predictions)


def successful(log_df: DataFrame) -> DataFrame:
    """Filter to requests that returned predictions rather than an error status."""
    return log_df.filter(F.col("status_code") == STATUS_OK)


def with_served_model(
    log_df: DataFrame, served_entities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``endpoint_name``, ``model_name`` and ``model_version``. Use a ``left`` join to keep unmatched log rows."""
    lookup_df = served_entities.select(
        "served_entity_id",
        "endpoint_name",
        F.col("entity_name").alias("model_name"),
        F.col("entity_version").alias("model_version"),
    )
    return lookup_join(log_df, lookup_df, ["served_entity_id"], how)


def model_day() -> list[Column]:
    """Return the key columns of a monitoring window: the served entity and the UTC request date."""
    return [F.col("served_entity_id").alias("model_id"), request_day()]


def request_day() -> Column:
    """Return the UTC date of the request's event time, regardless of when it was logged."""
    return utc_day(F.col("request_time")).alias("window_day")


def daily_predictions(
    parsed_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``model_id``, ``window_day``, any ``extra_cols`` and ``prediction`` from :func:`parse_log` output."""
    prediction = evaluate_once(F.col("prediction")).alias("prediction")
    return parsed_df.select(
        "model_id",
        utc_day(F.col("timestamp")).alias("window_day"),
        *extra_cols,
        prediction,
    )


def delivery_digest(log_df: DataFrame) -> Column:
    """Return a 32-byte SHA-256 hash of all columns except ``logged_at``, used to avoid shuffling full payloads."""
    return F.unhex(
        F.sha2(
            serialize_row([name for name in log_df.columns if name != "logged_at"]), 256
        )
    ).alias("digest")


def usage_columns() -> list[Column]:
    """Return the per-request usage columns: the record count and a failure flag."""
    return [
        payloads.record_count().alias("records"),
        (~F.col("status_code").eqNullSafe(STATUS_OK)).alias("failed"),
    ]


def aggregate_usage(usage_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the :func:`usage_columns` into ``n_requests``, ``n_records`` and ``n_errors`` per group."""
    return usage_df.groupBy(*by).agg(
        F.count("*").alias("n_requests"),
        F.sum("records").alias("n_records"),
        F.count_if("failed").alias("n_errors"),
    )
