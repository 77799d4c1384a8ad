"""Synthetic log rows and model versions shared across test modules."""

import json
from datetime import date

from pyspark.sql import functions as F

from tests.support import march_timestamp

LOG_ROW_SCHEMA = (
    "request_id string, request_time timestamp, served_entity_id string, status_code int, "
    "request string, response string, logged_at timestamp"
)
REQUEST_ROW_SCHEMA = (
    "request_id string, request_time timestamp, endpoint_name string, request string"
)


def make_log_row(model_id, day, *predictions, arrival_day=None, status=200):
    """Build a log row for a request made at 23:59 UTC on the given day of March 2025."""
    request = json.dumps({"dataframe_records": [{}] * len(predictions)})
    response = json.dumps({"predictions": predictions})
    return (
        f"{model_id}/{day}/{predictions}",
        march_timestamp(day, 23, 59),
        model_id,
        status,
        request,
        response,
        march_timestamp(arrival_day or day, 23, 59),
    )


def request(request_id, request_time, endpoint="m-endpoint", records=({},)):
    """Build a scoring request row."""
    return (
        request_id,
        request_time,
        endpoint,
        json.dumps({"dataframe_records": records}),
    )


def march_date(day):
    return date(2025, 3, day)


def with_constant_models(df):
    """Add zero-weight scorecard columns so that each model always predicts its intercept."""
    zero_columns = {
        name: F.lit(0.0) for name in ("spend_median", "spend_weight", "tenure_weight")
    }
    return df.withColumns(
        {**zero_columns, "plan_weights": F.create_map().cast("map<string, double>")}
    )


def make_versions_df(spark, *rows):
    df = spark.createDataFrame(
        rows,
        "model_name string, version bigint, promoted_at timestamp, intercept double",
    )
    return with_constant_models(df).withColumns(
        {"run_id": F.lit("earlier"), "registered_at": F.lit(march_timestamp(1))}
    )
