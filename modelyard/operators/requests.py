"""Serialize rows into JSON scoring requests, and parse and validate those requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions import payloads
from modelyard.functions.columns import column
from modelyard.operators.numbering import add_row_index
from modelyard.operators.sampling import sample_rows

STATUS_OK = "ok"
BASELINE_RECORDS = 10


def build_baseline_request(
    df: DataFrame, features: Sequence[str], n: int = BASELINE_RECORDS, seed: int = 42
) -> DataFrame:
    """Build a single row of ``n_records`` and ``request`` from the features of up to ``n`` randomly sampled rows."""
    features_df = sample_rows(df, n, seed).select(*map(column, features))
    records = F.sort_array(F.collect_list(payloads.build_record(features_df.schema)))
    return features_df.agg(
        F.count("*").cast("int").alias("n_records"),
        payloads.request_body(records).alias("request"),
    )


def batch_rows_into_requests(
    df: DataFrame, features: Sequence[str], records_per_request: int = 10
) -> DataFrame:
    """Batch the features of all rows into ``request_id`` and ``request``. Only the last batch may be partial."""
    if records_per_request < 1:
        raise ValueError(
            f"A request holds at least one record, got {records_per_request}."
        )
    features_df = df.select(*map(column, features))
    request_no = F.expr(f"_number div {records_per_request}").alias("request_no")
    records = F.collect_list(payloads.build_record(features_df.schema))
    batched = (
        add_row_index(features_df, "_number")
        .groupBy(request_no)
        .agg(payloads.request_body(records).alias("request"))
    )
    return batched.select(
        F.concat(F.lit("request-"), "request_no").alias("request_id"), "request"
    )


def parse_and_validate_requests(
    requests: DataFrame, input_schema: StructType
) -> DataFrame:
    """Parse the JSON in the ``request`` column and validate it against a model's input schema.

    Each record must be an object whose input fields have the expected JSON types. Fields may be null or missing,
    and extra keys are ignored. Adds ``verdict`` (``not_json``, ``no_records``, ``bad_record`` or ``ok``),
    ``n_records``, ``n_bad``, ``first_bad`` (the index of the first invalid record) and ``records``, which is null
    unless ``verdict`` is ``ok``.
    """
    typed_records = F.transform(
        payloads.extract_raw_records(F.col("_body"), input_schema),
        lambda raw: payloads.cast_record(raw, input_schema),
    )
    # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse a request twice.
    parsed = F.inline(
        F.array(
            F.struct(
                F.col("_body").isNotNull().alias("_is_json"),
                typed_records.alias("_records"),
            )
        )
    )
    records = F.col("_records")
    n_records = F.coalesce(F.array_size(records), F.lit(0))
    invalid_positions = F.array_compact(
        F.transform(records, lambda record, position: F.when(record.isNull(), position))
    )
    n_invalid = F.coalesce(F.array_size("_bad"), F.lit(0))
    status = (
        F.when(~F.col("_is_json"), "not_json")
        .when(n_records == 0, "no_records")
        .when(n_invalid > 0, "bad_record")
        .otherwise(STATUS_OK)
    )
    return (
        requests.withColumn("_body", payloads.parse_body("request"))
        .select(*map(column, requests.columns), parsed)
        .withColumn("_bad", invalid_positions)
        .select(
            *map(column, requests.columns),
            status.alias("verdict"),
            n_records.alias("n_records"),
            n_invalid.alias("n_bad"),
            F.get("_bad", 0).alias("first_bad"),
            F.when(status == STATUS_OK, records).alias("records"),
        )
    )


def explode_request_records(
    requests: DataFrame, input_schema: StructType, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode requests into one row per record, with ``passthrough_cols``, ``position`` and the input fields.

    Requests that fail :func:`parse_and_validate_requests` are dropped.
    """
    records = parse_and_validate_requests(requests, input_schema).select(
        *passthrough_cols, F.posexplode("records").alias("position", "record")
    )
    return records.select(*passthrough_cols, "position", "record.*")
