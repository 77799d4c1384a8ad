"""Expressions that parse and serialize the JSON bodies of scoring requests and responses.

Bodies are parsed as VARIANT, which enforces strict syntax, distinguishes ``1`` from ``"1"`` and keeps one invalid
element from affecting the others. Malformed bodies never raise an error.

JSON allows duplicate object keys, with the last value taking precedence. Spark needs a session setting to accept them,
so building an expression that parses a body enables ``spark.sql.variant.allowDuplicateKeys`` as a side effect.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, NumericType, StructType

from modelyard.functions.columns import (
    column,
    finite_or_null,
    is_floating,
    lossless_json,
    quoted,
)

RECORDS_KEY = "dataframe_records"
PREDICTIONS_KEY = "predictions"
DECIMAL_NUMBER = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"

# Fast path: nearly every response is a list of plain numbers, which a regex handles at a third of the cost of parsing.
_PLAIN_NUMBER = "-?(?:0|[1-9][0-9]{0,30})(?:[.][0-9]+)?"
_PLAIN_RESPONSE = (
    rf"""r'\A\{{"{PREDICTIONS_KEY}":\[({_PLAIN_NUMBER})(?:,{_PLAIN_NUMBER})*+\]\}}\z'"""
)


def _json_field_sql(body_col: str, path: str, data_type: str) -> str:
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores content after the first JSON value. To detect it, parse [body, sentinel] and check that the
    # second element is the sentinel. The sentinel is the body's own hash, so the body cannot contain it.
    sentinel = f"xxhash64({quoted(body_col)})"
    pair = f"try_parse_json(concat('[', {quoted(body_col)}, ',', {sentinel}, ']'))"
    is_fully_parsed = f"try_variant_get(pair, '$[1]', 'bigint') = {sentinel}"
    field_value = f"try_variant_get(pair, '$[0]{path}', '{data_type}')"
    return f"transform(array({pair}), pair -> if({is_fully_parsed}, {field_value}, NULL))[0]"


def _finite_number_sql(string_sql: str) -> str:
    number = (
        f"try_cast(regexp_extract({string_sql}, '^ *{DECIMAL_NUMBER} *$', 0) AS DOUBLE)"
    )
    # array_remove references the expression only once, which avoids parsing the body repeatedly.
    return f"get(array_remove(array_remove(array({number}), double('inf')), double('-inf')), 0)"


def first_prediction_sql(response_col: str = "response") -> str:
    """Build SQL that returns the first prediction if it is a finite number (quoted or not), otherwise null."""
    fast_path_sql = f"try_cast(regexp_extract({quoted(response_col)}, {_PLAIN_RESPONSE}, 1) AS DOUBLE)"
    return f"coalesce({fast_path_sql}, {_finite_number_sql(_json_field_sql(response_col, f'.{PREDICTIONS_KEY}[0]', 'string'))})"


def all_predictions(response_col: str = "response") -> Column:
    """Parse a response's predictions as doubles, with null for each element that is not a finite number."""
    return _parse_predictions_with_fallback(
        response_col, _parsed_predictions_sql(response_col)
    )


def finite_predictions(response_col: str = "response") -> Column:
    """Return a response's finite predictions, or null if it has no predictions array."""
    return _parse_predictions_with_fallback(
        response_col, f"array_compact({_parsed_predictions_sql(response_col)})"
    )


def _parsed_predictions_sql(response_col: str) -> str:
    elements = _json_field_sql(response_col, f".{PREDICTIONS_KEY}", "array<string>")
    return f"transform({elements}, element -> {_finite_number_sql('element')})"


def _parse_predictions_with_fallback(response_col: str, fallback_sql: str) -> Column:
    numbers = f"split(substring_index(substring_index({quoted(response_col)}, '[', -1), ']', 1), ',')"
    return F.expr(
        f"if({quoted(response_col)} RLIKE {_PLAIN_RESPONSE}, CAST({numbers} AS array<double>), {fallback_sql})"
    )


def record_count(request_col: str = "request") -> Column:
    """Return the length of a request's records array, or 0 if it has none."""
    return F.coalesce(
        F.array_size(
            F.expr(_json_field_sql(request_col, f".{RECORDS_KEY}", "array<variant>"))
        ),
        F.lit(0),
    )


def parse_body(body_col: str) -> Column:
    """Parse a JSON body as VARIANT, returning null if it is null, empty or malformed."""
    return F.expr(_json_field_sql(body_col, "", "variant"))


def extract_raw_records(request: Column, input_schema: StructType) -> Column:
    """Extract a parsed request's records as structs with one VARIANT per input field. Non-objects become null."""
    fields = ", ".join(f"{quoted(field.name)}: variant" for field in input_schema)
    return F.try_variant_get(request, f"$.{RECORDS_KEY}", f"array<struct<{fields}>>")


def cast_record(raw_record: Column, input_schema: StructType) -> Column:
    """Cast a raw record to the input schema, with numeric fields as doubles. Returns null on a JSON type mismatch."""
    is_valid, values = raw_record.isNotNull(), []
    for field in input_schema:
        value = raw_record[field.name]
        if isinstance(field.dataType, NumericType):
            type_pattern = "BIGINT|DECIMAL|DOUBLE"
            data_type = DoubleType()
        else:
            type_pattern = (
                "BOOLEAN" if isinstance(field.dataType, BooleanType) else "STRING"
            )
            data_type = field.dataType
        is_valid &= value.isNull() | F.schema_of_variant(value).rlike(
            f"^(?:VOID|{type_pattern})"
        )
        values.append(value.try_cast(data_type).alias(field.name))
    return F.when(is_valid, F.struct(*values))


def build_record(input_schema: StructType) -> Column:
    """Pack the input columns into a struct. NaN and infinity become null because JSON cannot represent them."""
    return F.struct(
        *[
            (
                finite_or_null(column(field.name)).alias(field.name)
                if is_floating(field.dataType)
                else column(field.name)
            )
            for field in input_schema
        ]
    )


def request_body(records: Column) -> Column:
    """Serialize an array of records as a JSON request body."""
    return lossless_json(F.struct(records.alias(RECORDS_KEY)))


def response_body(predictions: Column) -> Column:
    """Serialize an array of predictions as a JSON response body."""
    return F.to_json(F.struct(predictions.alias(PREDICTIONS_KEY)))


def error_body(message: Column) -> Column:
    """Build the JSON error response for a rejected request."""
    return F.to_json(F.struct(message.alias("error")))
