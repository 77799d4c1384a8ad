"""Column helpers for identifier quoting, missing values, UTC dates and row hashing."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

SECONDS_PER_DAY = 86_400
VARIABLE_START = "${"
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    if VARIABLE_START in name:
        raise ValueError(
            f"Rename {name!r}: in SQL text, Spark would take part of it for a variable."
        )
    return _quote_identifier(name)


def sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    # F.expr makes far fewer JVM calls than F.col, which matters for wide tables.
    return (
        F.col(_quote_identifier(name))
        if VARIABLE_START in name
        else F.expr(quoted(name))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter that uses it."""
    return F.explode(F.array(value))


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or ``taken`` name, ignoring case as Spark does."""
    seen = {name.upper().lower() for name in taken}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.upper().lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.upper().lower())
        result.append(candidate)
    return result


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Restrict column names to letters, digits and underscores, which every catalog and file format accepts."""
    return df.toDF(
        *deduplicate_names(
            re.sub(r"\W", "_", name, flags=re.ASCII) for name in df.columns
        )
    )


def is_floating(data_type: DataType) -> bool:
    """Return whether the type is floating point and can therefore hold NaN or infinity."""
    return isinstance(data_type, FloatType | DoubleType)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return F.isnotnull(value) & _abs_below_infinity(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(_abs_below_infinity(value), value)


def _abs_below_infinity(value: Column) -> Column:
    # Spark orders NaN above infinity.
    return F.abs(F.call_function("double", value)) < math.inf


def is_missing(field: StructField) -> Column:
    """Return true where the column is null or NaN."""
    value = column(field.name)
    return (
        value.isNull() | F.isnan(value)
        if is_floating(field.dataType)
        else value.isNull()
    )


def is_valid_value(field: StructField) -> Column:
    """Return true where the column is not null, NaN or infinite. Supports any data type."""
    value = column(field.name)
    return is_finite(value) if is_floating(field.dataType) else value.isNotNull()


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a timestamp at midnight UTC."""
    return F.timestamp_seconds(epoch_day.cast("long") * SECONDS_PER_DAY)


def lossless_json(value: Column) -> Column:
    """Serialize to JSON, preserving null fields and microseconds, independently of the session time zone."""
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)


def serialize_row(column_names: Sequence[str]) -> Column:
    """Serialize the given columns to a string that two rows share only if they are equal in those columns."""
    return lossless_json(F.struct(*map(column, column_names)))


def row_hash(df: DataFrame, column_names: Sequence[str], seed: int) -> Column:
    """Compute a seeded 64-bit hash of the given columns that is sensitive to which of them are null."""
    hash_inputs = []
    for name in column_names:
        is_nested = isinstance(
            df.schema[name].dataType, ArrayType | MapType | StructType | VariantType
        )
        hash_inputs += (
            [serialize_row([name])]
            if is_nested
            else [column(name), column(name).isNull()]
        )
    return F.xxhash64(F.lit(seed).cast("long"), *hash_inputs)
