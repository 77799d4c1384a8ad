"""Infer and enforce the column types of text sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructType

from modelyard.functions.columns import column
from modelyard.functions.payloads import DECIMAL_NUMBER

CANDIDATE_TYPES = ("int", "bigint", "double", "timestamp")
_INTEGER_PATTERN = "[+-]?[0-9]+"
_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?"
)


def describe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return the position, narrowest compatible type and non-null count of each CSV header column.

    Inference scans all rows of all files in one pass, so a single nonconforming value widens its column's type.
    """
    raw_df = spark.read.csv(path, header=True)
    column_summaries = []
    for position, name in enumerate(raw_df.columns):
        compatible_mask = F.bit_and(_compatible_types_bitmask(column(name)))
        type_matches = [
            F.when(compatible_mask.bitwiseAND(_type_bitmask(dtype)) > 0, dtype)
            for dtype in CANDIDATE_TYPES
        ]
        column_summaries.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("column_name"),
                F.coalesce(*type_matches, F.lit("string")).alias("data_type"),
                F.count(column(name)).alias("n_filled"),
            )
        )
    return raw_df.agg(F.array(*column_summaries).alias("columns")).select(
        F.inline("columns")
    )


def _type_bitmask(*data_types: str) -> int:
    return sum(1 << CANDIDATE_TYPES.index(data_type) for data_type in data_types)


def _compatible_types_bitmask(value: Column) -> Column:
    """Return a bitmask of the candidate types that can represent the value, or null for an empty field."""
    bigint_value = value.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    return (
        F.when(value.rlike(f"^{_INTEGER_PATTERN}$"), integer_mask)
        .when(value.rlike(f"^(?:{DECIMAL_NUMBER}|NaN)$"), _type_bitmask("double"))
        .when(
            value.rlike(f"^{_ISO_TIMESTAMP_PATTERN}$")
            & value.try_cast("timestamp").isNotNull(),
            _type_bitmask("timestamp"),
        )
        .when(value.isNotNull(), _type_bitmask())
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, replacing values that do not fit the target type with null.

    Inferred types change with the data; this gives downstream jobs the same schema on every load.
    """
    columns = []
    for field in schema:
        value = column(field.name)
        inferred_type = df.schema[field.name].dataType
        cast_value = value.try_cast(field.dataType)
        if isinstance(field.dataType, IntegralType) and isinstance(
            inferred_type, FractionalType
        ):
            cast_value = F.when(cast_value == value, cast_value)
        columns.append(cast_value.alias(field.name))
    return df.select(*columns)
