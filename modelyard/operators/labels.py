"""Separate labels from features and infer the task type of a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
)

from modelyard.functions.columns import column, is_valid_value

REGRESSION = "regression"
CLASSIFICATION = "classification"

# Standard model column names for the label, the feature vector, a single prediction and an array of predictions.
LABEL = "label"
FEATURES = "features"
PREDICTION = "prediction"
PREDICTIONS = "predictions"


def feature_columns(
    df: DataFrame, label: str, exclude_cols: Sequence[str] = ()
) -> list[str]:
    """Return all column names except the label and ``exclude_cols`` (such as keys), in schema order."""
    if missing_cols := [
        name for name in (label, *exclude_cols) if name not in df.columns
    ]:
        raise ValueError(
            f"The table has no column {', '.join(missing_cols)}. It has: {', '.join(df.columns)}."
        )
    return [name for name in df.columns if name != label and name not in exclude_cols]


def select_labelled_rows(
    df: DataFrame, label: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Select the features and the label (aliased to ``label``), dropping rows with a null, NaN or infinite label."""
    default_features = [name for name in feature_columns(df, label) if name != LABEL]
    features = default_features if features is None else features
    return df.filter(is_valid_value(df.schema[label])).select(
        *map(column, features), column(label).alias(LABEL)
    )


def describe_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each candidate label's kind, task type, and valid and invalid row counts, without shuffling the input.

    Numeric labels with any fractional value are ``continuous`` (regression). Whole-number, string and boolean labels
    are ``binary`` with up to two distinct values, else ``multiclass`` (classification). Other types are ``unknown``.
    """
    summary_df = df.agg(
        F.array(*[_label_summary(df, df.schema[name]) for name in labels]).alias(
            "labels"
        )
    )
    kind = F.col("label_kind")
    task = F.when(kind == "continuous", REGRESSION).when(
        kind != "unknown", CLASSIFICATION
    )
    return summary_df.select(F.inline("labels")).select(
        "label_name",
        "label_kind",
        task.alias("task_type"),
        "n_valid",
        "n_invalid",
        (task.isNotNull() & (F.col("n_invalid") == 0)).alias("trainable"),
    )


def _label_summary(df: DataFrame, field: StructField) -> Column:
    value = column(field.name)
    is_valid = is_valid_value(field)
    if isinstance(field.dataType, NumericType | StringType | BooleanType):
        is_fractional = (
            is_valid & (value % 1 != 0)
            if isinstance(field.dataType, FractionalType)
            else F.lit(False)
        )
        # There are more than two classes if and only if some value lies strictly between the min and the max.
        bounds = df.filter(is_valid).agg(F.array(F.min(value), F.max(value))).scalar()
        is_multiclass = F.bool_or(is_valid & (value > bounds[0]) & (value < bounds[1]))
        kind = (
            F.when(F.bool_or(is_fractional), "continuous")
            .when(is_multiclass, "multiclass")
            .otherwise("binary")
        )
    else:
        kind = F.lit("unknown")
    return F.struct(
        F.lit(field.name).alias("label_name"),
        kind.alias("label_kind"),
        F.count_if(is_valid).alias("n_valid"),
        F.count_if(~is_valid).alias("n_invalid"),
    )
