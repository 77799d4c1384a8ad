"""Label and feature queries on the prepared splits. Transformers are fitted on the training split only."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.columns import column, is_missing, quoted
from modelyard.models.features import (
    FeatureVector,
    Identity,
    MedianImputer,
    OneHot,
    TabularFeatures,
    get_indicator_columns,
    spend_and_plan_features,
)
from modelyard.operators import labels
from modelyard.operators.joins import union_all
from modelyard.operators.splitting import union_splits
from modelyard.operators.transform_checks import (
    dry_run,
    compute_split_shapes,
    transform_splits,
)
from modelyard.plans import preparation
from modelyard.queries.tables import FEATURES, KEY, TARGET, load, load_splits
from modelyard.runtime import run_concurrently
from modelyard.sources.workspace import Workspace

SPEND_COLUMN = "monthly_spend"


def plan_flags(encoded_df: DataFrame) -> Column:
    """Concatenate the one-hot plan indicators into a string with one digit per category, in order."""
    digits = [
        F.expr(f"if({quoted(name)} = 1, '1', '0')")
        for name in get_indicator_columns(encoded_df).values()
    ]
    return F.concat(*digits).alias("plan_flags")


def _inputs(splits: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: df.select(*FEATURES) for name, df in splits.items()}


def features_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label and feature vector elements of each training row, without imputation."""
    train_df = load(spark, folder, "train_set")
    feature_cols = labels.feature_columns(
        train_df,
        TARGET,
        [KEY, "signed_up_at", "plan_type", "note", "churned", "next_action"],
    )
    assembled_df = FeatureVector(inputCols=feature_cols).transform(train_df)
    entries = F.col("entries")
    return assembled_df.withColumn(
        "entries", vector_to_array(F.col(labels.FEATURES))
    ).select(
        KEY,
        F.col(TARGET).alias("label"),
        F.array_size(entries).alias("n_features"),
        *[
            F.when(~F.isnan(entries[i]), entries[i]).alias(f"feature_{i}")
            for i in range(len(feature_cols))
        ],
    )


def infer_task_type(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the label kind and task type of five candidate labels, and whether each is valid for training."""
    target = F.col(TARGET)
    # floor returns a bigint, which cannot hold NaN or very large values; doubles that large are already integral.
    floored_target = F.when(
        F.abs(target) < 2**53, F.floor(target).cast("double")
    ).otherwise(target)
    train_df = load(spark, folder, "train_set").withColumn(
        "target_floor", floored_target
    )
    candidate_labels = [
        TARGET,
        "churned",
        "next_action",
        "signed_up_at",
        "target_floor",
    ]
    return labels.describe_labels(train_df, candidate_labels).drop("n_valid")


def validate_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the identity and example transformers on all splits, and report the output shapes."""
    splits = _inputs(load_splits(spark, folder))
    transformers = {"identity": Identity(), "example": spend_and_plan_features()}
    reports = run_concurrently(
        spark,
        [
            partial(dry_run, transformer, splits)
            for transformer in transformers.values()
        ],
    )
    return union_all(
        report_df.select(F.lit(name).alias("transformer"), "split", "n_rows", "n_cols")
        for name, report_df in zip(transformers, reports, strict=True)
    )


def fit_transform_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the example transformer on the training split and apply it to all splits."""
    splits = load_splits(spark, folder)
    df = (
        spend_and_plan_features()
        .fit(splits["train"].select(*FEATURES))
        .transform(union_splits(splits))
    )
    return df.select(
        "split",
        KEY,
        SPEND_COLUMN,
        "spend_is_high",
        plan_flags(df),
        "tenure_months",
        TARGET,
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing spend in all splits with the exact training median."""
    splits = load_splits(spark, folder)
    df = union_splits(splits).withColumn(
        "was_missing", is_missing(splits["train"].schema[SPEND_COLUMN])
    )
    imputer = MedianImputer(inputCols=[SPEND_COLUMN]).fit(splits["train"])
    return imputer.transform(df).select("split", KEY, "was_missing", SPEND_COLUMN)


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend before and after imputation with an approximate training median from a single-pass sketch."""
    splits = load_splits(spark, folder)
    df = union_splits(splits).withColumn(
        "known_spend", F.when(~F.isnan(SPEND_COLUMN), F.col(SPEND_COLUMN))
    )
    imputer = MedianImputer(inputCols=[SPEND_COLUMN], exact=False).fit(splits["train"])
    return imputer.transform(df).select(
        "split", KEY, "known_spend", F.col(SPEND_COLUMN).alias("filled_spend")
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the plan type, returning each row's indicators and the name of the active one."""
    splits = load_splits(spark, folder)
    df = (
        OneHot(inputCol="plan_type")
        .fit(splits["train"])
        .transform(union_splits(splits))
    )
    hot_names = [
        F.when(column(col_name) == 1, name)
        for name, col_name in get_indicator_columns(df).items()
    ]
    return df.select(
        "split",
        KEY,
        plan_flags(df),
        F.coalesce(*hot_names, F.lit(None).cast("string")).alias("hot_name"),
    )


def flag_high_value(spark: SparkSession, folder: str) -> DataFrame:
    """Flag accounts whose imputed spend is more than twice the training median."""
    splits = load_splits(spark, folder)
    estimator = TabularFeatures(
        numericCols=[SPEND_COLUMN],
        categoryCols=[],
        highValueFlags={"spend_is_high": SPEND_COLUMN},
        finiteOnly=False,
    )
    return (
        estimator.fit(splits["train"])
        .transform(union_splits(splits))
        .select("split", KEY, "spend_is_high")
    )


def transform_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each split's shape before and after the example transformer, and its remaining missing value count."""
    splits = _inputs(load_splits(spark, folder))
    before_df = compute_split_shapes(splits).selectExpr(
        "split", "n_rows AS transform_input_rows", "n_cols AS transform_input_cols"
    )
    after_df = compute_split_shapes(
        transform_splits(spend_and_plan_features(), splits)
    ).toDF(
        "split",
        "transform_output_rows",
        "transform_output_cols",
        "transform_output_nulls_total",
    )
    return before_df.join(after_df, "split")


def write_transformed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transformed splits as tables, and summarize each table's data and properties."""
    workspace = Workspace.scratch(spark, "features")
    transformed_splits = preparation.write_transformed(
        workspace, load_splits(spark, folder), spend_and_plan_features(), "Transformer"
    )

    def summarize_split(name: str, df: DataFrame) -> DataFrame:
        properties = workspace.properties(name + preparation.TRANSFORMED_SUFFIX)
        return df.agg(
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).alias("n_cols"),
            F.count_if(F.col("spend_is_high") == 1).alias("n_high"),
            F.count_if(~plan_flags(df).contains("1")).alias("n_no_plan"),
            F.sum(SPEND_COLUMN).alias("spend_sum"),
            *[
                F.lit(properties[key]).alias(key)
                for key in ("data_transformed", "transformer")
            ],
        )

    return union_splits(
        {name: summarize_split(name, df) for name, df in transformed_splits.items()}
    )
