"""Paths, loaders and column roles for the subscriber tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KEY = "account_id"
TARGET = "target"
NUMERIC_FEATURES = ["monthly_spend", "tenure_months", "support_tickets", "usage_hours"]
FEATURES = ["plan_type", *NUMERIC_FEATURES]
MODEL_NAME = "demo.churn.value_model"


def table_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet data."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def load_splits(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the prepared train, validation and test tables, which share one schema."""
    train_df = load(spark, folder, "train_set")
    reader = spark.read.schema(train_df.schema)
    return {"train": train_df} | {
        name: reader.parquet(table_path(folder, f"{name}_set"))
        for name in ("val", "test")
    }
