"""Split and sample the subscribers. Split jobs return the union of their output tables with a ``split`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import sampling
from modelyard.operators.joins import union_all
from modelyard.operators.splitting import SPLIT_NAMES, SplitSpec, union_splits
from modelyard.plans import preparation
from modelyard.queries.tables import KEY, load
from modelyard.runtime import materialize
from modelyard.sources.workspace import Workspace


def _write_and_union_splits(df: DataFrame, spec: SplitSpec) -> DataFrame:
    return union_splits(
        preparation.split(Workspace.scratch(df.sparkSession, "splits"), df, spec)
    )


def split_three_way(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly split the subscribers into 75% train, 12.5% validation and 12.5% test."""
    return _write_and_union_splits(
        load(spark, folder, "subscribers"), SplitSpec(key=[KEY])
    )


def split_two_way(spark: SparkSession, folder: str) -> DataFrame:
    """Split without a validation set. The three default ratios fall back to 0.8 and 0.2, with a warning."""
    return _write_and_union_splits(
        load(spark, folder, "subscribers"), SplitSpec(validate=False, key=[KEY])
    )


def split_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Split chronologically: the oldest accounts go to train, later ones to validation and the newest to test."""
    return _write_and_union_splits(
        load(spark, folder, "subscribers"),
        SplitSpec(shuffle=False, order_by=["signed_up_at", KEY]),
    )


def split_without_key(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out exactly 10% of a dataset that has no key column."""
    return _write_and_union_splits(
        load(spark, folder, "subscribers").drop(KEY), SplitSpec("0.9,0.1")
    )


def write_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Write a three-way split, overwrite it with a two-way split, and return the row counts after each write."""
    workspace = Workspace.scratch(spark, "splits")
    subscribers = load(spark, folder, "subscribers")
    reports = []
    for round_no, ratios in enumerate(["0.7,0.2,0.1", "0.9,0.1"], start=1):
        preparation.split(workspace, subscribers, SplitSpec(ratios, key=[KEY]))
        tables = dict.fromkeys(SPLIT_NAMES, spark.range(0)) | preparation.read_splits(
            workspace
        )
        counts = union_splits(
            {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()}
        )
        reports.append(
            materialize(counts.select(F.lit(round_no).alias("round_no"), "*"))
        )
    return union_all(reports)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten random validation rows without replacement."""
    return sampling.sample_rows(load(spark, folder, "val_set"))
