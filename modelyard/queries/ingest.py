"""Ingest subscriber data from its sources. Each job reads back and returns the ``ingested_data`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.models import scorecards
from modelyard.operators.requests import explode_request_records
from modelyard.operators.snapshots import rows_as_of
from modelyard.plans.preparation import ingest
from modelyard.queries.tables import load, table_path
from modelyard.runtime import ensure_min_parallelism
from modelyard.sources.readers import Source
from modelyard.sources.workspace import Workspace


def ingest_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest subscribers from a catalog table twice, to show that each load overwrites the previous one."""
    workspace = Workspace.scratch(spark, "ingest")
    upstream = Workspace.scratch(spark, "upstream")
    upstream.link("subscribers", table_path(folder, "subscribers"))
    source = Source("table", upstream.qualified("subscribers"))
    ingest(workspace, source)
    return ingest(workspace, source)


def ingest_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest subscribers from Parquet files, using the schema stored in the files."""
    return ingest(
        Workspace.scratch(spark, "ingest"),
        Source("parquet", table_path(folder, "subscribers")),
    )


def read_request_records(spark: SparkSession, source: Source) -> DataFrame:
    """Read stored scoring requests and explode each well-formed request into one feature row per record."""
    requests_df = ensure_min_parallelism(spark.read.parquet(source.path))
    return explode_request_records(
        requests_df, scorecards.INPUT_SCHEMA, ["request_id", "request_time"]
    )


def ingest_custom_reader(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest scoring request records, using a custom reader for a source type that is not built in."""
    source = Source("request_records", table_path(folder, "scoring_requests"))
    return ingest(
        Workspace.scratch(spark, "ingest"),
        source,
        {"request_records": read_request_records},
    )


def ingest_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a versioned export's current snapshot, accounting for updates, deletes, restores and aborted writes."""

    def read_snapshot(spark: SparkSession, source: Source) -> DataFrame:
        return rows_as_of(
            load(spark, source.path, "delta_rows"),
            load(spark, source.path, "delta_commits"),
        )

    return ingest(
        Workspace.scratch(spark, "ingest"),
        Source("versioned", folder),
        {"versioned": read_snapshot},
    )
