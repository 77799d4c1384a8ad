"""Manage a schema of tables under one directory, with write modes for rerunnable jobs."""

from __future__ import annotations

import json
import secrets
import time
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions.columns import column, quoted, sql_string_literal
from modelyard.operators.joins import null_safe_join
from modelyard.runtime import (
    BROADCAST_BYTES_CONF,
    TASK_ROWS_CONF,
    run_concurrently,
    limit,
    create_literal_df,
    materialize,
    new_scratch_path,
)

SHARD_COLUMN = "_shard"

_BYTES_PER_HASH = 32
_LOADS_DIR = "loads"
_COMMIT_LOG = "load_commits"
_COMMIT_SCHEMA = "name string, committed_ns bigint, load string, schema string, properties map<string, string>"


@dataclass(frozen=True)
class Workspace:
    """A project's tables, registered in ``schema`` (or ``catalog.schema``) and stored under ``folder``.

    With ``recover``, the catalog is synced from storage, so a session can resume earlier work without a persistent
    catalog or after a previous session was killed. Each table is expected to have one writer at a time.
    """

    spark: SparkSession
    schema: str
    folder: str
    table_format: str = "parquet"
    recover: bool = True

    def __post_init__(self) -> None:
        if self.recover and self._is_stored(_COMMIT_LOG):
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(
                self.path(_COMMIT_LOG)
            )
            for _, commit in (
                commits.groupBy("name")
                .agg(F.max_by(F.struct("*"), "committed_ns"))
                .collect()
            ):
                self._point_at(commit.asDict())

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Workspace:
        """Create an empty workspace under the session's checkpoint directory."""
        return cls(
            spark,
            f"{prefix}_{uuid.uuid4().hex}",
            new_scratch_path(spark, prefix),
            recover=False,
        )

    def qualified(self, name: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{self._quoted_schema}.{quoted(name)}"

    def path(self, name: str) -> str:
        """Return the storage path for a table or other artefact."""
        return f"{self.folder.rstrip('/')}/{name}"

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self._quoted_schema} LOCATION {sql_string_literal(self.folder)}"
        )

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(name)) or (
            self.recover and self._recover(name)
        )

    def refresh(self, name: str) -> None:
        """Refresh the table's cached metadata to pick up the latest writes, including those from other sessions."""
        if not self.exists(name):
            raise LookupError(f"There is no table {name} in {self.schema}.")
        self.spark.catalog.refreshTable(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table."""
        self.refresh(name)
        return self.spark.table(self.qualified(name)).drop(SHARD_COLUMN)

    def link(self, name: str, path: str, file_format: str = "parquet") -> None:
        """Register existing files as an external table without copying them."""
        self.create_schema()
        self.spark.catalog.createTable(
            self.qualified(name), source=file_format, path=path
        )

    def location(self, name: str) -> str:
        """Return the table's current storage location."""
        return self._details(name)["location"]

    def overwrite(
        self, name: str, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Atomically replace the table's data and schema."""
        self.replace({name: df}, properties)

    def replace(
        self,
        tables: Mapping[str, DataFrame | None],
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the given tables in one atomic commit. A value of ``None`` drops the table.

        Data is staged in new directories under ``loads``. Once all writes succeed, a single commit file is written,
        and only then is the catalog updated. Old and failed loads stay in storage, so set a retention policy there.
        """
        load_dir = f"{_LOADS_DIR}/{uuid.uuid4().hex}"
        to_write = {name: df for name, df in tables.items() if df is not None}
        writes = [
            partial(self._write_load, name, df, self.path(f"{load_dir}/{name}"))
            for name, df in to_write.items()
        ]
        run_concurrently(self.spark, writes)
        metadata = {
            "committed_ns": time.time_ns(),
            "load": load_dir,
            "properties": properties,
        }
        commits = [
            metadata | {"name": name, "schema": df and df.schema.json()}
            for name, df in tables.items()
        ]
        commits_df = create_literal_df(self.spark, commits, _COMMIT_SCHEMA)
        commits_df.write.save(
            self.path(_COMMIT_LOG), "parquet", "append", **_isolated_staging_options()
        )
        for commit in commits:
            self._point_at(commit)

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, creating the table if it does not exist."""
        if partition_by:
            df = df.hint("rebalance", partition_by)
        self._write(name, df, partition_by, "append", _isolated_staging_options())
        if partition_by:
            self._register_partitions(name)

    def unseen(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return (
            null_safe_join(df, self.read(name).select(*key), key, "anti")
            if self.exists(name)
            else df
        )

    def append_first_deliveries(
        self,
        name: str,
        df: DataFrame,
        key: str,
        partition_by: str,
        cluster_by: str,
        transform: Callable[[DataFrame], DataFrame] = lambda new_df: new_df,
    ) -> list:
        """Append one row per new ``key`` to a large table and return the partition values of ``df``.

        ``transform`` is applied to the deduplicated new rows before the write. The key must be non-null and determine
        the row's partition and its ``cluster_by`` value, such as a timestamp. This allows pruning: only the partitions
        in ``df`` are listed, and only their files with an overlapping ``cluster_by`` range are read.
        """
        partition_col = column(partition_by)
        cluster_col = column(cluster_by)
        partition_stats = (
            df.groupBy(partition_col)
            .agg(F.count("*"), F.min(cluster_col), F.max(cluster_col))
            .toArrow()
        )
        partition_values, row_counts, mins, maxes = (
            col.to_pylist() for col in partition_stats.columns
        )

        # A single shuffle both co-locates duplicate keys and limits each partition to a few output files.
        n_files = -(
            -max(row_counts, default=1) // max(limit(self.spark, TASK_ROWS_CONF), 1)
        )
        new_df = df.withColumn(
            "_file", F.pmod(F.xxhash64(key), F.lit(n_files))
        ).repartition(partition_col, "_file")
        new_df = new_df.dropDuplicates([partition_by, "_file", key]).drop("_file")
        if self.exists(name) and partition_values:
            # Register before writing: an earlier write killed right after its commit will not have updated the catalog.
            self._register_partitions(name, partition_values)
            existing_df = self.read(name).filter(
                partition_col.isin(partition_values)
                & cluster_col.between(min(mins), max(maxes))
            )
            if sum(row_counts) * _BYTES_PER_HASH <= limit(
                self.spark, BROADCAST_BYTES_CONF
            ):
                # Broadcast a small batch's key hashes to avoid shuffling all the existing keys.
                key_hashes = F.broadcast(df.select(F.xxhash64(key).alias("_hash")))
                existing_df = existing_df.join(
                    key_hashes, F.xxhash64(key) == F.col("_hash"), "semi"
                )
            new_df = new_df.join(
                existing_df.select(partition_by, key), [partition_by, key], "anti"
            )
        self._write(
            name,
            transform(new_df).sortWithinPartitions(partition_col, cluster_col),
            partition_by,
            "append",
            _isolated_staging_options(),
        )
        return partition_values

    def append_unseen(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows with a new key, making the call idempotent."""
        self.append(name, self.unseen(name, df, key))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        Spark stages the new files and swaps them in at the end, so an interrupted job leaves the old rows in place.
        """
        self._write(
            name, df, partition_by, "overwrite", {"partitionOverwriteMode": "dynamic"}
        )
        self._register_partitions(name)

    def upsert(
        self, name: str, df: DataFrame, key: Sequence[str], shard: Column | None = None
    ) -> None:
        """Insert rows with a new key and replace rows with an existing key.

        ``shard`` is an integer derived from the key; only the shards present in ``df`` are rewritten.
        """
        df = df.withColumn(SHARD_COLUMN, F.lit(0) if shard is None else shard)
        if self.exists(name):
            df = materialize(df)
            self.refresh(name)
            existing_df = self.spark.table(self.qualified(name))
            if shard is not None:
                existing_df = existing_df.filter(
                    F.col(SHARD_COLUMN).isin(
                        *count_rows_per_partition(df, SHARD_COLUMN)
                    )
                )
            df = null_safe_join(existing_df, df.select(*key), key, "anti").unionByName(
                df
            )
        self.replace_partitions(name, df.hint("rebalance", SHARD_COLUMN), SHARD_COLUMN)

    @property
    def _quoted_schema(self) -> str:
        return ".".join(map(quoted, self.schema.split(".")))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        mode: str,
        options: Mapping,
    ) -> None:
        """Create the table, or write by path if it exists, because a write by table name ignores ``options``."""
        if not self.exists(name):
            self._writer(name, df).saveAsTable(
                self.qualified(name), mode="append", partitionBy=partition_by
            )
            return
        table_schema = self.spark.table(self.qualified(name)).schema
        if set(df.columns) != set(table_schema.names):
            raise ValueError(
                f"Table {name} has the columns {table_schema.names}, but the new rows have {df.columns}."
            )
        details = self._details(name)
        df.to(table_schema).write.save(
            details["location"], details["provider"], mode, partition_by, **options
        )

    def _write_load(self, name: str, df: DataFrame, path: str) -> None:
        df.write.save(path, self.table_format)

    def _point_at(self, commit: Mapping) -> None:
        """Update a table's catalog entry to match a committed load."""
        name = commit["name"]
        table = self.qualified(commit["name"])
        relative_path = f"{commit['load']}/{name}"
        self.create_schema()
        if self.spark.catalog.tableExists(table):
            if commit["load"] in self.location(name):
                return
            self.spark.sql(f"DROP TABLE {table}")
        if commit["schema"]:
            schema = StructType.fromJson(json.loads(commit["schema"]))
            self.spark.catalog.createTable(
                table, self.path(relative_path), self.table_format, schema
            )
            if commit["properties"]:
                properties_sql = ", ".join(
                    f"{sql_string_literal(key)} = {sql_string_literal(value)}"
                    for key, value in commit["properties"].items()
                )
                self.spark.sql(
                    f"ALTER TABLE {table} SET TBLPROPERTIES ({properties_sql})"
                )

    def _details(self, name: str) -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
            ).collect()[0][0]
        )

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        self.create_schema()
        return df.write.format(self.table_format).option("path", self.path(name))

    def _is_stored(self, name: str) -> bool:
        try:
            # Use a glob pattern so that Spark does not log a stack trace when the directory is missing.
            self.spark.read.load(self.path(f"{{{name}}}"), "binaryFile")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def _recover(self, name: str) -> bool:
        if not self._is_stored(name):
            return False
        try:
            self.link(name, self.path(name), self.table_format)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return False
        if any(
            field.isPartition
            for field in self.spark.catalog.listColumns(self.qualified(name))
        ):
            self._register_partitions(name)
        return True

    def _register_partitions(
        self, name: str, partition_values: Collection | None = None
    ) -> None:
        """Register the given partitions, or all those in storage, in the catalog. Delta tracks them in its own log."""
        if self.table_format == "delta":
            return
        if partition_values is None:
            self.spark.catalog.recoverPartitions(self.qualified(name))
        else:
            [partition_col] = self._details(name)["partition_columns"]
            specs = " ".join(
                f"PARTITION ({quoted(partition_col)} = {sql_string_literal(str(value))})"
                for value in partition_values
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {specs}"
            )


def _isolated_staging_options() -> dict[str, int]:
    """Return options that give a write its own staging directory, so it cannot commit files left by a killed write."""
    return {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}


def count_rows_per_partition(df: DataFrame, partition_col: str) -> dict:
    """Return the row count for each value of a partition column, i.e. one entry per partition directory."""
    return dict(df.groupBy(column(partition_col)).count().collect())
