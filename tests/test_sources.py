from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.operators.snapshots import rows_as_of
from modelyard.sources.csv_schema import conform_to_schema, describe_csv
from modelyard.sources.workspace import Workspace
from tests.support import assert_rows_equal, march_timestamp


@pytest.fixture
def csv_folder(tmp_path):
    # Synthetic CSV data covering a blank line, missing fields, an extra field and quoted fields.
    (tmp_path / "a.csv").write_text(
        'id,name,x,time\n1,"a, \\"b\\"",1.5,2025-03-01T12:00:00Z\n\n2, c \n'
    )
    (tmp_path / "b.csv").write_text('id,name,x,time\n3000000000,"",NaN,,extra\n')
    (tmp_path / "c.csv").write_text("id,name,x,time\n")
    return str(tmp_path)


def test_single_incompatible_value_widens_inferred_csv_type(spark, tmp_path):
    lines = [
        "a,b,c,d,e",
        *["1,1,1,2025-03-01T12:00:00Z,"] * 50,
        f"-2147483648,{10**30},n/a,2025-13-45T00:00:00Z,",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    inferred_types = [
        row.data_type for row in describe_csv(spark, str(tmp_path)).collect()
    ]
    assert inferred_types == ["int", "double", "string", "string", "string"]


def test_values_incompatible_with_declared_type_become_null(spark):
    df = spark.createDataFrame(
        [("7", 2.0, 5), ("n/a", 2.5, None)], "a string, b double, c int"
    )
    assert_rows_equal(
        conform_to_schema(df, StructType.fromDDL("a int, b int, c string")),
        [(7, 2, "5"), (None, None, None)],
    )


def test_rows_as_of_commit_reflect_removals_and_restores(spark):
    df = spark.createDataFrame(
        [(1, "restored"), (2, "removed"), (3, "aborted")], "group_no long, state string"
    )
    history = [(0, 1, True), (0, 2, True), (1, 1, False), (2, 2, False), (2, 1, True)]
    commits_df = spark.createDataFrame(
        history, "commit_no long, group_no long, is_add boolean"
    )
    assert_rows_equal(rows_as_of(df, commits_df), [("restored",)])
    assert_rows_equal(rows_as_of(df, commits_df, 1), [("removed",)])


def test_multi_table_replace_is_atomic(spark, workspace, monkeypatch):
    def get_row_counts(ws):
        return [ws.read(name).count() for name in "ab"]

    workspace.replace({"a": spark.range(1), "b": spark.range(2)})
    failing_df = spark.range(50).selectExpr(
        "if(id < 49, id, raise_error('lost')) AS id"
    )
    with pytest.raises(Exception, match="lost"):
        workspace.replace({"a": spark.range(5), "b": failing_df})
    assert (
        get_row_counts(workspace)
        == get_row_counts(
            Workspace(spark, f"{workspace.schema}_later", workspace.folder)
        )
        == [1, 2]
    )

    # If a session is killed after the commit but before the catalog update, the next session completes the update.
    with monkeypatch.context() as patch:
        patch.setattr(Workspace, "_point_at", lambda *_: None)
        workspace.replace({"a": workspace.read("b"), "b": spark.range(6)})
    assert get_row_counts(replace(workspace, recover=True)) == [2, 6]


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_upsert_updates_matching_keys_and_preserves_other_rows(
    spark, workspace, table_format
):
    workspace = replace(workspace, table_format=table_format)

    def upsert(*values):
        updates_df = spark.createDataFrame(values, "k string, month int, v int")
        workspace.upsert("t", updates_df, ["k", "month"], F.col("month"))

    upsert(("a", 1, 1), (None, 1, 2), ("a", 2, 3))
    for _ in range(2):
        upsert((None, 1, 20), ("b", 3, 40))
    upsert()
    assert_rows_equal(
        workspace.read("t"), [("a", 1, 1), (None, 1, 20), ("a", 2, 3), ("b", 3, 40)]
    )


def test_failed_partition_overwrite_preserves_existing_rows(spark, workspace):
    workspace.replace_partitions(
        "t", spark.range(3).withColumn("part", F.lit(0)), "part"
    )
    failing_df = spark.range(3).select(
        F.when(F.col("id") < 2, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        workspace.replace_partitions(
            "t", failing_df.withColumn("part", F.lit(0)), "part"
        )
    assert workspace.read("t").count() == 3


def test_append_unseen_is_idempotent(spark, workspace):
    for end in (2, 3, 3):
        workspace.append_unseen("t", spark.range(end), ["id"])
    assert_rows_equal(workspace.read("t"), [(0,), (1,), (2,)])


@pytest.mark.usefixtures("either_plan")
def test_append_first_deliveries_deduplicates_by_key(spark, workspace):
    for ids, expected_count in [([], 0), ([1, 1, 2], 2), ([2, 3, 3, 4], 4), ([], 4)]:
        batch_df = spark.createDataFrame(
            [(n, -n, n % 3) for n in ids], "id int, time int, part int"
        )
        assert set(
            workspace.append_first_deliveries("t", batch_df, "id", "part", "time")
        ) == {n % 3 for n in ids}
        assert sorted(row.id for row in workspace.read("t").collect()) == list(
            range(1, expected_count + 1)
        )


def test_append_ignores_uncommitted_files_from_aborted_write(spark, workspace):
    def write_uncommitted_file():
        staging_dir = Path(
            urlparse(workspace.path("t")).path,
            "_temporary",
            "0",
            "task_1_0001_m_000000",
        )
        staging_dir.mkdir(parents=True)
        pq.write_table(pa.table({"id": [99]}), staging_dir / "part-00000.parquet")

    for _ in range(2):
        write_uncommitted_file()
        workspace.append("t", spark.range(1))
    assert_rows_equal(workspace.read("t"), [(0,), (0,)])


def test_append_writes_to_existing_table_location(spark, workspace, tmp_path):
    for folder in ("first 100% place", "second"):
        replace(workspace, folder=str(tmp_path / folder)).append("t", spark.range(1))
    assert workspace.read("t").count() == 2


def test_append_rejects_mismatched_columns(spark, workspace):
    workspace.append("t", spark.range(1))
    with pytest.raises(ValueError, match="other"):
        workspace.append("t", spark.range(1).toDF("other"))


def test_new_catalog_discovers_existing_tables_in_folder(spark, workspace):
    log_df = spark.createDataFrame([(1, date(2025, 3, 1))], "id int, day date")
    workspace.append("log", log_df, partition_by="day")
    workspace.overwrite("val", spark.range(3))
    workspace.replace({"val": None})
    new_workspace = Workspace(spark, f"{workspace.schema}_later", workspace.folder)
    new_workspace.append("log", log_df.withColumn("id", F.lit(2)), partition_by="day")
    assert_rows_equal(
        new_workspace.read("log"), [(1, date(2025, 3, 1)), (2, date(2025, 3, 1))]
    )
    assert not new_workspace.exists("val")
    with pytest.raises(LookupError, match="absent"):
        new_workspace.read("absent")


def test_table_properties_preserve_special_characters(spark, workspace):
    workspace.overwrite("t", spark.range(1), {"made_by": "o'brien \\ ${co}"})
    assert workspace.properties("t")["made_by"] == "o'brien \\ ${co}"
