from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from modelyard.runtime import (
    run_concurrently,
    create_literal_df,
    materialize,
    new_scratch_path,
    get_shared_folder,
    ensure_min_parallelism,
)
from tests.support import INF, NAN, assert_rows_equal


def make_fake_session(master, checkpoint_dir):
    """Return a fake cluster session and a list that records the paths passed to ``setCheckpointDir``."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs://cluster/checkpoints/")
    assert get_shared_folder(session) == "hdfs://cluster/checkpoints"
    assert new_scratch_path(session, "splits").startswith("hdfs://cluster/checkpoints/")
    assert recorded_dirs[0] == "hdfs://cluster/checkpoints/"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, None)[0])


def test_materialized_df_is_stable_across_actions(spark):
    materialized_df = materialize(
        spark.range(20).withColumn("now", F.current_timestamp())
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_create_literal_df_preserves_special_values(spark):
    records = [
        {"name": "a \"b\" 'é'", "x": NAN},
        {"name": "", "x": -INF},
        {"name": None, "x": 0.1 + 0.2},
    ]
    assert_rows_equal(
        create_literal_df(spark, records, "name string, x double"),
        [tuple(r.values()) for r in records],
        0,
    )
    assert create_literal_df(spark, [], "name string").count() == 0


def test_ensure_min_parallelism_repartitions_only_below_core_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == n_cores
    )
    partitioned_df = spark.range(100, numPartitions=n_cores + 1)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
