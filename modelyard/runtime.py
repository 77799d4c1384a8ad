"""Spark session setup, size thresholds, shared scratch storage and checkpointing."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

BROADCAST_BYTES_CONF = "spark.modelyard.broadcastBytes"
TASK_ROWS_CONF = "spark.modelyard.taskRows"
_DEFAULT_LIMITS = {BROADCAST_BYTES_CONF: 32 * 2**20, TASK_ROWS_CONF: 100_000}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run has several hundred small plans; with the default cache size of 100, every retraining would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than many of the small jobs themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_saved_cleanup_settings: dict[SparkSession, list[str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session in UTC with the web UI disabled; ``settings`` override the defaults."""
    builder = SparkSession.builder.appName("modelyard")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return the size threshold above which operators switch from a broadcast or single task to a distributed plan."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks share the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives executor loss.

    It is configured by ``spark.checkpoint.dir``. Only local mode can fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="modelyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/modelyard/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage, so executor loss cannot trigger recomputation or change the result."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, which is smaller and much faster to reread for large datasets."""
    path = new_scratch_path(frame.sparkSession, "stash")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_stash(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_as_parquet`, but delete the scratch directory when the context exits."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stash")
    frame.write.parquet(path, "errorifexists")
    try:
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query built and run in this context as soon as the query finishes.

    Otherwise they remain until a later garbage collection, and a loop accumulates disk usage across iterations.
    Contexts may overlap across threads; the last one to exit restores the session's setting.
    """
    with _cleanup_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings[spark].pop())
            if not _saved_cleanup_settings[spark]:
                del _saved_cleanup_settings[spark]


def ensure_min_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a scan that has too few files to use all cores. Larger scans are not shuffled."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if (
        frame.isStreaming
        or len(frame.inputFiles()) >= parallelism
        or frame.rdd.getNumPartitions() > parallelism
    ):
        return frame
    return frame.repartition(parallelism)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata records without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(records))),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
