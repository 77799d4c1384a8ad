"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import column
from modelyard.operators.joins import fits_broadcast, skew_join
from modelyard.runtime import materialize_as_parquet

# Key for joining results back to their input rows; see :func:`to_keyed_docs`.
DOC_KEY_COLUMNS = ["owner", "variant"]

_MAX_DOC_ID = 2**63 - 1
_MATERIALIZE_CONF = {
    # Otherwise shuffle files remain until a later garbage collection, and disk usage accumulates across a job's phases.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process blocks of a few megabytes, so larger batches only waste memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def to_keyed_docs(docs: DataFrame, ids_differ: bool = False) -> DataFrame:
    """Project documents to ``owner``, ``variant``, ``text`` and ``others``, a struct that prevents name collisions.

    ``owner`` is the ``doc_id``, or the maximum int64 if that is null. ``variant`` is a 64-bit hash that distinguishes
    different texts with the same id; it is zero if the ids are known to be unique.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("owner"),
        (F.lit(0) if ids_differ else F.xxhash64(F.col("text").cast("string")))
        .cast("long")
        .alias("variant"),
        F.col("text").cast("string").alias("text"),
        F.struct(*(column(name) for name in docs.columns if name != "text")).alias(
            "others"
        ),
    )


def from_keyed_docs(
    keyed_docs: DataFrame, like: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Invert :func:`to_keyed_docs`: restore the columns of ``like``, then add or replace columns from ``results``."""
    columns = {
        name.lower(): F.col("others").getField(name).alias(name)
        for name in like.columns
    }
    columns |= {
        name: value.alias(name)
        for name, value in {"text": F.col("text"), **(results or {})}.items()
    }
    return keyed_docs.select(*columns.values())


def settle(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to shared storage and read it back, using settings that reduce disk and memory usage."""
    conf = frame.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize_as_parquet(frame)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def broadcast_or_salted_join(
    left: DataFrame, right: DataFrame, key: str | list[str], how: str
) -> DataFrame:
    """Join on a possibly skewed key. Broadcast the materialized ``right`` if it fits, otherwise use a salted join."""
    return (
        left.join(F.broadcast(right), key, how)
        if fits_broadcast(right)
        else skew_join(left, right, key, how)
    )
