"""Joins between a large, possibly skewed table and a table that is usually small."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import column, serialize_row
from modelyard.runtime import BROADCAST_BYTES_CONF, TASK_ROWS_CONF, limit, materialize

NUM_SALTS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast size limit. Scans ``df``, so materialize it first if expensive."""
    size_bytes = (
        df.agg(F.sum(F.octet_length(serialize_row(df.columns)))).first()[0] or 0
    )
    return size_bytes <= limit(df.sparkSession, BROADCAST_BYTES_CONF)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and the optional condition ``also``, keeping the key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in on}
    key_conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    condition = reduce(
        operator.and_, key_conditions, F.lit(True) if also is None else also
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Like :func:`null_safe_join`, but avoid shuffling all rows of a skewed key to a single task.

    The lookup table is broadcast if it is within the size limit. Otherwise it is replicated once per salt, and each
    key's rows are spread across the salts. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), on, how, also)
    return _salted_join(df, lookup_df, on, how, also)


def cross_join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``models``, returning one row per input row and model.

    If the models are within the broadcast size limit, they are attached as a single array through a scalar subquery,
    so ``df`` is scanned once and not shuffled. Otherwise a salted join is used.
    """
    models = materialize(models)
    if fits_broadcast(models):
        models_array = models.agg(
            F.collect_list(F.struct(*map(column, models.columns)))
        ).scalar()
        return (
            df.withColumn("_models", models_array)
            .select("*", F.inline("_models"))
            .drop("_models")
        )
    return _salted_join(df, models, [], "inner", None)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two potentially large DataFrames, salting only the hot keys in ``left``. Join keys must be non-null."""
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        left.groupBy(join_keys)
        .count()
        .filter(F.col("count") > limit(left.sparkSession, TASK_ROWS_CONF))
    )
    if hot_keys.isEmpty():
        return left.join(right, join_keys, how)
    salt_counts = materialize(
        hot_keys.select(*join_keys, F.lit(NUM_SALTS).alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = lookup_join(left, salt_counts, join_keys, "left").withColumn(
        "_salts", _row_salt(n_salts)
    )
    replicated_df = lookup_join(right, salt_counts, join_keys, "left").withColumn(
        "_salts", _explode_salts(n_salts)
    )
    return salted_df.join(replicated_df, [*join_keys, "_salts"], how).drop("_salts")


def _salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, also: Column | None
) -> DataFrame:
    salted_df = left.withColumn("_salt", _row_salt(F.lit(NUM_SALTS)))
    replicated_df = right.withColumn("_salt", _explode_salts(F.lit(NUM_SALTS)))
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how, also
    ).drop("_salt")


def _row_salt(n_salts: Column) -> Column:
    # Salting by partition ID spreads out even exact duplicate rows, and is stable across task retries.
    return F.spark_partition_id() % n_salts


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
