"""Consecutive row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import materialize_as_parquet

# monotonically_increasing_id stores a row's offset within its partition in this many low-order bits.
_ROW_OFFSET_BITS = 33
_ROWS_PER_SORT = 1_000_000


def add_row_index(
    df: DataFrame, index_col: str, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Add a ``0..n-1`` index as ``index_col``, following ``order_by`` if given, else the existing row order.

    Rows are numbered within each partition, and only the partition sizes are collected to compute the offsets.
    Ties in ``order_by`` are also spread across partitions, so a large group of duplicates does not skew one task.
    Intermediate IDs are materialized to durable storage before anything depends on them.
    """
    indexed_df = materialize_as_parquet(
        df.withColumn(index_col, F.monotonically_increasing_id())
    )
    if order_by:
        # Set the partition count explicitly: duplicates compress so well that AQE would coalesce their partitions.
        n_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            indexed_df.count() // _ROWS_PER_SORT,
        )
        sorted_df = indexed_df.repartitionByRange(
            n_partitions, *order_by, index_col
        ).sortWithinPartitions(*order_by, index_col)
        indexed_df = materialize_as_parquet(
            sorted_df.withColumn(index_col, F.monotonically_increasing_id())
        )

    partition_id = F.shiftright(index_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    return indexed_df.withColumn(
        index_col, offset + F.col(index_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    )
