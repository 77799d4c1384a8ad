"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers every distinct value of a group in one task, so it is used only when row counts show
that the groups are small. Otherwise each target rank is located by iterative histogram refinement: each pass splits
the interval containing the rank into buckets and keeps the matching bucket, until a single distinct value remains.
No task holds more than a group's bucket counts, and two or three passes are usually enough for any distribution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.joins import null_safe_join, lookup_join
from modelyard.runtime import TASK_ROWS_CONF, limit, materialize, materialize_as_parquet

SKETCH_ACCURACY = 10_000
_BUCKETS = 4096

# Number of scalar values that fit in the task memory budgeted for one full row.
_VALUES_PER_ROW = 20
# Once the candidate values shrink by this factor, materialize them so later passes do not rescan the rest.
_SHRINK_FACTOR = 16


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with ``extra_aggs`` and a column for each linearly interpolated quantile.

    Nulls are ignored, and NaN sorts as the largest value. ``df`` is scanned more than once, so materialize it first
    if it is expensive to compute.
    """
    df = df.withColumn("_x", F.col(value_col).cast("double"))
    range_aggs = [
        F.count("_x").alias("_inside"),
        F.min("_x").alias("_low"),
        F.max("_x").alias("_high"),
    ]
    max_task_rows = limit(df.sparkSession, TASK_ROWS_CONF)
    if is_large := df.count() > _VALUES_PER_ROW * max_task_rows:
        group_stats = materialize(df.groupBy(*group_cols).agg(*extra_aggs, *range_aggs))
        is_large = (
            _count_interval_values(group_stats.filter(F.col("_inside") > max_task_rows))
            > _VALUES_PER_ROW * max_task_rows
        )
    if not is_large:
        percentiles = F.percentile("_x", list(quantiles.values()))
        return df.groupBy(*group_cols).agg(
            *extra_aggs,
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
        )

    positions = {
        name: (F.col("_inside") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }
    ranks = F.array_distinct(
        F.array(
            *[
                round_fn(position)
                for position in positions.values()
                for round_fn in (F.floor, F.ceil)
            ]
        )
    )
    intervals = group_stats.select(
        *group_cols,
        "_low",
        "_high",
        "_inside",
        F.lit(0).alias("_below"),
        ranks.alias("_ranks"),
    )
    df = df.select(*group_cols, "_x")
    n_rows = _count_interval_values(group_stats)
    while n_remaining := _count_interval_values(
        unresolved := intervals.filter("_low < _high")
    ):
        if n_remaining * _SHRINK_FACTOR <= n_rows:
            df = materialize_as_parquet(
                lookup_join(
                    df,
                    unresolved,
                    group_cols,
                    "semi",
                    F.expr("_x BETWEEN _low AND _high"),
                )
            )
            n_rows = n_remaining
        intervals = materialize(
            _refine_intervals(df, group_cols, intervals, max_task_rows)
        )
    resolved = intervals.selectExpr(*group_cols, "explode(_ranks) AS _rank", "_low")
    rank_values = resolved.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias("_at")
    )
    interpolated = {
        name: _interpolate(F.col("_at"), position)
        for name, position in positions.items()
    }
    return (
        null_safe_join(group_stats, rank_values, group_cols, "left")
        .withColumns(interpolated)
        .drop("_inside", "_low", "_high", "_at")
    )


def _count_interval_values(intervals: DataFrame) -> int:
    return intervals.agg(F.sum("_inside")).first()[0] or 0


def _refine_intervals(
    df: DataFrame, group_cols: Sequence[str], intervals: DataFrame, max_task_rows: int
) -> DataFrame:
    """Split each interval into buckets and keep those that contain one of its target ``_ranks``.

    ``_inside`` counts the group's values within ``_low.._high``, and ``_below`` counts those less than ``_low``.
    """
    interval_key = [*group_cols, "_low", "_high"]
    unresolved = intervals.filter("_low < _high")
    # Each term is monotonic in the value, so buckets are contiguous ranges. The first term gives equal-width buckets,
    # the second gives log2 buckets to isolate outliers and infinities in one pass, and the third guarantees progress
    # between adjacent doubles.
    bucket = F.expr(f"""
        CASE WHEN _inside <= {max_task_rows} THEN _x ELSE
            nvl(floor({_BUCKETS} * try_divide(_x / 2 - _low / 2, _high / 2 - _low / 2)), 0)
            + nvl(signum(_x) * (floor(log2(abs(_x))) + 1100D), 0)
            + int(_x > _low)
        END
    """)
    buckets = (
        lookup_join(
            df, unresolved, group_cols, also=F.expr("_x BETWEEN _low AND _high")
        )
        .groupBy(*interval_key, bucket)
        .agg(
            F.count("*").alias("_n"),
            F.min("_x").alias("_least"),
            F.max("_x").alias("_greatest"),
        )
        .withColumn(
            "_before",
            F.sum("_n").over(Window.partitionBy(*interval_key).orderBy("_least"))
            - F.col("_n"),
        )
    )
    refined = null_safe_join(buckets, unresolved, interval_key).selectExpr(
        *group_cols,
        "_least AS _low",
        "_greatest AS _high",
        "_n AS _inside",
        "_below + _before AS _below",
        "filter(_ranks, rank -> rank - _below - _before BETWEEN 0 AND _n - 1) AS _ranks",
    )
    return refined.filter("array_size(_ranks) > 0").unionByName(
        intervals.filter("_low = _high")
    )


def _interpolate(values_by_rank: Column, position: Column) -> Column:
    lower = values_by_rank[F.floor(position)]
    upper = values_by_rank[F.ceil(position)]
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def compute_medians(
    df: DataFrame, exprs: Mapping[str, Column], exact: bool = True
) -> dict[str, float | None]:
    """Return the median of each expression over all rows, ignoring null and NaN, or None if no values remain.

    With ``exact=False``, medians are approximated in a single pass with a relative rank error of at most 0.01%.
    """
    if not exprs:
        return {}
    cleaned_exprs = [
        F.nanvl(expr.cast("double"), F.expr("double(NULL)")) for expr in exprs.values()
    ]
    if not exact:
        medians = df.agg(
            *[F.percentile_approx(expr, 0.5, SKETCH_ACCURACY) for expr in cleaned_exprs]
        ).first()
        return dict(zip(exprs, medians, strict=True))
    unpivoted = df.select(
        F.posexplode(F.array(*cleaned_exprs)).alias("position", "value")
    )
    medians = dict(
        exact_quantiles(unpivoted, ["position"], "value", {"median": 0.5}).collect()
    )
    return {name: medians.get(position) for position, name in enumerate(exprs)}
