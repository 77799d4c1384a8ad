"""Train, validation and test splits of exact sizes that do not depend on row order or partitioning.

Each split is a contiguous range in an ordering of the rows, and shuffled splits are ordered by a seeded hash. To
avoid a global sort, rows are counted in coarse range buckets. Buckets that fall entirely within one split are
assigned with a filter, and only rows in the one or two buckets that span a split boundary are ranked.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from modelyard.functions.columns import column, evaluate_once, row_hash, serialize_row
from modelyard.operators.joins import union_all
from modelyard.operators.numbering import add_row_index
from modelyard.runtime import (
    BROADCAST_BYTES_CONF,
    TASK_ROWS_CONF,
    limit,
    materialize,
    materialize_as_parquet,
)

SPLIT_NAMES = ("train", "val", "test")
FALLBACK_RATIOS = "0.8,0.2"
RATIO_TOLERANCE = Fraction(1, 10**6)
_BUCKET_BITS = 12
_SKETCH_ACCURACY = 2_000
_SAMPLE_ROWS = 100_000
_BYTES_PER_HASH = 32
_COPIES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class SplitSpec:
    """Configuration for a train/validation/test split.

    ``ratios`` lists the train, validation and test fractions, or just train and test. ``key`` names the columns that
    identify an entity, such as an account. In a shuffled split every row gets its own hash, including duplicates.
    With ``keep_together``, rows with the same key (or duplicate rows, if no key is set) share a hash to prevent
    leakage from train into test. Because sizes are exact, one key per boundary can still span splits.
    An unshuffled split requires ``order_by``, since rows have no inherent order.
    """

    ratios: str = "0.75,0.125,0.125"
    validate: bool = True
    shuffle: bool = True
    seed: int = 42
    key: Sequence[str] = ()
    order_by: Sequence[str | Column] = ()
    keep_together: bool = False

    def __post_init__(self) -> None:
        _parse_ratios(self.ratios)
        if not self.shuffle and not self.order_by:
            raise ValueError("A split without shuffling needs order_by columns.")

    def shares(self) -> dict[str, Fraction]:
        """Return the exact fraction of rows for each output split."""
        shares = _parse_ratios(self.ratios)
        if "val" in shares and not self.validate:
            warnings.warn(
                f"Validation is off, so {FALLBACK_RATIOS} replaces the ratios {self.ratios}.",
                stacklevel=2,
            )
            return _parse_ratios(FALLBACK_RATIOS)
        return shares


def _parse_ratios(ratios: str) -> dict[str, Fraction]:
    shares = [Fraction(part) for part in ratios.split(",")]
    if len(shares) not in (2, 3):
        raise ValueError(
            f"Expected two or three split ratios, got {len(shares)}: {ratios}"
        )
    if min(shares) <= 0:
        raise ValueError(
            f"A ratio that is not positive would leave its split empty: {ratios}"
        )
    if abs(sum(shares) - 1) > RATIO_TOLERANCE:
        raise ValueError(
            f"Split ratios must sum to 1, but {ratios} sum to {float(sum(shares))}"
        )
    return dict(
        zip(SPLIT_NAMES if len(shares) == 3 else ("train", "test"), shares, strict=True)
    )


def compute_split_sizes(n_rows: int, shares: Mapping[str, Fraction]) -> dict[str, int]:
    """Return the row count of each split. The holdout size is rounded up, as is its test portion."""
    holdout_share = shares.get("val", 0) + shares["test"]
    n_holdout = math.ceil(n_rows * holdout_share)
    n_test = math.ceil(n_holdout * shares["test"] / holdout_share)
    sizes = {"train": n_rows - n_holdout, "val": n_holdout - n_test, "test": n_test}
    if empty_splits := [name for name in shares if sizes[name] <= 0]:
        raise ValueError(
            f"Splitting {n_rows} rows would leave {' and '.join(empty_splits)} empty."
        )
    return {name: sizes[name] for name in shares}


def split_rows(df: DataFrame, spec: SplitSpec) -> dict[str, DataFrame]:
    """Return the splits by name, each with the schema of ``df``. Duplicate rows are counted individually.

    ``df`` is scanned several times and must not change between scans, so pass a persisted table.
    """
    shares = spec.shares()
    if spec.shuffle:
        if spec.keep_together:
            hashed = df.withColumn(
                "_draw", row_hash(df, spec.key or df.columns, spec.seed)
            )
        else:
            hashed = _add_seeded_hash(df, spec.seed)
        bucketed, bucket_sizes = _assign_buckets(
            hashed, F.shiftright("_draw", 64 - _BUCKET_BITS)
        )
        order_cols = [F.col("_draw")]
    else:
        order_cols = [
            column(expr) if isinstance(expr, str) else expr for expr in spec.order_by
        ]
        bucketed, bucket_sizes = _assign_range_buckets(df, order_cols[0], shares)
    split_sizes = compute_split_sizes(sum(bucket_sizes.values()), shares)
    splits = _split_by_rank(
        bucketed, bucket_sizes, [*order_cols, serialize_row(df.columns)], split_sizes
    )
    return {
        name: split_df.select(*map(column, df.columns))
        for name, split_df in splits.items()
    }


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union all splits into one DataFrame, with the split name in a leading ``split`` column."""
    return union_all(
        df.select(F.lit(name).alias("split"), "*") for name, df in splits.items()
    )


def _assign_buckets(df: DataFrame, bucket: Column) -> tuple[DataFrame, dict[int, int]]:
    """Return the bucketed rows and the row counts in bucket order. There are at most ``2**_BUCKET_BITS`` buckets."""
    bucketed = df.withColumn("_zone", bucket)
    return bucketed, dict(sorted(bucketed.groupBy("_zone").count().collect()))


def _add_seeded_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add ``_draw``, a seeded hash of the row and its duplicate index.

    Only duplicate rows are shuffled for indexing, unless there are too many duplicated hashes to broadcast.
    """
    hashed = df.withColumn("_draw", row_hash(df, df.columns, seed))
    duplicate_hashes = materialize_as_parquet(
        hashed.groupBy("_draw").count().filter("count > 1").select("_draw")
    )
    n_duplicate_hashes = duplicate_hashes.count()
    if not n_duplicate_hashes:
        indexed = hashed.withColumn("_copy", F.lit(0))
    elif n_duplicate_hashes * _BYTES_PER_HASH <= limit(
        df.sparkSession, BROADCAST_BYTES_CONF
    ):
        unique_df, duplicates_df = (
            hashed.join(F.broadcast(duplicate_hashes), "_draw", how)
            for how in ("anti", "semi")
        )
        indexed = unique_df.withColumn("_copy", F.lit(0)).unionByName(
            _add_duplicate_index(duplicates_df)
        )
    else:
        indexed = _add_duplicate_index(hashed)
    return indexed.select(
        *map(column, df.columns),
        F.xxhash64("_draw", F.col("_copy").cast("long")).alias("_draw"),
    )


def _add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based duplicate index. Duplicates are counted, then exploded in blocks to avoid skew."""
    row = F.first(F.struct(*map(column, df.columns))).alias("row")
    row_counts = df.groupBy(F.sha2(serialize_row(df.columns), 256)).agg(
        row, F.count("*").alias("n")
    )
    blocks = row_counts.selectExpr(
        "row", "n", f"explode(sequence(0L, n - 1, {_COPIES_PER_BLOCK}L)) AS first"
    )
    index_expr = (
        f"explode(sequence(first, least(first + {_COPIES_PER_BLOCK}, n) - 1)) AS _copy"
    )
    repartitioned = blocks.filter("first = 0").union(
        blocks.filter("first > 0").repartition("row._draw", "first")
    )
    return materialize_as_parquet(repartitioned.selectExpr("row.*", index_expr))


def _assign_range_buckets(
    df: DataFrame, lead: Column, shares: Mapping[str, Fraction]
) -> tuple[DataFrame, dict[int, int]]:
    """Bucket rows by ranges of the leading sort column, with a narrow bucket around each split boundary.

    Bucket edges come from a quantile sketch if Spark supports the type, and otherwise from a sample of the raw
    values. They only affect how many rows must be ranked, never which split a row is assigned to.
    """
    df = df.withColumn("_position", evaluate_once(lead))
    boundaries = [float(share) for share in accumulate(shares.values())][:-1]

    def get_edge_quantiles(margin: float) -> list[float]:
        return [
            min(max(boundary + offset, 0.0), 1.0)
            for boundary in boundaries
            for offset in (-margin, margin)
        ]

    if isinstance(df.schema["_position"].dataType, NumericType | TimestampType):
        sort_key = F.coalesce(
            F.nanvl(F.col("_position").cast("double"), F.lit(math.inf)),
            F.lit(-math.inf),
        )
        edge_array = F.percentile_approx(
            sort_key, get_edge_quantiles(3 / _SKETCH_ACCURACY), _SKETCH_ACCURACY
        )
        edges = df.agg(edge_array).first()[0] or []
    else:
        # Wrap in a struct so that comparisons with null follow the sort order.
        sort_key = F.struct("_position")
        sample = df.select(sort_key.alias("value")).sample(
            min(_SAMPLE_ROWS / max(df.count(), 1), 1.0), seed=0
        )
        edge_exprs = [
            f"get(values, int({quantile} * (size(values) - 1)))"
            for quantile in get_edge_quantiles(2 / _SAMPLE_ROWS**0.5)
        ]
        sorted_sample = sample.agg(
            F.sort_array(F.collect_list("value")).alias("values")
        )
        edge_array = materialize(
            sorted_sample.selectExpr(f"array({', '.join(edge_exprs)})")
        ).scalar()
        edges = [edge_array[i] for i in range(len(edge_exprs))]
    edge_conditions = [sort_key >= low for low in edges[0::2]] + [
        sort_key > high for high in edges[1::2]
    ]
    return _assign_buckets(
        df, sum((condition.cast("int") for condition in edge_conditions), F.lit(0))
    )


def _split_by_rank(
    bucketed: DataFrame,
    bucket_sizes: Mapping[int, int],
    order_cols: Sequence[Column],
    split_sizes: Mapping[str, int],
) -> dict[str, DataFrame]:
    """Divide the rows, ordered by ``order_cols``, into consecutive splits of the given sizes."""
    bucket_ranges = _rank_ranges(bucket_sizes)
    split_ranges = _rank_ranges(split_sizes)
    boundary_buckets = {
        bucket: ranks
        for bucket, ranks in bucket_ranges.items()
        if any(split_range.stop in ranks[1:] for split_range in split_ranges.values())
    }
    ranked = (
        _rank_bucket_rows(bucketed, boundary_buckets, order_cols)
        if boundary_buckets
        else None
    )

    def build_split(split_range: range) -> DataFrame:
        contained_buckets = [
            bucket
            for bucket, ranks in bucket_ranges.items()
            if ranks[0] in split_range and ranks[-1] in split_range
        ]
        dfs = (
            [
                bucketed.filter(
                    F.col("_zone").between(contained_buckets[0], contained_buckets[-1])
                )
            ]
            if contained_buckets
            else []
        )
        if ranked is not None:
            dfs.append(
                ranked.filter(
                    F.col("_rank").between(split_range[0], split_range[-1])
                ).drop("_rank")
            )
        return union_all(dfs)

    return {
        name: build_split(split_range) for name, split_range in split_ranges.items()
    }


def _rank_ranges(sizes: Mapping) -> dict:
    """Convert the sizes of consecutive groups into rank ranges."""
    return {
        name: range(end - sizes[name], end)
        for name, end in zip(sizes, accumulate(sizes.values()), strict=True)
    }


def _rank_bucket_rows(
    bucketed: DataFrame,
    bucket_ranges: Mapping[int, range],
    order_cols: Sequence[Column],
) -> DataFrame:
    """Return the rows of the given buckets with their global rank, materializing the ranking once for all splits."""
    df = bucketed.filter(F.col("_zone").isin(*bucket_ranges))
    if max(map(len, bucket_ranges.values())) <= limit(
        bucketed.sparkSession, TASK_ROWS_CONF
    ):
        rank_in_bucket = (
            F.row_number().over(Window.partitionBy("_zone").orderBy(*order_cols)) - 1
        )
        ranked, start_ranks = materialize(
            df.withColumn("_rank", rank_in_bucket)
        ), dict.fromkeys(bucket_ranges, 0)
    else:
        ranked = add_row_index(df, "_rank", order_cols)
        start_ranks = dict(
            zip(
                bucket_ranges,
                accumulate(map(len, bucket_ranges.values()), initial=0),
                strict=False,
            )
        )
    offsets = [
        F.when(F.col("_zone") == bucket, ranks.start - start_ranks[bucket])
        for bucket, ranks in bucket_ranges.items()
    ]
    return ranked.withColumn(
        "_rank", F.col("_rank").cast("long") + F.coalesce(*offsets)
    )
