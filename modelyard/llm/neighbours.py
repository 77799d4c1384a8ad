"""Approximate nearest-neighbour search by cosine similarity, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and is the only structure shipped to every task. Vectors are indexed by leaf.
Each query visits leaves in best-bin-first order; the number of visits is calibrated against an exact search.
Queries and vectors are then shuffled into cells of bounded size, so both sides can scale to the full table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm import arrays
from modelyard.llm.frames import settle
from modelyard.llm.kmeans_tree import KMeansTree

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_SCORES_PER_BATCH = 2_000_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and searching the index.

    The tree is fitted on at most ``sample_rows`` vectors, with ``branching`` children per node and up to about
    ``leaf_rows`` vectors per leaf, sample size permitting. Leaf visits increase until ``recall`` is reached on a sample
    of at most ``calibration_queries`` queries. A task compares about ``cell_rows`` queries with as many vectors.
    """

    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = 256
    sample_rows: int = 50_000
    calibration_queries: int = 512
    cell_rows: int = 4096
    seed: int = 42


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity in double precision.
    Ties go to the smaller id, and a query never matches its own id. ``leaf_visits`` and ``calibrated_recall`` report
    the calibration result.

    Rows are dropped if their id is null, or their vector is null, zero, has a null or non-finite component, or differs
    from the most common dimension in ``vectors``. Duplicate rows count once, and vectors that share an id use their
    best score. Other columns are ignored. The result is empty if there are no queries or no vectors.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour is needed, not {k}.")
    vectors = _filter_valid_vectors(vectors)
    dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    vectors, queries = (
        df.filter(F.size("vector") == dim)
        for df in (vectors, _filter_valid_vectors(queries).distinct())
    )
    query_sample = _sample(queries, settings.calibration_queries, settings.seed)
    if len(query_sample):
        sample = _l2_normalise(
            _to_scaled_matrix(
                _sample(vectors, settings.sample_rows, settings.seed)["vector"]
            )
        )
        leaf_points = max(
            settings.leaf_rows * len(sample) // n_vectors,
            min(settings.leaf_rows, settings.branching),
        )
        tree = KMeansTree.fit(sample, settings.branching, leaf_points, settings.seed)
        index = _build_index(vectors, tree, k)
        n_visits, recall = _calibrate(index, tree, query_sample, k, settings.recall)
        candidates = _search(
            index,
            _route_queries(queries, index, tree, n_visits, k),
            k,
            settings.cell_rows,
        )
    else:
        candidates = vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA)
        n_visits = 0
        recall = 1.0
    ranked = _select_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")
    return ranked.withColumns(
        {"leaf_visits": F.lit(n_visits), "calibrated_recall": F.lit(recall)}
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _sample(df: DataFrame, n: int, seed: int) -> pa.Table:
    return df.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(n).toArrow()


def _build_index(vectors: DataFrame, tree: KMeansTree, k: int) -> DataFrame:
    """Assign each vector to its ``leaf``.

    Identical vectors tie, so only their ``k + 1`` smallest ids can ever be returned; the rest are dropped.
    """

    def assign_leaf(vector: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_l2_normalise(_to_scaled_matrix(vector))))

    copy_no = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    pruned_df = (
        vectors.distinct()
        .withColumn("copy_no", copy_no)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    return settle(
        pruned_df.withColumn("leaf", F.arrow_udf(assign_leaf, "int")("vector"))
    )


def _calibrate(
    index: DataFrame, tree: KMeansTree, sample: pa.Table, k: int, target_recall: float
) -> tuple[int, float]:
    """Increase leaf visits until the query ``sample`` reaches ``target_recall``; return the visit count and recall."""

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, vector_idx, scores = _top_pairs(sample, batch, k)
            ids = batch["vec_id"].take(vector_idx)
            leaves = batch["leaf"].take(vector_idx)
            yield pa.record_batch(
                {"query_id": query_idx, "vec_id": ids, "score": scores, "leaf": leaves}
            )

    ground_truth = (
        _select_top_k(index.mapInArrow(search_exact, f"{_PAIR_SCHEMA}, leaf int"), k)
        .groupBy("query_id")
        .agg(F.collect_list("leaf"))
    )
    points = _l2_normalise(_to_scaled_matrix(sample["vector"]))
    required_visits = []
    for query_idx, leaves in ground_truth.collect():
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(tree.best_bin_first(points[query_idx]), 1)
        }
        required_visits.extend(leaf_ranks[leaf] for leaf in leaves)
    n_visits = 1
    while (
        recall := float(np.mean(np.array(required_visits or [1]) <= n_visits))
    ) < min(target_recall, 1):
        n_visits = math.ceil(1.1 * n_visits)
    return n_visits, recall


def _route_queries(
    queries: DataFrame, index: DataFrame, tree: KMeansTree, n_visits: int, k: int
) -> DataFrame:
    """Return one row per query and visited ``leaf``, exceeding ``n_visits`` if needed to reach ``k`` candidates."""
    leaf_sizes = dict(index.groupBy("leaf").count().collect())

    def iter_visited_leaves(point: np.ndarray) -> Iterator[int]:
        n_candidates = -1
        for n_visited, leaf in enumerate(tree.best_bin_first(point)):
            if n_visited >= n_visits and n_candidates >= k:
                return
            n_candidates += leaf_sizes.get(leaf, 0)
            yield leaf

    def assign_leaves(vector: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(iter_visited_leaves(point))
                for point in _l2_normalise(_to_scaled_matrix(vector))
            ],
            pa.list_(pa.int32()),
        )

    routed = settle(
        queries.withColumn("leaf", F.arrow_udf(assign_leaves, "array<int>")("vector"))
    )
    return routed.withColumn("leaf", F.explode("leaf"))


def _search(index: DataFrame, routed: DataFrame, k: int, cell_rows: int) -> DataFrame:
    """Return each query's top pairs per cell. Leaves with many vectors or queries are salted into a grid of cells."""

    def count_splits(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count("*") / cell_rows).alias(alias))

    # Safe to broadcast: one row per leaf, and the leaf count is bounded by the sample size.
    grid = F.broadcast(
        settle(count_splits(index, "across").join(count_splits(routed, "down"), "leaf"))
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("vec_id", "vector"), F.col(salt_col))
        return (
            df.join(grid, "leaf")
            .withColumn(salt_col, salt)
            .withColumn(replica_col, _explode_range(F.col(replica_col)))
        )

    def search_cell(cell_queries: pa.Table, cell_vectors: pa.Table) -> pa.Table:
        query_idx, vector_idx, scores = _top_pairs(cell_queries, cell_vectors, k)
        query_ids = cell_queries["vec_id"].take(query_idx)
        ids = cell_vectors["vec_id"].take(vector_idx)
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    keys = ["leaf", "across", "down"]
    cells = (
        add_salt(routed, "down", "across")
        .groupBy(*keys)
        .cogroup(add_salt(index, "across", "down").groupBy(*keys))
    )
    return cells.applyInArrow(search_cell, _PAIR_SCHEMA)


def _explode_range(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` pairs with their ``rank``. Pairs are pre-filtered before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_df = pairs.withColumn("rank", F.dense_rank().over(window)).filter(
        F.col("rank") <= k
    )
    agg_exprs = [
        F.max_by(name, "score").alias(name)
        for name in pairs.columns
        if name not in ("query_id", "vec_id")
    ]
    return (
        top_df.groupBy("query_id", "vec_id")
        .agg(*agg_exprs)
        .withColumn("rank", F.row_number().over(window))
    )


def _top_pairs(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query row indices, vector row indices and cosine similarities of each query's top ``k`` pairs.

    A matrix product selects the candidates. Its rounding depends on the position in the matrix, so candidates are
    rescored pair by pair, which gives identical vectors identical scores across tasks.
    """
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    if len(queries) and len(vectors):
        query_matrix = _to_scaled_matrix(queries["vector"])
        vector_matrix = _to_scaled_matrix(vectors["vector"])
        query_ids = queries["vec_id"].to_numpy()
        ids = vectors["vec_id"].to_numpy()
        query_norms = np.linalg.norm(query_matrix, axis=1)
        norms = np.linalg.norm(vector_matrix, axis=1)
        for batch in arrays.slice_by_budget(
            np.full(len(query_matrix), len(ids)), _MAX_SCORES_PER_BATCH
        ):
            approx_scores = (
                query_matrix[batch] @ vector_matrix.T / norms / query_norms[batch, None]
            )
            approx_scores[query_ids[batch, None] == ids] = -np.inf
            threshold = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
                :, -min(k, len(ids)), None
            ]
            query_idx, vector_idx = np.nonzero(
                approx_scores > threshold - _ROUNDING_TOLERANCE
            )
            query_idx += batch.start
            scores = np.zeros(len(vector_idx))
            for part in arrays.slice_by_budget(
                np.full(len(vector_idx), vector_matrix.shape[1]), _MAX_SCORES_PER_BATCH
            ):
                scores[part] = (
                    query_matrix[query_idx[part]] * vector_matrix[vector_idx[part]]
                ).sum(axis=1)
            scores /= query_norms[query_idx] * norms[vector_idx]
            order = np.lexsort((ids[vector_idx], -scores, query_idx))
            group_starts, sizes = arrays.group_starts_and_sizes(
                arrays.group_start_mask(query_idx)
            )
            top_k = order[arrays.ranges(group_starts, np.minimum(sizes, k))]
            results.append((query_idx[top_k], vector_idx[top_k], scores[top_k]))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled losslessly by a power of two so that squaring cannot overflow."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
