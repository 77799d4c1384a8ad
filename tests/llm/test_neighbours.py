import numpy as np
import pytest

from modelyard.llm import neighbours, queries
from modelyard.llm.kmeans_tree import KMeansTree
from modelyard.llm.neighbours import TreeSettings, nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import INF, NAN, assert_rows_equal, data_folder, table


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(rows, vectors, query_ids):
    """Validate the result's row count, ranks and scores, and return recall@5. IDs are row indices into ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert len(rows) == 5 * len(query_ids)
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        query_rows = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in query_rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in query_rows] == pytest.approx(
            [similarities[row.vec_id] for row in query_rows], abs=1e-14
        )
        hits += len(
            {row.vec_id for row in query_rows}
            & set(np.argsort(-similarities.round(13), kind="stable")[:5])
        )
    return hits / len(rows)


def test_query_meets_recall_target(spark):
    vectors = np.stack(
        table(data_folder("sf0.1"), "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    rows = queries.embedding_neighbours(spark, data_folder("sf0.1")).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, len(vectors), 50)) >= 0.9


def test_clustered_data_with_duplicates_needs_few_leaf_visits(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=3000)] + 0.2 * rng.normal(
        size=(3000, 16)
    )
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = TreeSettings(
        branching=4,
        leaf_rows=30,
        sample_rows=1500,
        calibration_queries=150,
        cell_rows=20,
    )
    rows = nearest_neighbours(df, df.filter("vec_id % 10 = 0"), 5, settings).collect()
    assert validate_and_compute_recall(rows, vectors, range(0, 3000, 10)) >= 0.9
    assert rows[0].leaf_visits <= 8 and rows[0].calibrated_recall >= 0.95
    assert sorted(row.vec_id for row in rows if row.query_id == 0) == [3, 6, 9, 12, 15]


def test_cell_size_is_bounded_with_skewed_ids(spark, monkeypatch):
    original_top_pairs = neighbours._top_pairs

    def top_pairs_with_size_check(query_table, index_table, k):
        assert (
            "across" not in index_table.column_names
            or max(len(query_table), len(index_table)) <= 60
        )
        return original_top_pairs(query_table, index_table, k)

    monkeypatch.setattr(neighbours, "_top_pairs", top_pairs_with_size_check)
    df = make_embeddings_df(
        spark, [(1, [1.0, 0.0])] * 200 + [(2, [1.0, float(n)]) for n in range(200)]
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 1"), 5, TreeSettings(leaf_rows=1000, cell_rows=20)
    )
    assert_rows_equal(
        result_df.select("query_id", "rank", "vec_id", "score"), [(1, 1, 2, 1.0)]
    )


def test_returns_k_neighbours_per_query_with_small_leaves(spark):
    df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(0).normal(size=(60, 3)).tolist())
    )
    result_df = nearest_neighbours(df, df, 5, TreeSettings(recall=0.01, leaf_rows=2))
    assert_rows_equal(
        result_df.groupBy("query_id", "leaf_visits").count(),
        [(n, 1, 5) for n in range(60)],
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [1e300, 0.0]),
        (3, [1e-300, 0.0]),
        (2, [-1.0, 0.0]),
        (2, [0.0, 2.0]),
    ]
    df = make_embeddings_df(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10"))
    result_df = result_df.select("query_id", "rank", "vec_id", "score")
    assert_rows_equal(result_df, [(1, 1, 3, 1.0), (1, 2, 4, 1.0), (1, 3, 2, 0.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    result_df = nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == 0


def test_search_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(0).normal(size=(500, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = KMeansTree.fit(points, branching=3, leaf_points=10, seed=0)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves, strict=False):
        visited = list(tree.best_bin_first(point))
        assert visited[0] == leaf and sorted(visited) == sorted(set(leaves))
