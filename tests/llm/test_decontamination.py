import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import queries, queries_sql
from modelyard.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from modelyard.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    normalized_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, physical_plan


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def brute_force(docs, items):
    ngram_index = {}
    for item_id, text in items:
        words = normalized_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(
                str(item_id)
            )
    for doc_id, text in docs:
        words = normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def test_query_matches_reference_sql(spark, folder):
    assert_matches_sql(
        queries.benchmark_overlap(spark, folder),
        queries_sql.WORDS_SHARED_WITH_BENCHMARK,
        folder,
    )


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_edge_cases_match_brute_force(spark, block_bytes):
    items = [
        (1, random_text(60, 1).upper()),
        (2, random_text(40, 1)),
        (2, random_text(40, 1)),
        (2, "A, " * 30),
        (None, "one!"),
    ]
    items += [
        (4, None),
        (5, "?"),
        (6, "b a a"),
        (7, f"x {random_text(12, 5)} x"),
        (8, random_text(100, 0, vocabulary=2)),
    ]
    docs = [
        *edge_case_documents(),
        *((300 + n, random_text(400, n, vocabulary=2)) for n in range(1, 9)),
    ]
    rows = find_contamination(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, items),
        ContaminationRule(block_bytes=block_bytes),
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            sorted({str(m.item_id) for m in r.matches}),
            r.contaminated,
        )
        for r in rows
    ]
    assert_rows_equal(actual, brute_force(docs, items))


def test_reports_longest_matches_with_offsets(spark):
    docs_df = make_documents_df(spark, [(1, "x C d-e f y a b c z a b"), (2, "c")])
    result_df = find_contamination(
        docs_df,
        make_benchmark_df(spark, [(7, "a b c d e f g")]),
        ContaminationRule(window=3),
    ).orderBy("doc_id")
    assert [list(map(tuple, row.matches)) for row in result_df.collect()] == [
        [(1, 4, "7", 2), (6, 3, "7", 0)],
        [],
    ]


def test_drops_documents_at_five_percent_overlap_without_shuffle(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{random_text(13, 1)} {random_text(247, 2)}"),
            (2, f"{random_text(13, 1)} {random_text(248, 2)}"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, random_text(13, 1))])
    )
    assert "Exchange" not in physical_plan(clean_df)
    assert_rows_equal(clean_df, docs_df.filter("doc_id > 1").collect())


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "some words")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "some words")])
        ).count()
        == 0
    )


@given(st.lists(st.integers(SENTINEL, 2), max_size=80))
def test_suffix_array_is_sorted(words):
    tokens = [*words, SENTINEL]
    order = SuffixArray.build(np.array(tokens)).order
    suffixes = [tokens[start : tokens.index(SENTINEL, start)] for start in order]
    assert suffixes == sorted(suffixes)
    assert sorted(order) == [
        pos for pos, token in enumerate(tokens) if token != SENTINEL
    ]


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 1, SENTINEL]), max_size=60),
    st.lists(st.text("01", max_size=12), max_size=3),
)
def test_longest_matches_agree_with_brute_force(words, texts):
    texts, shard = [*texts, "01"], "".join("01."[word] for word in words)
    lengths = np.array([len(text) for text in texts])
    patterns = np.array(
        [token for text in texts for token in (*map(int, text), SENTINEL)]
    )
    items = np.repeat(np.arange(len(texts)), lengths + 1)
    min_lengths = np.minimum(lengths, 3)
    matches = (
        SuffixArray.build(np.array([*words, SENTINEL]))
        .longest_matches(patterns, items, min_lengths)
        .T.tolist()
    )

    expected = []
    for item, text in enumerate(texts):
        spans = [
            (a, b)
            for b in range(len(shard) + 1)
            for a in range(b)
            if b - a >= min_lengths[item] and shard[a:b] in text
        ]
        expected += [
            (item, a, b - a)
            for a, b in spans
            if sum(c <= a and b <= d for c, d in spans) == 1
        ]
    assert sorted(
        (item, start, length) for item, start, _, length in matches
    ) == sorted(expected)
    assert all(
        list(patterns[pattern_start : pattern_start + n]) == words[start : start + n]
        for _, start, pattern_start, n in matches
    )


def test_long_and_repetitive_items_match_in_full(spark):
    texts = [(1, random_text(100_000, 1)), (2, "a " * 100_000)]
    rows = (
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, texts)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.matches)) for row in rows] == [
        [(0, 100_000, "1", 0)],
        [(0, 100_000, "2", 0)],
    ]
