import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import exchange, queries, queries_sql
from modelyard.llm.recompression import core_symbols, compress_pairs, compress_runs
from modelyard.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_documents,
    random_text,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force(docs, window):
    docs = [
        (doc_id, np.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in docs
    ]
    min_rank = {}
    for _, rank, words in docs:
        for i in range(len(words) - window + 1):
            ngram = tuple(words[i : i + window])
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    for doc_id, rank, words in docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if min_rank[tuple(words[i : i + window])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def run_dedup(spark, docs, window):
    rows = remove_repeated_passages(make_documents_df(spark, docs), window).collect()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return [
        (row.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in rows
    ]


def test_query_matches_reference_sql(spark, folder):
    assert_matches_sql(
        queries.repeated_passages(spark, folder),
        queries_sql.WORDS_KEPT_AFTER_EARLIER_PASSAGES,
        folder,
    )


@pytest.mark.parametrize("window", [1, 13, 50])
def test_edge_cases_match_brute_force(spark, window):
    assert_rows_equal(
        run_dedup(spark, edge_case_documents(), window),
        brute_force(edge_case_documents(), window),
    )


def test_finds_random_duplicates_with_multi_stage_batched_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exchange, "_PORTION_ENTRIES", 50)
    monkeypatch.setattr(exchange, "_FAN_OUT", 2)
    docs = [(n, random_text(150, n, vocabulary=2 + n % 2)) for n in range(60)]
    assert_rows_equal(run_dedup(spark, docs, 13), brute_force(docs, 13))


def test_removes_only_duplicate_words_and_their_whitespace(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b c\n\na b c"),
            (2, " x\ty  a\nb c z\n"),
            (3, "a b c"),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_repeated_passages(docs_df, window=3)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(1, "a b c\n\na b c"), (2, " x\ty  z\n"), (4, None), (5, "")],
    )


def test_output_overwrites_conflicting_columns_on_empty_input(spark):
    result_df = remove_repeated_passages(
        spark.createDataFrame([], "doc_id long, N_Words string, text string")
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_words", "text", "n_removed"],
        0,
    )


@given(st.lists(st.integers(0, 2), max_size=200), st.integers(1, 14))
def test_equal_windows_get_the_same_core_symbol(words, window):
    starts = np.arange(max(len(words) - window + 1, 0))
    spans = list(
        zip(*core_symbols(np.array(words, np.uint64), starts, window), strict=True)
    )
    symbol_by_start = {
        start + offset: symbol
        for symbol, start, size in spans
        for offset in range(size)
    }
    assert sum(size for *_, size in spans) == len(symbol_by_start) == len(starts)
    assert all(size <= window for *_, size in spans)
    symbol_by_ngram = {}
    for i in starts:
        assert (
            symbol_by_ngram.setdefault(tuple(words[i : i + window]), symbol_by_start[i])
            == symbol_by_start[i]
        )


def test_run_and_pair_compression_assign_symbols_by_content():
    run_symbols = compress_runs(
        np.array([5, 5, 5, 7, 5, 5, 7, 5, 5, 5], np.uint64)
    ).names
    assert (
        run_symbols[0] == run_symbols[4] != run_symbols[2]
        and run_symbols[1] == run_symbols[3] == 7
    )
    words = np.random.default_rng(0).integers(2**62, size=4000).astype(np.uint64)
    assert len(compress_pairs(words, 1).names) == pytest.approx(3000, rel=0.05)
    assert set(compress_pairs(words[100:200], 1).names[1:-1]) <= set(
        compress_pairs(words, 1).names
    )
