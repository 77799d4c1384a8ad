import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelyard.llm import queries, suffix_dedup
from modelyard.llm.radix_sort import sort_suffixes
from modelyard.llm.suffix_dedup import remove_repeated_bytes
from modelyard.llm.texts import Texts
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    edge_case_documents,
    random_text,
    load_documents,
)
from tests.support import assert_rows_equal


def brute_force(docs, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        hash(data[i : i + length])
        for _, data in encoded_docs
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, deduped, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]


def run_dedup(spark, docs, length, **options):
    rows = remove_repeated_bytes(
        make_documents_df(spark, docs), length, **options
    ).collect()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in rows
    ]


def test_query_matches_brute_force(spark, folder):
    expected = []
    for doc_id, deduped, spans in brute_force(load_documents(folder), 400):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_rows_equal(queries.repeated_bytes(spark, folder), expected)


@pytest.mark.parametrize("length", [1, 21, 400])
def test_edge_cases_match_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 5000)
    assert_rows_equal(
        run_dedup(spark, edge_case_documents(), length),
        brute_force(edge_case_documents(), length),
    )


def test_skewed_buckets_are_split_without_missing_duplicates(spark):
    docs = [
        (
            n,
            f"{random_text(12, n, 3)} {random_text(11, 0)} {random_text(12, -n - 1000, 3)}",
        )
        for n in range(80)
    ]
    assert_rows_equal(
        run_dedup(spark, docs, 100, bucket_runs=3), brute_force(docs, 100)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = [(1, "xxab"), (2, "cdyy"), (3, "abcd"), (4, "ééé")]
    expected = [
        (1, b"xxab", []),
        (2, b"cdyy", []),
        (3, b"abcd", []),
        (4, b"", [(0, 6)]),
    ]
    assert_rows_equal(run_dedup(spark, docs, 4), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, [], 400) == []


@given(st.text("ab", max_size=150), st.integers(1, 20))
def test_radix_sort_orders_and_groups_suffixes_up_to_depth(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    order, is_group_start = sort_suffixes(
        Texts(text.encode(), np.array([0, len(text)])), starts, starts == 0, depth
    )
    prefixes = [text[i : i + depth] for i in starts[order]]
    assert sorted(order) == list(starts) and prefixes == sorted(prefixes)
    assert list(is_group_start) == [
        i == 0 or prefixes[i] != prefixes[i - 1] for i in starts
    ]
