import base64
import gzip
import hashlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from modelyard.llm import queries
from modelyard.llm.capture_index import index_captures, url_key
from modelyard.llm.loser_tree import merge_runs
from modelyard.llm.warc import fetch_record, read_archives, write_archives
from tests.llm.corpora import random_text, with_conflicting_columns
from tests.support import assert_rows_equal, march_timestamp, table

PAGE_SCHEMA = "page_id long, url string, html string"
# Adversarial writer inputs, including a URL with an injected header and a payload that looks like a WARC record.
EDGE_CASE_PAGES = [
    (9, "http://a.example/x y\r\nWARC-Type: revisit", "same é"),
    (3, None, "same é"),
    (3, None, "same é"),
    (None, "http://a.example/", "same é"),
    (-4, "", None),
    (5, "no url", ""),
    (6, "http://b.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://b.example/", random_text(100_000, 0)),
]


def brute_force(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        earlier_ids = [
            other_id
            for other_id in matching_ids
            if None not in (page_id, other_id) and other_id < page_id
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "revisit" if earlier_ids else "response"
        ), min(earlier_ids, default=None)


def test_query_matches_brute_force(spark, folder):
    pages = list(table(folder, "pages").itertuples(index=False, name=None))
    assert_rows_equal(
        [row[:5] for row in queries.archived_pages(spark, folder).collect()],
        brute_force(pages),
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, tmp_path, pages, either_plan):
    with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows_equal(
        [row[:5] for row in queries.archived_pages(spark, str(tmp_path)).collect()],
        brute_force(pages),
    )


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).coalesce(1)
    archives_df = write_archives(
        pages_df, str(tmp_path), min_revisit_bytes=8, archive_bytes=600
    )
    captures = read_archives(archives_df).collect()
    assert sorted(row.payload for row in captures) == sorted(
        (html or "").encode() for *_, html in EDGE_CASE_PAGES
    )
    assert 1 < archives_df.count() < len(EDGE_CASE_PAGES)
    for row in captures:
        assert fetch_record(row.archive, row.offset).payload == row.payload
        record = gzip.decompress(
            Path(row.archive).read_bytes()[row.offset : row.offset + row.length]
        )
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        ) and record.endswith(row.payload + b"\r\n\r\n")


def test_truncated_archive_fails_the_job(spark, tmp_path):
    archive_path = (
        write_archives(
            spark.createDataFrame(EDGE_CASE_PAGES[-1:], PAGE_SCHEMA), str(tmp_path)
        )
        .first()
        .archive
    )
    (tmp_path / "cut.warc.gz").write_bytes(Path(archive_path).read_bytes()[:-20])
    with pytest.raises(PythonException, match="incomplete"):
        read_archives(
            spark.createDataFrame([(f"{tmp_path}/cut.warc.gz",)], "archive string")
        ).collect()


def test_index_is_globally_sorted_and_hot_url_spans_shards(spark, tmp_path):
    urls = [f"http://site.example/{n % 40 if n % 2 else 'hot'}" for n in range(600)]
    pages = [
        (n, url, str(n), march_timestamp(1 + n * 7 % 28, n % 24))
        for n, url in enumerate(urls)
    ]
    archives_df = write_archives(
        spark.createDataFrame(pages, f"{PAGE_SCHEMA}, fetched_at timestamp"),
        str(tmp_path),
    )
    index_rows = index_captures(
        with_conflicting_columns(read_archives(archives_df)), shard_rows=50
    ).collect()
    assert [(row.shard, row.line) for row in index_rows] == sorted(
        {(row.shard, row.line) for row in index_rows}
    )
    expected = sorted(
        (f"example,site)/{url.rpartition('/')[2]}", fetched_at.timestamp())
        for _, url, _, fetched_at in pages
    )
    assert [
        (row.url_key, row.captured_at.timestamp()) for row in index_rows
    ] == expected
    assert len({row.shard for row in index_rows if row.url_key.endswith("hot")}) > 3


def test_url_key_canonicalizes_to_surt(spark):
    expected_keys = {
        "https://www.Example.com/a/?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://user@blog.example.com:80": "com,example,blog)/",
        "example.com:8080/a/b.html": "com,example:8080)/a/b.html",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert_rows_equal(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)
