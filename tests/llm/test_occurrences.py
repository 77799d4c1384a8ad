import zlib
from functools import partial

import pytest
from pyspark.sql import functions as F

from modelyard.llm import exchange, substring_dedup
from modelyard.llm.exchange import Exchange
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.occurrences import Corpus, shared
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import make_documents_df, random_text
from tests.support import assert_rows_equal

WORD_KEYS = partial(substring_dedup._core_symbol_keys, window=1)


def test_texts_with_same_id_and_crc32_collision_get_separate_results(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    docs_df = make_documents_df(
        spark, [(1, "plumless"), (None, "plumless"), (None, "buckeroo")]
    )
    deduped_df = remove_repeated_passages(docs_df, window=1).select("doc_id", "text")
    assert_rows_equal(deduped_df, [(1, "plumless"), (None, ""), (None, "buckeroo")])


def test_positions_per_row_do_not_grow_with_duplicate_count(spark):
    docs_df = make_documents_df(
        spark, [(None, random_text(20, 1))] * 300 + [(1, random_text(20, 2))]
    )
    assert (
        Corpus.of(docs_df)
        .find(WORD_KEYS, shared)
        .agg(F.max(F.size("places")))
        .first()[0]
        <= 2 * 20
    )


@pytest.mark.usefixtures("either_plan")
def test_heavily_duplicated_rows_each_get_a_result(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a b c"), (2, "p q r")] + [(5, "a b c d"), (None, "mit license")] * 100,
    )
    passage_dedup_df = (
        remove_repeated_passages(docs_df, window=3).groupBy("doc_id", "text").count()
    )
    assert_rows_equal(
        passage_dedup_df,
        [(1, "a b c", 1), (2, "p q r", 1), (5, "d", 100), (None, "mit license", 100)],
    )
    byte_dedup_df = (
        remove_repeated_bytes(docs_df, length=5)
        .groupBy("doc_id", F.length("kept"))
        .count()
    )
    assert_rows_equal(
        byte_dedup_df, [(1, 0, 1), (2, 5, 1), (5, 0, 100), (None, 0, 100)]
    )
    license_spans_df = scan_licenses(docs_df).groupBy("doc_id", F.size("spans")).count()
    assert_rows_equal(
        license_spans_df, [(1, 0, 1), (2, 0, 1), (5, 0, 100), (None, 1, 100)]
    )


def test_shuffle_output_is_independent_of_input_row_order(spark, monkeypatch):
    """A retried task may fetch its input in a different order after some downstream tasks have already finished."""
    monkeypatch.setattr(exchange, "_FAN_OUT", 2)
    original_deliver = Exchange.deliver
    deliveries = []

    def spy_deliver(*args, **kwargs):
        packs_df = original_deliver(*args, **kwargs)
        deliveries.append(packs_df.select("bucket", F.md5("pack")).collect())
        return packs_df

    monkeypatch.setattr(Exchange, "deliver", spy_deliver)
    docs = [(n, random_text(30, n, vocabulary=200)) for n in range(40)]
    for rows in (docs, docs[::-1]):
        Corpus.of(make_documents_df(spark, rows).coalesce(1)).find(WORD_KEYS, shared)
    assert deliveries[:2] == deliveries[2:]


def test_delivery_order_is_independent_of_arrival_order(spark):
    packs = [(0, 1, bytes([n] * 8)) for n in range(20)]
    input_dfs = (
        spark.createDataFrame(rows, exchange.PACK_SCHEMA).coalesce(1)
        for rows in (packs, packs[::-1])
    )
    forward_result, reversed_result = (
        Exchange(1, sum).deliver(df).collect() for df in input_dfs
    )
    assert forward_result == reversed_result
