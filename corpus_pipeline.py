"""Corpus pipeline: toxicity filtering, near-duplicate removal, substring dedup, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. All stages but the last preserve the columns of ``docs``, including arbitrary column names
and null values. No stage truncates long texts, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.llm import toxicity
from modelyard.llm.decontamination import drop_contaminated
from modelyard.llm.frames import settle
from modelyard.llm.queries import tokenize_and_verify
from modelyard.llm.simhash import drop_near_duplicates
from modelyard.llm.substring_dedup import drop_repeated_passages
from modelyard.queries.tables import load
from modelyard.runtime import ensure_min_parallelism


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a severity model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored as having no words. Duplicate rows are scored independently. If there are no
    labels, all rows are kept.
    """
    model = toxicity.fit_on_flags(
        load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(ensure_min_parallelism(docs), model)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using SimHash of 4-word shingles and Hamming distance <= 4.

    Keeps a single row with the smallest id (nulls last), even if that row is duplicated. Texts with no words form
    one cluster.
    """
    return drop_near_duplicates(
        ensure_min_parallelism(docs), shingle_words=4, distance=4
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, drop documents emptied as a result, and update ``n_chars``.

    Null ids sort last, and rows with the same id are not deduplicated against each other. Null and empty texts pass
    through unchanged.
    """
    return drop_repeated_passages(ensure_min_parallelism(docs), window=13)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% verbatim overlap with the benchmark in ``sf_dir``.

    The threshold is inclusive. Null and empty texts are kept, and duplicate rows are evaluated independently. If the
    benchmark is empty, all rows are kept.
    """
    return drop_contaminated(
        ensure_min_parallelism(docs), load(spark, sf_dir, "benchmark")
    )


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and verify that the token ids decode to the original text.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip`` for every row, including duplicates.
    ``token_ids`` is null for a null text and empty for an empty text.
    """
    return tokenize_and_verify(ensure_min_parallelism(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
