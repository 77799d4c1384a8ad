"""Corpus queries over a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each query takes ``(spark, folder)``, runs one operator over a whole table, and returns row-level results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import sentence_pieces, toxicity
from modelyard.llm.capture_index import index_captures
from modelyard.llm.decontamination import find_contamination
from modelyard.llm.html_extraction import extract_articles
from modelyard.llm.license_templates import FAMILY_NAMES, STANDARD_TEMPLATES
from modelyard.llm.licenses import scan_licenses
from modelyard.llm.neighbours import nearest_neighbours
from modelyard.llm.simhash import near_duplicate_groups
from modelyard.llm.substring_dedup import remove_repeated_passages
from modelyard.llm.suffix_dedup import remove_repeated_bytes
from modelyard.llm.texts import WHITESPACE_WORD_PATTERN
from modelyard.llm.warc import read_archives, write_archives
from modelyard.queries.tables import load
from modelyard.runtime import new_scratch_path, ensure_min_parallelism

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = load(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the smallest id in its connected component.

    Documents are connected if their fingerprints are within a Hamming distance of four.
    """
    groups = near_duplicate_groups(
        _load_documents(spark, folder), shingle_words=4, distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    return tokenize_and_verify(_load_documents(spark, folder))


def tokenize_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``model_path`` defaults to the model in ``TOKENIZER_DIR``.
    """
    model = sentence_pieces.load_model(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    n_tokens = (
        F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("long").alias("n_tokens")
    )
    return sentence_pieces.encode(docs, model, verify=True).select(
        "doc_id", n_tokens, "token_ids", "round_trip"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remaining bytes."""
    docs = remove_repeated_bytes(_load_documents(spark, folder), length=400)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the labels and predict each document's expected severity, from 0 (harmless) to 2 (severe)."""
    model = toxicity.fit_on_flags(
        load(spark, folder, "documents"), load(spark, folder, "labels")
    )
    return toxicity.score_toxicity(_load_documents(spark, folder), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by 13-grams seen in an earlier document, and hash the remaining words."""
    docs = remove_repeated_passages(_load_documents(spark, folder), window=13)
    kept_text = F.array_join(
        F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(WHITESPACE_WORD_PATTERN), 0
        ),
        " ",
    )
    return docs.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's MIT, Apache and GPL mention positions, all matched licenses, and the best match score."""
    scanned = scan_licenses(_load_documents(spark, folder), STANDARD_TEMPLATES)
    family_ids = [STANDARD_TEMPLATES.index(name) for name in FAMILY_NAMES]
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(family_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _concat_sorted_distinct(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages as WARC archives to shared scratch storage, read them back, and return their merged index."""
    archives = write_archives(
        ensure_min_parallelism(load(spark, folder, "pages")),
        new_scratch_path(spark, "archives"),
    )
    index = index_captures(read_archives(archives, payloads=False))

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast(
            "long"
        )

    return index.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "url_key",
        "shard",
        "line",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's 13-gram overlap with benchmark items, and flag it if at least 5% of its words match."""
    docs = find_contamination(
        _load_documents(spark, folder), load(spark, folder, "benchmark")
    )
    item_ids = F.array_distinct(F.array_compact("matches.item_id"))
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(_concat_sorted_distinct(item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(ensure_min_parallelism(load(spark, folder, "pages")))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def _load_documents(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_min_parallelism(
        load(spark, folder, "documents").select("doc_id", "text")
    )


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
