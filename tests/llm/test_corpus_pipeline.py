import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from modelyard.llm.queries import PIECE_MODEL_FILE
from modelyard.runtime import materialize_as_parquet
from tests.llm.corpora import make_documents_df, random_text

PASSAGE = random_text(60, 1000)
ITEM = random_text(30, 1001)
# "zorgle" is a placeholder for a toxic word.
LABELLED_DOCS = [(n, random_text(40, n) + " zorgle" * (n % 4 == 0)) for n in range(80)]
INJECTED_DOCS = [
    (100, f"{random_text(20_000, 100)} {PASSAGE}"),
    (101, f"{random_text(20_000, 100)} {PASSAGE} again"),
    (102, f"{random_text(30, 102)}\n{PASSAGE} end"),
    (103, PASSAGE),
    (104, f"{random_text(50, 104)} {ITEM}"),
    (105, f"{random_text(500, 105)} Zorgle!"),
    (106, None),
    (107, ""),
    (None, random_text(20, 108)),
    LABELLED_DOCS[1],
]


def write_tables(spark, folder, docs):
    docs_df = make_documents_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels = [(doc_id, int("zorgle" in text)) for doc_id, text in LABELLED_DOCS]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    folder = write_tables(spark, tmp_path, LABELLED_DOCS + INJECTED_DOCS)
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc_id for doc_id, _ in LABELLED_DOCS + INJECTED_DOCS]
    removed_ids_by_stage = [[*range(0, 80, 4), 105], [101, 107, 1], [103], [104]]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_ids_by_stage, strict=True
    ):
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        )

    expected_texts = dict(LABELLED_DOCS + INJECTED_DOCS) | {
        102: f"{random_text(30, 102)}\nend"
    }
    assert all(
        row.text == expected_texts[row.doc_id]
        and row.n_chars == (row.text and len(row.text))
        for row in docs_df.collect()
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
    token_ids = {
        row.doc_id: row.token_ids
        for row in corpus_pipeline.as_token_ids(spark, docs_df, folder).collect()
    }
    assert token_ids == {
        doc_id: expected_texts[doc_id]
        and reference_tokenizer.encode(expected_texts[doc_id])
        for doc_id in expected_ids
    }


def test_pipeline_encodes_most_documents_and_excludes_toxic_ones(spark, small_folder):
    rows = corpus_pipeline.run(spark, small_folder).collect()
    toxic_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{small_folder}/labels.parquet")
        .filter("toxic = 1")
        .collect()
    }
    assert len(rows) / spark.read.parquet(
        f"{small_folder}/documents.parquet"
    ).count() == pytest.approx(0.8, abs=0.15)
    assert all(row.round_trip and row.doc_id not in toxic_ids for row in rows)


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
