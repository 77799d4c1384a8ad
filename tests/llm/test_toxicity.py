import random

import numpy as np
import pytest

from modelyard.llm import ordinal, queries, toxicity
from modelyard.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_on_flags,
    fit_on_grades,
    score_toxicity,
)
from modelyard.queries.tables import load
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder

# Placeholder insults, keyed by the toxicity grade of a text that contains them.
INSULTS = {0: "", 1: "grumph", 2: "Snärk", 5: "zorgle"}


@pytest.fixture(scope="module")
def graded_model(spark):
    grades = random.Random(0).choices(list(INSULTS), k=400)
    docs = [
        (n, f"{random_text(30, n, 200)} {INSULTS[grade]}")
        for n, grade in enumerate(grades)
    ]
    labels = [
        *enumerate(grades),
        (0, grades[0]),
        (None, 5),
        (1, None),
        (999, 5),
        (500, 5),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, grade int")
    )
    return fit_on_grades(
        make_documents_df(spark, [*docs, docs[0], (500, None)]), labels_df
    )


@pytest.fixture(scope="module")
def judged(spark):
    """Fit a model on half of the labelled documents and return its predictions for the held-out half."""
    docs_df, labels_df = (
        load(spark, data_folder("sf0.1"), name) for name in ("documents", "labels")
    )
    model = fit_on_flags(docs_df, labels_df.where("doc_id % 2 = 0"))
    assert len(model.thresholds) == 2
    holdout_df = labels_df.where("doc_id % 2 = 1").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    return (
        score_toxicity(docs_df.join(holdout_df, "doc_id"), model)
        .select("truth", "toxic")
        .toPandas()
    )


def test_holdout_accuracy_and_false_positive_rate(judged):
    assert (judged.toxic == judged.truth).mean() >= 0.99
    assert judged[~judged.truth].toxic.mean() <= 0.002


@pytest.mark.xfail(
    reason="some 200 toxic texts do not show all rare insults; recall is 0.95, and 0.99 with 2,000"
)
def test_holdout_recall_is_high_with_few_labels(judged):
    assert judged[judged.truth].toxic.mean() >= 0.98


def test_query_scores_every_document(spark, folder):
    scored_df = queries.toxicity_grades(spark, folder)
    pdf = scored_df.join(
        load(spark, folder, "labels").selectExpr("doc_id", "toxic AS flag"),
        "doc_id",
        "left",
    ).toPandas()
    assert_rows_equal(
        scored_df.select("doc_id"),
        load(spark, folder, "documents").select("doc_id").collect(),
    )
    assert pdf.severity.between(0, 2).all() and (pdf.toxic == (pdf.grade > 0)).all()
    assert (pdf.toxic == pdf.flag)[pdf.flag.notna()].mean() >= 0.98


def test_ordinal_model_has_increasing_thresholds_and_predicts_each_grade(
    spark, graded_model
):
    docs = [
        (grade, f"{random_text(60, 7, 200)} “{word.upper()}”")
        for grade, word in INSULTS.items()
    ]
    rows = (
        score_toxicity(make_documents_df(spark, docs), graded_model)
        .orderBy("doc_id")
        .collect()
    )
    assert (np.diff(graded_model.thresholds) > 0).all()
    assert [row.grade for row in rows] == list(INSULTS)
    assert [row.severity for row in rows] == pytest.approx(list(INSULTS), abs=0.1)


def test_detects_inflected_insults_at_end_of_long_text(spark, graded_model):
    docs = [
        (1, random_text(50_000, 7, 200)),
        (2, random_text(50_000, 7, 200) + " zorgles" * 20),
    ]
    assert [
        row.doc_id
        for row in drop_toxic(make_documents_df(spark, docs), graded_model).collect()
    ] == [1]


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, graded_model):
    filtered_df = drop_toxic(
        make_documents_df(
            spark, [*edge_case_documents(), (None, "zorgle"), (4, "a grumph!")]
        ),
        graded_model,
    )
    assert_rows_equal(
        filtered_df, make_documents_df(spark, edge_case_documents()).collect()
    )
    assert drop_toxic(make_documents_df(spark, []), graded_model).count() == 0


@pytest.mark.parametrize(
    ("labels", "rows"), [([], 10), ([(3, 1)], 10), ([(3, 0), (7, 1)], 1)]
)
def test_flags_nothing_when_sample_has_fewer_than_two_grades(spark, labels, rows):
    docs_df = make_documents_df(spark, edge_case_documents())
    model = fit_on_flags(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        TrainingSettings(sample_rows=rows),
    )
    assert drop_toxic(docs_df, model).count() == len(edge_case_documents())


def test_sample_size_is_capped_with_duplicate_doc_ids(spark):
    docs_df = make_documents_df(spark, [(n % 2, random_text(5, n)) for n in range(200)])
    labels_df = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, grade long")
    *_, examples = toxicity._build_examples(
        docs_df, labels_df, TrainingSettings(sample_rows=30)
    )
    assert len(examples.grades) == 30


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.5, 1, 2])
    thresholds = np.array([0.5, 1.5, 3])
    features = rng.random((30_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = ordinal.Examples(*np.nonzero(features), np.ones(features.sum()), grades)
    assert np.concatenate(ordinal.fit(examples, 4, l1=0.1, l2=0.1)) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )
