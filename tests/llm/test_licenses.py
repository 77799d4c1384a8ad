import random
import re

import pytest

from modelyard.llm import queries
from modelyard.llm.license_templates import NOTICES, Template
from modelyard.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    normalized_words,
    random_text,
    load_documents,
)
from tests.support import assert_rows_equal, physical_plan

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def brute_force(docs):
    for doc_id, text in docs:
        words = normalized_words(text)
        matches = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos, word in enumerate(words)
            if phrase.startswith(word)
            and words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        yield doc_id, len(words), len(matches), min(starts, default=None), max(
            starts, default=None
        ), labels


def assert_matches_brute_force(spark, folder, docs):
    mentions_df = queries.license_mentions(spark, folder)
    rows = mentions_df.collect()
    assert_rows_equal([row[:6] for row in rows], brute_force(docs))
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all((0 < row.score <= 1) if row.labels else row.score == 0 for row in rows)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(mentions_df)
    )


def collect_spans(spark, texts, *scan_args):
    rows = (
        scan_licenses(make_documents_df(spark, enumerate(texts)), *scan_args)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.label, span.start, span.end, round(span.score, 2)) for span in row.spans]
        for row in rows
    ]


def test_query_matches_brute_force(spark, folder):
    assert_matches_brute_force(spark, folder, load_documents(folder))


def test_edge_cases_match_brute_force(spark, tmp_path):
    texts = [
        "MIT-License mit_license",
        "mİt license",
        "general public general public license",
        "mit",
    ]
    texts += ["apache licenseé 🙂", f"{random_text(50_000, 0)} Apache\nLICENSE"]
    docs = [
        *edge_case_documents(),
        *enumerate(texts, 20),
        (None, texts[0]),
        (20, texts[0]),
        (20, texts[-1]),
    ]
    make_documents_df(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_brute_force(spark, str(tmp_path), docs)


def test_neighbouring_diagonals_merge_into_one_verified_span(spark):
    words = random_text(40, 1).split()
    texts = [
        ["before", *words, "between", *words],
        [*words[:10], "two", "more", *words[10:25], *words[26:]],
        words[:20],
        [*words[20:], *words[:20]],
    ]
    actual = collect_spans(
        spark, map(" ".join, texts), [Template("own", " ".join(words), agreement=0.8)]
    )
    assert actual == [
        [("own", 1, 41, 1.0), ("own", 42, 82, 1.0)],
        [("own", 0, 41, 0.95)],
        [],
        [],
    ]


def test_detects_every_notice_with_one_word_substituted(spark):
    tokenized_notices = [normalized_words(notice.text) for notice in NOTICES]
    texts = [
        " ".join([*words[:12], "changed", *words[13:]]) for words in tokenized_notices
    ]
    for notice, spans in zip(NOTICES, collect_spans(spark, texts), strict=True):
        assert any(
            label == notice.label and 0.9 < score < 1 for label, *_, score in spans
        )


def test_score_includes_matching_runs_shorter_than_ngram(spark):
    # The edits are synthetic.
    words = normalized_words(NOTICES[-1].text)
    substituted = [
        "changed" if pos in (3, 21) else word for pos, word in enumerate(words)
    ]
    shifted = ["before", *words[:2], "added", *words[2:22], *words[23:], "after"]
    below_threshold = [
        "changed" if pos in (1, 3, 5, 7, 21, 23) else word
        for pos, word in enumerate(words)
    ]
    actual = collect_spans(
        spark, map(" ".join, [substituted, shifted, below_threshold])
    )
    assert actual == [[("unlicense", 0, 25, 0.92)], [("unlicense", 1, 26, 0.96)], []]


def best_match_score(words, template_words):
    best_score = 0
    for start in range(len(words)):
        row = [0] * (len(template_words) + 1)
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [0]
            for pos, expected in enumerate(template_words):
                row.append(
                    max(row[-1], prev_row[pos + 1], prev_row[pos] + (word == expected))
                )
            best_score = max(best_score, row[-1] / max(length, len(template_words)))
    return best_score


def test_edited_notice_scores_match_brute_force(spark):
    # The edits are synthetic.
    rng = random.Random(0)
    notice = NOTICES[0]
    texts = []
    template_words = normalized_words(notice.text)
    for _ in range(200):
        words = (
            ["before"] * rng.randrange(3) + template_words + ["after", "the", "license"]
        )
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["changed", *template_words], k=rng.randrange(3)
            )
        texts.append(words)
    expected_scores = [best_match_score(words, template_words) for words in texts]
    actual = [
        [span[-1] for span in spans]
        for spans in collect_spans(spark, map(" ".join, texts), [notice])
    ]
    assert actual == [
        [round(score, 2)] if score >= notice.agreement else []
        for score in expected_scores
    ]


def test_empty_inputs(spark):
    assert collect_spans(spark, []) == []
    assert collect_spans(spark, ["MIT License"], []) == [[]]
    with pytest.raises(ValueError, match="no gram"):
        collect_spans(spark, [], [Template("blank", "...")])
