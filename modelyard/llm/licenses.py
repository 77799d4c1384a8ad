"""Find license names and notices by diagonal voting, using only DataFrame functions.

Every word k-gram in a document is joined on its hash to the template positions where it occurs. Each match votes for
a diagonal: the document position minus the template position. A verbatim copy puts all votes on one diagonal, while
insertions and deletions shift them to neighbouring diagonals, which are merged into a band. A non-verbatim band is only
a candidate span and is verified against the document's words. Document text is shuffled only if the candidate bands are
too large to broadcast.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.llm.frames import (
    DOC_KEY_COLUMNS,
    to_keyed_docs,
    broadcast_or_salted_join,
    settle,
)
from modelyard.llm.license_templates import STANDARD_TEMPLATES, Template
from modelyard.llm.texts import ALNUM_WORD_PATTERN
from modelyard.operators.joins import lookup_join
from modelyard.runtime import create_literal_df


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = STANDARD_TEMPLATES, k: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``spans``, with spans sorted by position.

    A span has ``start`` and ``end`` word offsets, the ``template`` index, its ``label``, and a ``score``: the number of
    words matching in order, divided by the longer of the template and span lengths. Only ASCII letters are lowercased,
    and non-alphanumeric ASCII characters delimit words. A template shorter than ``k`` words is a single n-gram.
    One matching n-gram is enough to trigger a search for a span.

    Null and empty texts have no words and no spans. Ids may be null, duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output. Long texts are not truncated.
    """
    keyed_docs = to_keyed_docs(docs.select("doc_id", "text"))
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(ALNUM_WORD_PATTERN), 0)
    template_words = [
        re.findall(ALNUM_WORD_PATTERN, template.text.encode().lower().decode())
        for template in templates
    ]
    bands = _find_diagonal_bands(
        _match_ngrams(
            keyed_docs.select(*DOC_KEY_COLUMNS, words.alias("words")),
            _build_template_ngrams(templates, template_words, k),
        )
    )
    bands = settle(bands.filter("is_verbatim OR template.agreement < 1"))
    exact_spans = bands.filter("is_verbatim").select(
        *DOC_KEY_COLUMNS, _build_span(F.col("start"), F.col("end"), F.lit(1.0))
    )

    band = F.struct("template", "low", "high", "start", "end")
    candidate_bands = settle(
        bands.filter("NOT is_verbatim")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(band).alias("bands"))
    )
    candidate_docs = broadcast_or_salted_join(
        keyed_docs.drop("others"), candidate_bands, DOC_KEY_COLUMNS, "inner"
    ).withColumn("words", words)
    fuzzy_spans = _verify_bands(
        candidate_docs.select(*DOC_KEY_COLUMNS, "words", F.inline("bands")),
        template_words,
    )
    doc_spans = (
        exact_spans.union(fuzzy_spans)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )

    # Counting words needs no lowercasing, as long as the pattern also matches A-Z.
    n_words = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")
    ).cast("long")
    word_counts = keyed_docs.select(
        *DOC_KEY_COLUMNS, "others.doc_id", n_words.alias("n_words")
    )
    return (
        word_counts.join(doc_spans, DOC_KEY_COLUMNS, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .drop(*DOC_KEY_COLUMNS)
    )


def _build_template_ngrams(
    templates: Sequence[Template], template_words: list[list[str]], k: int
) -> list[dict]:
    ngrams = []
    for index, (template, words) in enumerate(
        zip(templates, template_words, strict=True)
    ):
        if not words or k < 1:
            raise ValueError(
                f"The template for {template.label!r} has no gram of {k} words or fewer."
            )
        metadata = {
            "template": index,
            "label": template.label,
            "size": len(words),
            "agreement": template.agreement,
        }
        ngrams += [
            metadata | {"offset": i, "expected": words[i : i + k]}
            for i in range(max(len(words) - k, 0) + 1)
        ]
    return ngrams


def _match_ngrams(docs: DataFrame, ngrams: list[dict]) -> DataFrame:
    """Return one row per n-gram match between a document and a template, comparing words to exclude hash collisions."""
    schema = "template int, label string, size int, agreement double, offset int, expected array<string>"
    ngram_lookup = create_literal_df(docs.sparkSession, ngrams, schema).withColumn(
        "hash", F.xxhash64("expected")
    )
    widths = sorted({len(ngram["expected"]) for ngram in ngrams}) or [1]

    # Hashing several columns gives the same result as hashing an array of their values.
    word_cols = [f"word_{i}" for i in range(widths[-1])]
    windows = docs.select("*", F.posexplode_outer("words").alias("position", "word"))
    word_exprs = (
        F.get("words", F.col("position") + i).alias(name)
        for i, name in enumerate(word_cols)
    )
    windows = windows.select(*DOC_KEY_COLUMNS, "position", *word_exprs)
    hashed = windows.withColumn(
        "hash",
        F.explode(F.array(*(F.xxhash64(*word_cols[:width]) for width in widths))),
    )
    words_match = F.slice(F.array(*word_cols), 1, F.size("expected")) == F.col(
        "expected"
    )
    return lookup_join(hashed, ngram_lookup, ["hash"], also=words_match).select(
        *DOC_KEY_COLUMNS,
        F.struct(F.col("template").alias("number"), "label", "size", "agreement").alias(
            "template"
        ),
        (F.col("position") - F.col("offset")).alias("diagonal"),
        F.struct("position", "offset", F.size("expected").alias("width")).alias("vote"),
    )


def _find_diagonal_bands(votes: DataFrame) -> DataFrame:
    """Group diagonals into bands, ``low`` to ``high``, whose gaps do not exceed the template's allowed word mismatches.

    The n-grams that voted for a band lie between ``start`` and ``end``.
    """
    diagonals = votes.groupBy(*DOC_KEY_COLUMNS, "template", "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    window = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    max_gap = (1 - F.col("template.agreement")) * F.col("template.size")
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > max_gap, F.lit(True)
    )
    banded = diagonals.withColumn("opens", is_band_start).withColumn(
        "band", F.count_if("opens").over(window)
    )
    merged = banded.groupBy(*DOC_KEY_COLUMNS, "template", "band").agg(
        F.min("diagonal").alias("low"),
        F.max("diagonal").alias("high"),
        F.min(F.array_min("votes.position")).alias("start"),
        F.max(F.array_max("votes.position") + F.col("votes")[0]["width"]).alias("end"),
        F.every(
            F.size("votes") == F.col("template.size") - F.col("votes")[0]["width"] + 1
        ).alias("is_whole"),
    )
    return merged.withColumn("is_verbatim", F.expr("is_whole AND low = high")).drop(
        "band", "is_whole"
    )


def _verify_bands(bands: DataFrame, template_words: list[list[str]]) -> DataFrame:
    """Return the best ``span`` around each band, if enough of its ``words`` match the template in order."""
    size = F.col("template.size")
    min_score = F.col("template.agreement")
    expected_words = F.from_json(
        F.lit(json.dumps(template_words)), "array<array<string>>"
    )[F.col("template.number")]

    # A span that reaches the minimum score stays within this margin of any diagonal it touches.
    margin = F.least(
        F.ceil(F.try_divide(size, min_score)) - size, F.size("words")
    ).cast("int")
    window_start = F.greatest(F.col("low") - margin, F.lit(0))
    window_words = F.slice(
        "words", window_start + 1, F.col("high") + size + margin - window_start
    )
    windows = bands.withColumns(
        {
            "wording": expected_words,
            "reach": margin,
            "first": window_start,
            "near": window_words,
        }
    ).drop("words")
    n_present = F.size(F.filter("wording", lambda word: F.array_contains("near", word)))

    def find_word_matches(word: Column, index: Column) -> Column:
        # Emit offsets in descending order so that no subsequence uses the same document word twice.
        position = F.col("first") + index
        min_offset = position - F.col("high") - F.col("reach")
        max_offset = position - F.col("low") + F.col("reach")
        offsets = F.filter(
            F.sequence(max_offset, min_offset),
            lambda offset: F.get("wording", offset) == word,
        )
        return F.transform(
            offsets,
            lambda offset: F.struct(position.alias("position"), offset.alias("offset")),
        )

    matches = F.when(
        n_present / size >= min_score, F.flatten(F.transform("near", find_word_matches))
    )
    matched = windows.select(
        *DOC_KEY_COLUMNS,
        "template",
        "start",
        "end",
        F.explode(F.array(matches)).alias("matches"),
    )
    start_matches = F.filter(
        "matches", lambda match: (size - match["offset"]) / size >= min_score
    )
    best_span = F.array_max(
        F.transform(
            F.filter(start_matches, lambda match: match["position"] < F.col("end")),
            _best_span_from,
        )
    )
    spans = matched.select(
        *DOC_KEY_COLUMNS, "template", F.inline(F.array(best_span))
    ).filter(F.col("score") >= min_score)
    return spans.select(
        *DOC_KEY_COLUMNS, _build_span(F.col("start"), F.col("end"), F.col("score"))
    )


def _best_span_from(opening: Column) -> Column:
    """Return the ``score``, ``start`` and ``end`` of the best span starting at one of a band's ``matches``.

    ``tails`` holds the smallest template offset ending a common subsequence of each length (Hunt and Szymanski, 1977).
    """
    start = opening["position"]

    def build_state(tails: Column, score: Column, end: Column) -> Column:
        return F.struct(
            tails.alias("tails"),
            score.alias("score"),
            start.alias("start"),
            end.alias("end"),
        )

    def update_state(acc: Column, match: Column) -> Column:
        offset = match["offset"]
        end = match["position"] + 1
        prefix = F.filter(acc["tails"], lambda tail: tail < offset)
        suffix = F.slice(
            F.filter(acc["tails"], lambda tail: tail >= offset),
            2,
            F.col("template.size"),
        )
        lcs_length = F.size(acc["tails"]) + (
            offset > F.element_at(acc["tails"], -1)
        ).cast("int")
        score = lcs_length / F.greatest("template.size", end - start)
        is_better = (score > acc["score"]) | (acc["end"] <= F.col("start"))
        tails = F.concat(prefix, F.array(offset), suffix)
        return F.when(is_better, build_state(tails, score, end)).otherwise(
            build_state(tails, acc["score"], acc["end"])
        )

    later_matches = F.filter(
        "matches",
        lambda match: (match["position"] > start)
        & (match["offset"] > opening["offset"]),
    )
    initial_state = build_state(
        F.array(opening["offset"]), 1 / F.col("template.size"), start + 1
    )
    return F.aggregate(
        later_matches, initial_state, update_state, lambda acc: acc.dropFields("tails")
    )


def _build_span(start: Column, end: Column, score: Column) -> Column:
    return F.struct(
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
        F.col("template.number").alias("template"),
        "template.label",
        score.alias("score"),
    ).alias("span")
