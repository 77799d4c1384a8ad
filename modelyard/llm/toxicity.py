"""Toxicity severity grading using cumulative-link ordinal regression on sparse text features.

Features are counts of *terms*: words and word prefixes, which generalize to inflected forms missing from the labelled
data. Counts are log-scaled and weakly normalized by text length, so that a long text neither dilutes a few insults nor
accumulates incidental matches. Spark counts all terms in a bounded sample of labelled texts and selects those
associated with a grade above the lowest. The regression is fitted on these, and the small model scores each full text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import ordinal
from modelyard.llm.arrays import to_list_array, to_struct_array, flattened
from modelyard.llm.frames import to_keyed_docs, from_keyed_docs, settle
from modelyard.llm.texts import ALNUM_WORD_PATTERN, Texts, block_udf, iter_text_blocks
from modelyard.runtime import ensure_min_parallelism

_PREFIX_CHARS = (3, 4, 5, 6)
# Floor on the word count used for length normalization, so that a single word cannot dominate a short text.
_MIN_TEXT_LENGTH = 100
# Critical value of the G statistic at p = 0.01 with one degree of freedom.
_G_TEST_THRESHOLD = 6.63
# Minimum ratio of a term's rate in toxic vs. non-toxic texts. Common, weakly associated words add cost but no signal.
_MIN_LIFT = 4


@dataclass(frozen=True)
class TrainingSettings:
    """Training uses up to ``sample_rows`` labelled texts and ``max_terms`` terms, with ``l1`` and ``l2`` penalties."""

    sample_rows: int = 20_000
    max_terms: int = 2048
    l1: float = 0.2
    l2: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model whose term ``weights`` are shared by the ordered ``thresholds`` between ascending ``grades``."""

    terms: list[str]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def predict(self, texts: Texts) -> pa.Array:
        """Return each text's expected grade, median grade, and probability of a grade above the lowest."""
        rows, term_ids, values = _TermIndex.of(texts).features(self.terms)
        scores = np.bincount(rows, values * self.weights[term_ids], len(texts))
        p_above = ordinal.sigmoid(scores[:, None] - self.thresholds)
        return to_struct_array(
            severity=self.grades[0] + p_above @ np.diff(self.grades),
            grade=self.grades[(p_above > 0.5).sum(axis=1)],
            p_toxic=p_above[:, :1].sum(axis=1),
        )


def fit_on_grades(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SeverityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has an integer ``grade`` in ``labels``; the lowest is non-toxic.

    Null texts and labels with a null id or grade are ignored. Repeated texts and labels are deduplicated, keeping the
    highest grade. With fewer than two distinct grades, the model classifies nothing as toxic.
    """
    terms, grades, examples = _build_examples(
        docs, labels.select("doc_id", F.col("grade").cast("long")), settings
    )
    return _fit_model(terms, grades, examples, settings)


def fit_on_flags(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> SeverityModel:
    """Like :func:`fit_on_grades`, but derive grades 0, 1 and 2 from binary ``toxic`` labels.

    An initial binary fit scores each text. Toxic texts that score above the toxic median are graded as severe.
    """
    flags = labels.select(
        "doc_id", (F.col("toxic").cast("long") > 0).cast("long").alias("grade")
    )
    terms, grades, examples = _build_examples(docs, flags, settings)
    if len(grades) == 2:
        weights, _ = ordinal.fit(examples, len(terms), settings.l1, settings.l2)
        scores = examples.scores(weights)
        is_toxic = examples.grades > 0
        examples = replace(
            examples,
            grades=examples.grades
            + (is_toxic & (scores > np.median(scores[is_toxic]))),
        )
        grades = np.unique(examples.grades)
    return _fit_model(terms, grades, examples, settings)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected ``severity``, median ``grade``, ``p_toxic`` and ``toxic`` (``p_toxic > 0.5``) to every row.

    Null and empty texts are scored as having no words. Null ids and duplicate rows are allowed. Other columns are kept
    unless an output column has the same name. Long texts are not truncated. Empty input yields empty output.
    """
    results = {
        name: F.col("verdict")[name] for name in ("severity", "grade", "p_toxic")
    }
    return from_keyed_docs(
        _score_documents(docs, model),
        docs,
        results | {"toxic": results["p_toxic"] > 0.5},
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return from_keyed_docs(
        _score_documents(docs, model).filter("verdict.p_toxic <= 0.5"), docs
    )


def _score_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    predict = block_udf(model.predict, "severity double, grade long, p_toxic double")
    return to_keyed_docs(docs).withColumn("verdict", predict("text"))


def _fit_model(
    terms: list[str],
    grades: np.ndarray,
    examples: ordinal.Examples,
    settings: TrainingSettings,
) -> SeverityModel:
    if len(grades) < 2:
        return SeverityModel([], np.zeros(0), np.zeros(0), np.append(grades, 0)[:1])
    weights, thresholds = ordinal.fit(examples, len(terms), settings.l1, settings.l2)
    nonzero_ids = np.flatnonzero(weights)
    return SeverityModel(
        [terms[i] for i in nonzero_ids], weights[nonzero_ids], thresholds, grades
    )


def _build_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[list[str], np.ndarray, ordinal.Examples]:
    """Return the selected terms, the distinct grades, and the sampled examples encoded as indices into both."""
    labelled = labels.dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = labelled.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"
    ).limit(settings.sample_rows)
    texts = (
        docs.select("doc_id", F.col("text").cast("string"))
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    texts = settle(
        texts.groupBy("text")
        .agg(F.max("grade").alias("grade"))
        .withColumn("order", F.xxhash64("text"))
    )
    # An id can map to any number of texts, so limiting the ids does not limit the texts.
    max_hash = (
        texts.select("order")
        .orderBy("order")
        .limit(settings.sample_rows)
        .agg(F.max("order"))
        .first()[0]
    )
    sample = ensure_min_parallelism(texts.filter(F.col("order") <= F.lit(max_hash)))

    terms = _select_significant_terms(sample, settings.max_terms)
    vector = block_udf(
        partial(_vectorize, terms), "features array<long>, values array<double>"
    )("text").alias("vector")
    table = sample.select("grade", "order", vector).toArrow().sort_by("order")
    (rows, features), (_, values) = map(
        flattened, table["vector"].combine_chunks().flatten()
    )
    grades, grade_ids = np.unique(table["grade"].to_numpy(), return_inverse=True)
    return terms, grades, ordinal.Examples(rows, features, values, grade_ids)


def _select_significant_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select terms strongly overrepresented in texts above the lowest grade, ordered by descending G statistic."""
    grade_counts = dict(sample.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return []
    n = sum(grade_counts.values())
    n_toxic = sum(grade_counts.values()) - grade_counts[min(grade_counts)]
    flagged = sample.select("text", (F.col("grade") > min(grade_counts)).alias("toxic"))
    counts = (
        flagged.mapInArrow(_count_terms, "term string, texts long, toxic long")
        .groupBy("term")
        .sum()
    )
    texts = F.col("sum(texts)")
    toxic = F.col("sum(toxic)")

    def log_lik(hits: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (hits, trials - hits)
        )

    g_stat = 2 * (
        log_lik(toxic, texts)
        + log_lik(n_toxic - toxic, n - texts)
        - log_lik(F.lit(n_toxic), F.lit(n))
    )
    has_min_lift = toxic / n_toxic >= _MIN_LIFT * (texts - toxic) / (n - n_toxic)
    significant = (
        counts.filter(has_min_lift)
        .withColumn("g", g_stat)
        .filter(F.col("g") >= _G_TEST_THRESHOLD)
    )
    return [
        row.term
        for row in significant.orderBy(F.desc("g"), "term").limit(max_terms).collect()
    ]


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per block of texts, both overall and among toxic texts."""
    for batch in batches:
        for block_slice, texts in iter_text_blocks(batch["text"]):
            term_index = _TermIndex.of(texts)
            terms = term_index.forms.drop_null().unique()
            rows, term_ids, _ = term_index.features(terms)
            is_toxic = batch["toxic"][block_slice].to_numpy(zero_copy_only=False)[rows]
            n_texts, n_toxic = (
                np.bincount(ids, minlength=len(terms))
                for ids in (term_ids, term_ids[is_toxic])
            )
            yield pa.record_batch({"term": terms, "texts": n_texts, "toxic": n_toxic})


def _vectorize(terms: list[str], texts: Texts) -> pa.Array:
    rows, term_ids, values = _TermIndex.of(texts).features(terms)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return to_struct_array(
        features=to_list_array(offsets, term_ids), values=to_list_array(offsets, values)
    )


@dataclass(frozen=True)
class _TermIndex:
    """The text index (``rows``) and word id (``words``) of each token in a block, plus each distinct word's terms.

    ``forms`` holds the distinct words followed by their prefixes of each length, with null where a word is too short.
    """

    rows: np.ndarray
    words: np.ndarray
    forms: pa.Array
    scales: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _TermIndex:
        """Build the index, tokenizing texts into lowercased runs of Unicode letters, marks and digits."""
        lowered = pa.array(
            [
                text.decode(errors="replace").lower()
                for text in texts.to_arrow().to_pylist()
            ]
        )
        words = Texts.of(
            pc.replace_substring_regex(lowered, r"[^\x00-\x7F\pL\pM\pN]", " ")
        ).words(ALNUM_WORD_PATTERN)
        encoded = words.to_arrow().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.string())
        forms = [vocabulary]
        for n in _PREFIX_CHARS:
            prefixes = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, n), "-", ""
            )
            forms.append(
                pc.if_else(
                    pc.greater_equal(pc.utf8_length(vocabulary), n), prefixes, None
                )
            )
        scales = (_MIN_TEXT_LENGTH / np.maximum(words.counts, _MIN_TEXT_LENGTH)) ** 0.25
        return cls(
            words.rows, encoded.indices.to_numpy(), pa.concat_arrays(forms), scales
        )

    def features(
        self, terms: list[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix for ``terms`` as (row, term index, value) arrays, sorted by row."""
        term_lookup = (
            pc.index_in(self.forms, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        term_lookup = term_lookup.reshape(1 + len(_PREFIX_CHARS), -1)
        matched = np.flatnonzero((term_lookup >= 0).any(axis=0)[self.words])
        term_ids = term_lookup[:, self.words[matched]]
        cells, counts = np.unique(
            (self.rows[matched] * len(terms) + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        rows, term_ids = np.divmod(cells, len(terms))
        return rows, term_ids, (1 + np.log(counts)) * self.scales[rows]
