"""Deduplicate passages across documents using recompression, keeping them in the earliest document.

1. Rounds of recompression assign each word window a high-level symbol shared by identical windows.
2. Shuffling those symbols finds the windows whose symbol occurs more than once. Only these can be duplicates.
3. Candidates are verified with a 128-bit digest of their words, and removed if they occur in an earlier document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    to_struct_array,
    span_coverage_mask,
    flattened,
    lengths_to_offsets,
    ranges,
)
from modelyard.llm.frames import from_keyed_docs
from modelyard.llm.occurrences import Corpus, seen_earlier, shared
from modelyard.llm.recompression import core_symbols
from modelyard.llm.texts import WHITESPACE_WORD_PATTERN, Texts, block_udf, window_starts


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, so the first document containing a passage keeps all its occurrences. Returns every row with the remaining
    ``text``, plus ``n_words`` and ``n_removed``. Words are removed with their trailing whitespace; the rest is unchanged.

    Null and empty texts are unchanged and have zero words. Null ids sort last. Rows with the same id are not
    deduplicated against each other. Other columns are preserved unless their names collide with an output column.
    Long texts are read in full. Empty input yields empty output.
    """
    count_columns = {name: F.col("cut")[name] for name in ("n_words", "n_removed")}
    return from_keyed_docs(_deduplicate_passages(docs, window), docs, count_columns)


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Like :func:`remove_repeated_passages`, but keep only the input columns and drop rows that lose all their words.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    deduplicated = _deduplicate_passages(docs, window).filter(
        "cut.n_removed = 0 OR cut.n_removed < cut.n_words"
    )
    if "n_chars" not in docs.columns:
        return from_keyed_docs(deduplicated, docs)
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return from_keyed_docs(
        deduplicated,
        docs,
        {
            "n_chars": F.when(F.col("cut.n_removed") > 0, text_length).otherwise(
                deduplicated.others.n_chars
            )
        },
    )


def _deduplicate_passages(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError(f"A window has at least one word, not {window}.")
    corpus = Corpus.of(docs)
    candidates = corpus.find(partial(_core_symbol_keys, window=window), shared)
    duplicates = corpus.find(
        partial(_window_digest_keys, window=window), seen_earlier, among=candidates
    )
    remove_words_udf = block_udf(
        partial(_remove_repeated_words, window=window),
        "text binary, n_words long, n_removed long",
    ).asNondeterministic()
    keyed_docs = corpus.rows_with(duplicates).withColumn(
        "cut", remove_words_udf("text", "places")
    )
    return keyed_docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), F.col("cut.text").cast("string"))
    )


def _core_symbol_keys(
    texts: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, row index and location of each run of windows that share a core symbol.

    The location packs the index of the run's first word and its window count into one integer.
    """
    words = texts.words(WHITESPACE_WORD_PATTERN)
    encoded = words.to_arrow().dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded.indices.to_numpy()]
    symbols, starts, sizes = core_symbols(
        word_hashes, window_starts(words.firsts, window), window
    )
    rows = words.rows[starts]
    return symbols[None], rows, (starts - words.firsts[rows]) * window + sizes - 1


def _window_digest_keys(
    texts: Texts, stretches: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the digest, row index and first word index of each window in the candidate runs (``stretches``)."""
    words = texts.words(WHITESPACE_WORD_PATTERN)
    rows, locations = flattened(stretches)
    run_starts, extra_windows = np.divmod(locations, window)
    rows = np.repeat(rows, extra_windows + 1)
    starts = ranges(run_starts, extra_windows + 1)
    phrases = words.phrases(words.firsts[rows] + starts, window)
    digests = np.fromiter(map(xxhash.xxh3_128_digest, phrases), "S16", len(rows))
    return digests.view(np.int64).reshape(-1, 2).T, rows, starts


def _remove_repeated_words(
    texts: Texts, repeats: pa.ListArray, window: int
) -> pa.Array:
    words = texts.words(WHITESPACE_WORD_PATTERN)
    rows, word_offsets = flattened(repeats)
    starts = words.firsts[rows] + word_offsets
    removal_mask = span_coverage_mask(len(words), starts, starts + window)
    ends = np.minimum(
        np.append(words.starts, len(texts.data))[1:], texts.offsets[1:][words.rows]
    )
    deduplicated = texts.without(
        span_coverage_mask(
            len(texts.data), words.starts[removal_mask], ends[removal_mask]
        )
    )
    return to_struct_array(
        text=deduplicated.to_arrow(),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(removal_mask)[words.firsts]),
    )
