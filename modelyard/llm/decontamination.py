"""Detect benchmark contamination in training documents with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards and builds a suffix array per shard. A binary search for every suffix of
every benchmark item then finds the longest verbatim matches and their positions. The corpus is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import to_list_array, to_struct_array, lengths_to_segment_ids
from modelyard.llm.frames import (
    DOC_KEY_COLUMNS,
    to_keyed_docs,
    broadcast_or_salted_join,
    from_keyed_docs,
    settle,
)
from modelyard.llm.suffix_array import SENTINEL, SuffixArray
from modelyard.llm.texts import ALNUM_WORD_PATTERN, Spans, Texts, block_udf
from modelyard.operators.joins import union_all

_SHARD_BYTES = 4 * 2**20
_MATCHES_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for contamination detection.

    A match requires ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. A document
    is contaminated if matches cover at least one word and at least ``percent`` percent of its words. Items are searched
    in blocks of about ``block_bytes``, with one corpus pass per block; this bounds memory without affecting the result.
    """

    window: int = 13
    percent: float = 5
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"A window has at least one word, not {self.window}.")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``matches``, ``n_hit`` (matched word count) and ``contaminated`` to every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ASCII letters are lowercased, and words are split on
    non-alphanumeric ASCII characters. Each match has a ``start`` in the document, a ``length``, a string ``item_id``
    and an ``item_start``, with offsets and lengths in words. Matches inside a longer match of the same item are omitted.

    Null texts in either input have no words, and ids may be null. Benchmark items are deduplicated, while duplicate
    documents each get a result. Other columns are preserved unless their names collide with an output column. An empty
    benchmark produces no matches, and empty ``docs`` produces no rows. Long texts are not truncated in either input.
    """
    flagged_docs = _flag_contamination(docs, benchmark, rule)
    return from_keyed_docs(
        flagged_docs,
        docs,
        {name: F.col(name) for name in ("n_words", "matches", "n_hit", "contaminated")},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    return from_keyed_docs(
        _flag_contamination(docs, benchmark, rule).filter("NOT contaminated"), docs
    )


def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))).first()[0]
        or 0
    )
    n_blocks = total_bytes // rule.block_bytes + 1

    def search_block(block_index: int) -> Column:
        block = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_blocks)) == block_index
        ).toArrow()
        return block_udf(
            _BenchmarkBlock.of(block, rule.window).search, _MATCHES_SCHEMA, _SHARD_BYTES
        ).asNondeterministic()("text")

    keyed_docs = to_keyed_docs(docs)
    result = keyed_docs.withColumn("found", search_block(0)).select(
        *keyed_docs.columns, "found.*"
    )
    if n_blocks > 1:
        block_matches = (
            keyed_docs.select(
                *DOC_KEY_COLUMNS, F.explode(search_block(i)["matches"]).alias("match")
            )
            for i in range(1, n_blocks)
        )
        extra_matches = (
            union_all(map(settle, block_matches))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(F.collect_set("match").alias("more"))
        )
        result = broadcast_or_salted_join(
            result, settle(extra_matches), DOC_KEY_COLUMNS, "left"
        )
        result = result.withColumn(
            "matches", F.concat("matches", F.coalesce("more", F.array()))
        )
    result = result.withColumn("matches", F.sort_array("matches")).withColumn(
        "n_hit", _count_covered_words(F.col("matches"))
    )
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= rule.percent * F.col("n_words"))
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        return F.struct(
            (acc["n"] + end - F.greatest(acc["end"], match["start"])).alias("n"),
            end.alias("end"),
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("n"), zero.alias("end")), merge_match
    )["n"]


def _encode_words(words: Spans, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as token ids with a sentinel after each text. Returns the tokens and the text offsets into them."""
    tokens = np.insert(words.numbers_in(vocabulary), words.firsts[1:], SENTINEL)
    return tokens, words.firsts + np.arange(len(words.firsts))


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items encoded as token ids. ``least`` holds the minimum match length for each item."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    offsets: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkBlock:
        words = (
            Texts.of(items["text"].combine_chunks())
            .lower_ascii()
            .words(ALNUM_WORD_PATTERN)
        )
        vocabulary = words.to_arrow().unique()
        tokens, offsets = _encode_words(words, vocabulary)
        return cls(
            items["item_id"].combine_chunks(),
            vocabulary,
            tokens,
            offsets,
            np.minimum(words.counts, window),
        )

    def search(self, shard: Texts) -> pa.Array:
        """Return the word count and benchmark matches for each text in the shard."""
        words = shard.lower_ascii().words(ALNUM_WORD_PATTERN)
        tokens, offsets = _encode_words(words, self.vocabulary)
        raw_matches = SuffixArray.build(tokens).longest_matches(
            self.tokens, lengths_to_segment_ids(np.diff(self.offsets)), self.least
        )
        item_indices, positions, item_positions, lengths = raw_matches[
            :, np.argsort(raw_matches[1])
        ]
        matches = to_struct_array(
            start=positions - offsets[np.searchsorted(offsets, positions, "right") - 1],
            length=lengths,
            item_id=self.ids.take(item_indices),
            item_start=item_positions - self.offsets[item_indices],
        )
        return to_struct_array(
            n_words=words.counts,
            matches=to_list_array(np.searchsorted(positions, offsets), matches),
        )
