"""Find the positions of duplicate keys in a corpus that has about as many keys as words.

Each task runs a map-side combine (``sift``) on the entries of each block of texts: it marks duplicates and leaves about
one entry per key unresolved. Unresolved entries are shuffled into buckets by key, and the bucket count scales with the
corpus. Each bucket is combined again as it streams in, so a task holds only the distinct keys of one bucket, regardless
of key frequency. Matches are then shuffled into buckets by document.

Entries are the columns of an integer matrix. Its rows are one or more 64-bit key words, a state, a document key
(see :func:`modelyard.llm.frames.to_keyed_docs`) and a position, an integer whose meaning is up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    singleton_mask,
    to_list_array,
    group_start_mask,
    group_starts_and_sizes,
    lengths_to_offsets,
)
from modelyard.llm.exchange import (
    PACK_SCHEMA,
    Exchange,
    coalesce_matrices,
    unpack_buckets,
)
from modelyard.llm.frames import (
    DOC_KEY_COLUMNS,
    to_keyed_docs,
    broadcast_or_salted_join,
    settle,
)
from modelyard.llm.texts import iter_text_blocks
from modelyard.operators.joins import skew_join, union_all

# A rule takes entries sorted by key and a mask of each key's first entry. It updates their states in place.
OccurrenceRule = Callable[[np.ndarray, np.ndarray], None]
KeyExtractor = Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]

_STATE, _OWNER = -4, -3
# A witness is a match that must still be compared with other entries for its key. A settled entry is a final match.
_OPEN, _WITNESS, _SETTLED = 0, 1, 2
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
# Fibonacci hashing: this odd golden-ratio multiplier spreads consecutive ids evenly over the 64-bit range.
_HASH_MULTIPLIER = 0x61C8864680B583EB


def shared(entries: np.ndarray, opens: np.ndarray) -> None:
    """Mark every entry whose key occurs more than once."""
    entries[_STATE, ~singleton_mask(opens)] = _WITNESS
    entries[_STATE, ~opens] = _SETTLED


def seen_earlier(entries: np.ndarray, opens: np.ndarray) -> None:
    """Mark every entry whose key occurs in a document with a smaller id."""
    starts, sizes = group_starts_and_sizes(opens)
    entries[
        _STATE,
        entries[_OWNER]
        > np.repeat(np.minimum.reduceat(entries[_OWNER], starts), sizes),
    ] = _SETTLED


@dataclass(frozen=True)
class Corpus:
    """Keyed documents and a bucket count derived from their total size.

    ``texts`` holds the rows to search, capped at two copies of each, which is enough to detect a duplicate.
    ``is_crowded`` is true if any id has more than two rows.
    """

    rows: DataFrame
    texts: DataFrame
    n_buckets: int
    is_crowded: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        id_stats = docs.groupBy("doc_id").agg(
            F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n")
        )
        n_bytes, max_rows_per_id = id_stats.agg(F.sum("size"), F.max("n")).first()
        n_buckets = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            (n_bytes or 0) // _TEXT_BYTES_PER_BUCKET,
        )
        keyed_docs = to_keyed_docs(docs, ids_differ=max_rows_per_id == 1)
        is_skewed = (max_rows_per_id or 0) > 2
        texts = keyed_docs.drop("others")
        return cls(
            keyed_docs,
            _limit_to_two_copies(texts) if is_skewed else texts,
            n_buckets,
            is_skewed,
        )

    def rows_with(self, results: DataFrame) -> DataFrame:
        """Left-join all rows to ``results`` on the document key. Copies of a row may be spread across tasks."""
        if self.is_crowded:
            return skew_join(self.rows, results, DOC_KEY_COLUMNS, "left")
        return self.rows.join(results, DOC_KEY_COLUMNS, "left")

    def texts_with(self, positions: DataFrame) -> DataFrame:
        """Return the document key, ``text`` and ``places`` of the documents present in ``positions``."""
        return self.texts.join(positions, DOC_KEY_COLUMNS)

    def find(
        self, keys: KeyExtractor, rule: OccurrenceRule, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the positions matched by ``rule`` as ``places``, materialised with one row per matching document key.

        ``keys`` takes a block of texts, plus their positions from ``among`` if given. It returns a matrix with one
        column of key words per entry, the row index of each entry's text, and each entry's position.
        """
        by_key = Exchange(self.n_buckets, _key_hashes)
        by_document = Exchange(self.n_buckets, _document_hashes)
        docs = (
            self.texts if among is None else self.texts_with(among)
        ).sortWithinPartitions(*DOC_KEY_COLUMNS)
        combine = partial(_apply_rule, rule)
        keyed = by_key.deliver(
            docs.mapInArrow(partial(_scatter, keys, combine, by_key), PACK_SCHEMA),
            combine=combine,
        )
        matches = by_document.deliver(
            keyed.mapInArrow(partial(_gather, combine, by_document), PACK_SCHEMA)
        )
        return settle(
            matches.mapInArrow(
                _collect_positions, "owner long, variant long, places array<long>"
            )
        )


def _limit_to_two_copies(texts: DataFrame) -> DataFrame:
    hot_keys = settle(
        texts.groupBy(*DOC_KEY_COLUMNS).count().filter("count > 2").drop("count")
    )
    if hot_keys.isEmpty():
        return texts
    deduplicated = settle(
        broadcast_or_salted_join(texts, hot_keys, DOC_KEY_COLUMNS, "semi").distinct()
    )
    return union_all(
        [
            broadcast_or_salted_join(texts, hot_keys, DOC_KEY_COLUMNS, "anti"),
            deduplicated,
            deduplicated,
        ]
    )


def _apply_rule(rule: OccurrenceRule, entries: np.ndarray) -> np.ndarray:
    """Apply ``rule`` to all unsettled entries. Keys of settled entries are zeroed to reduce their packed size."""
    is_settled = entries[_STATE] == _SETTLED
    pending = np.flatnonzero(~is_settled)
    pending = entries.take(pending[np.argsort(entries[0, pending])], axis=1)
    if (group_start_mask(*pending[:_STATE]) != group_start_mask(pending[0])).any():
        pending = pending.take(np.lexsort(pending[:_STATE][::-1]), axis=1)
    rule(pending, group_start_mask(*pending[:_STATE]))
    pending[:_STATE] *= pending[_STATE] != _SETTLED
    return (
        np.hstack([pending, entries.compress(is_settled, axis=1)])
        if is_settled.any()
        else pending
    )


def _key_hashes(entries: np.ndarray) -> np.ndarray:
    """Return partition hashes by key, or by document for settled entries so that a hot key does not skew a bucket."""
    return np.where(entries[_STATE] == _SETTLED, _document_hashes(entries), entries[0])


def _document_hashes(entries: np.ndarray) -> np.ndarray:
    return (entries[_OWNER] ^ entries[_OWNER + 1]) * _HASH_MULTIPLIER


def _scatter(
    keys: KeyExtractor, sift: Callable, to: Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, variants, text, *extra_cols = batch.columns
        for block, texts in iter_text_blocks(text):
            key, row_idx, positions = keys(
                texts, *(values[block] for values in extra_cols)
            )
            doc_key = [
                doc_ids[block].to_numpy()[row_idx],
                variants[block].to_numpy()[row_idx],
            ]
            yield to.send(
                sift(
                    np.vstack(
                        [
                            key.view(np.int64),
                            np.full_like(row_idx, _OPEN),
                            *doc_key,
                            positions,
                        ]
                    )
                )
            )


def _gather(
    sift: Callable, to: Exchange, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[np.ndarray]:
        for bucket in unpack_buckets(batches):
            pending = None
            for entries in bucket:
                entries = sift(
                    entries if pending is None else np.hstack([pending, entries])
                )
                pending = entries.compress(entries[_STATE] != _SETTLED, axis=1)
                yield entries[_OWNER:].compress(entries[_STATE] == _SETTLED, axis=1)
            yield pending[_OWNER:].compress(pending[_STATE] == _WITNESS, axis=1)

    return map(to.send, coalesce_matrices(iter_matches()))


def _collect_positions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in unpack_buckets(batches):
        entries = np.hstack(list(bucket))
        doc_ids, variants, positions = entries.take(np.lexsort(entries[1::-1]), axis=1)
        starts, sizes = group_starts_and_sizes(group_start_mask(doc_ids, variants))
        position_lists = to_list_array(lengths_to_offsets(sizes), positions)
        yield pa.record_batch(
            {
                "owner": doc_ids[starts],
                "variant": variants[starts],
                "places": position_lists,
            }
        )
