"""Near-duplicate detection using SimHash (Charikar, 2002) and the pigeonring principle (Qin and Xiao, 2018).

The 64 bits form a ring of ``distance + 1`` segments. If two fingerprints differ in at most ``distance`` bits, there
is a starting segment from which every chain of consecutive segments stays within its proportional share of that
distance. A single segment's share is under one bit, so candidates are bucketed by each segment's exact value. Longer
chains from that segment prune the candidate pairs, and only the remaining pairs get the full Hamming distance check.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm import arrays
from modelyard.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from modelyard.llm.frames import (
    DOC_KEY_COLUMNS,
    to_keyed_docs,
    broadcast_or_salted_join,
    from_keyed_docs,
    settle,
)
from modelyard.llm.texts import WHITESPACE_WORD_PATTERN, Texts, block_udf
from modelyard.operators.joins import union_all

_BITS = 64
_SEED = 42
_MAX_PAIRS_PER_BATCH = 500_000


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a signed long. A bit is set if it is set in the XXH64 of over half the shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count each time. A text
    with fewer than ``shingle_words`` words forms a single shingle. Null text or text with no words yields zero.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle_words}.")
    return block_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``distance`` bits. Null texts and texts with no words share
    fingerprint zero. Rows with null ids are matched normally; a component containing only such rows has a null
    component id. Long texts are read in full. Duplicate rows are preserved, other columns are ignored, and empty
    input yields empty output.
    """
    fingerprints = settle(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    grouped = _with_component_min(fingerprints, F.col("doc_id"), distance)
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Null ids sort last. If the retained row has exact duplicates, only one copy is kept.
    """
    keyed_docs = to_keyed_docs(docs)
    fingerprints = keyed_docs.groupBy(
        *DOC_KEY_COLUMNS, fingerprint("text", shingle_words).alias("fingerprint")
    ).count()
    grouped = _with_component_min(
        settle(fingerprints), F.struct(*DOC_KEY_COLUMNS), distance
    )
    flagged = grouped.select(
        *DOC_KEY_COLUMNS,
        "count",
        (F.col("least") == F.struct(*DOC_KEY_COLUMNS)).alias("leads"),
    )
    duplicates = settle(flagged.filter("count > 1 OR NOT leads"))
    deduplicated = broadcast_or_salted_join(
        keyed_docs, duplicates.select(*DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "anti"
    )
    repeated_canonical_keys = duplicates.filter("leads").select(*DOC_KEY_COLUMNS)
    if not repeated_canonical_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            broadcast_or_salted_join(
                keyed_docs, repeated_canonical_keys, DOC_KEY_COLUMNS, "semi"
            ).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return from_keyed_docs(deduplicated, docs)


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, max_bucket_rows: int = 2048
) -> DataFrame:
    """Return edges that connect, directly or transitively, all ``fingerprint`` pairs within ``distance`` bits.

    Fingerprints are deduplicated first. Buckets larger than ``max_bucket_rows`` are split without losing matches:
    their members differ only in bits outside the bucket key, so a matching pair must agree on one of ``distance + 1``
    disjoint subsets of those bits. Each bucket emits a spanning forest rather than all matching pairs.
    """
    if not 0 <= distance < 16:
        raise ValueError(f"The distance must be from 0 to 15 bits, not {distance}.")
    segment_masks = F.array(
        *(
            F.lit(int(mask)).cast("long")
            for mask in _consecutive_segment_masks(distance)[0].view(np.int64)
        )
    )
    candidates = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("*", F.posexplode(segment_masks).alias("segment", "mask"))
    )
    bucket = F.xxhash64(
        "segment", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bounded_buckets = []
    while True:
        candidates = candidates.withColumn("bucket", bucket)
        splittable = candidates.filter(F.bit_count(F.bitwise_not("mask")) > distance)
        oversized_buckets = settle(
            splittable.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_rows)
            .select("bucket")
        )
        if oversized_buckets.isEmpty():
            break
        bounded_buckets.append(
            broadcast_or_salted_join(candidates, oversized_buckets, "bucket", "anti")
        )
        extended = broadcast_or_salted_join(
            candidates, oversized_buckets, "bucket", "semi"
        ).withColumn("mask", F.explode(_extend_masks(distance)))
        candidates = settle(extended.drop("bucket").distinct())
    buckets = (
        union_all([*bounded_buckets, candidates])
        .drop("mask")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_find_bucket_edges, distance=distance), EDGE_SCHEMA
    )


def _with_component_min(
    fingerprints: DataFrame, value: Column, distance: int
) -> DataFrame:
    """Add a ``least`` column with the minimum ``value`` in each row's connected component."""
    roots = connected_components(
        find_hamming_edges(fingerprints, distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = broadcast_or_salted_join(
        fingerprints, roots, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min(value).alias("least"), F.count("*").alias("size")
    )
    component_mins = settle(components.filter("size > 1").drop("size"))
    return broadcast_or_salted_join(
        with_roots, component_mins, "root", "left"
    ).withColumn("least", F.coalesce("least", value))


def _extend_masks(distance: int) -> Column:
    """Return ``distance + 1`` masks, each extending ``mask`` with a disjoint subset of its unset bits."""
    bits = F.expr(f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))")
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)

    def extend_mask(subset_index: Column) -> Column:
        subset_bits = F.filter(
            unset_bits, lambda _, i: i % (distance + 1) == subset_index
        )
        return F.aggregate(subset_bits, "mask", lambda mask, bit: mask.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(distance)), extend_mask)


def _compute_fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    words = texts.lower_ascii().words(WHITESPACE_WORD_PATTERN)
    nonempty_rows = np.flatnonzero(words.counts)
    widths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - widths + 1
    shingles = words.phrases(
        arrays.ranges(words.firsts[nonempty_rows], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        shingle_counts.sum(),
    )
    offsets = arrays.lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(_BITS, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), offsets)
        fingerprints[nonempty_rows] |= (2 * votes > shingle_counts).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _consecutive_segment_masks(distance: int) -> np.ndarray:
    """Return bitmasks where entry ``[n, i]`` covers ``n + 1`` consecutive ring segments starting at segment ``i``."""
    segment_bits = np.array_split(
        np.uint64(1) << np.arange(_BITS, dtype=np.uint64), distance + 1
    )
    segment_masks = np.array([bits.sum() for bits in segment_bits])
    return np.bitwise_or.accumulate(
        [np.roll(segment_masks, -shift) for shift in range(distance + 1)]
    )


def _find_bucket_edges(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    chain_masks = _consecutive_segment_masks(distance)
    for batch in arrays.rebatch_by_group(batches, ["bucket"], 10_000):
        fingerprints = batch["fingerprint"].to_numpy()
        segments = batch["segment"].to_numpy()
        bucket_starts, bucket_sizes = arrays.group_starts_and_sizes(
            arrays.group_start_mask(batch["bucket"].to_numpy())
        )
        rows = np.arange(len(batch))
        pair_counts = np.repeat(bucket_starts + bucket_sizes, bucket_sizes) - rows - 1
        for row_slice in arrays.slice_by_budget(pair_counts, _MAX_PAIRS_PER_BATCH):
            left = np.repeat(rows[row_slice], pair_counts[row_slice])
            right = arrays.ranges(rows[row_slice] + 1, pair_counts[row_slice])
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            for chain_length in range(2, distance + 1):
                threshold = chain_length * distance // (distance + 1)
                candidates = np.flatnonzero(
                    np.bitwise_count(
                        diff_bits & chain_masks[chain_length - 1][segments[left]]
                    )
                    <= threshold
                )
                left = left[candidates]
                right = right[candidates]
                diff_bits = diff_bits[candidates]
            is_match = np.bitwise_count(diff_bits) <= distance
            yield contract_to_stars(
                fingerprints[left[is_match]], fingerprints[right[is_match]]
            )
