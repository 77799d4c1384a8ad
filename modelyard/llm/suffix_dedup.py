"""Exact substring deduplication using a distributed, depth-limited radix sort of suffixes.

Only the first ``length`` bytes of a suffix, its *window*, are compared. After sorting to that depth, groups of equal
suffixes are exactly the duplicate windows. To distribute the sort without shuffling ``length`` bytes per suffix:

1. Each window is bucketed by the bytes at its *anchor*, the position with the minimum hash (its minimizer). The anchor
   depends only on the window's content, so equal windows share a bucket. Adjacent windows usually share an anchor too,
   and are shuffled together as one *run* of text.
2. A run in a singleton bucket has no duplicate windows, so only the remaining candidates are read and shuffled.
   Identical runs are collapsed into one row with a count.
3. A bucket too large for one task is split using a longer key around the anchor, until it fits.
4. Each task sorts the suffixes in its buckets and emits the unique windows. All other windows are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import arrays
from modelyard.llm.frames import (
    DOC_KEY_COLUMNS,
    broadcast_or_salted_join,
    from_keyed_docs,
    settle,
)
from modelyard.llm.occurrences import Corpus, shared
from modelyard.llm.radix_sort import sort_suffixes
from modelyard.llm.texts import (
    BLOCK_BYTES,
    Texts,
    block_udf,
    iter_text_blocks,
    iter_slices,
    window_starts,
)
from modelyard.operators.joins import union_all

_RUN_SCHEMA = "origin struct<owner: long, variant: long, start: long>, lead long, bytes binary, copies long"
_RUNS_PER_SORT = 1000


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, bucket_runs: int = 800
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once in the corpus.

    Text is treated as UTF-8. All occurrences are removed, including overlapping ones and those within one document;
    matches never cross document boundaries. Returns every row with ``kept``, the remaining bytes, which may end
    mid-character, and ``removed``, the maximal removed spans as ``start`` and ``end``. ``bucket_runs`` limits per-task
    memory and does not affect the result.

    Null text is treated as empty. Each row is a separate document, even if its ``doc_id`` is null or the row is a
    duplicate. Other columns are preserved unless their names collide with an output column. Long texts are read in
    full. Empty input produces empty output.
    """
    if not 0 < length < 2**16:
        raise ValueError(f"The length must be from 1 to 65535 bytes, not {length}.")
    processor = _WindowProcessor(length)
    corpus = Corpus.of(docs)
    candidates = corpus.find(processor.anchored_runs, shared)
    runs = corpus.texts_with(candidates).mapInArrow(processor.read_runs, _RUN_SCHEMA)
    unique_windows = (
        _assign_bounded_buckets(runs, processor, bucket_runs)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(processor.unique_windows, "owner long, variant long, place long")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list("place").alias("unique"))
    )
    keyed_docs = corpus.rows_with(
        settle(candidates.join(unique_windows, DOC_KEY_COLUMNS, "left"))
    )
    has_candidates = F.col("places").isNotNull()
    dedup_udf = block_udf(
        processor.cut, "kept binary, removed array<struct<start: long, end: long>>"
    )
    keyed_docs = keyed_docs.withColumn(
        "cut", dedup_udf(F.when(has_candidates, F.col("text")), "places", "unique")
    )
    kept_bytes = F.when(has_candidates, F.col("cut.kept")).otherwise(
        F.coalesce("text", F.lit("")).cast("binary")
    )
    return from_keyed_docs(
        keyed_docs, docs, {"kept": kept_bytes, "removed": F.col("cut.removed")}
    )


def _assign_bounded_buckets(
    runs: DataFrame, processor: _WindowProcessor, bucket_runs: int
) -> DataFrame:
    """Deduplicate runs and assign a ``bucket`` of at most ``bucket_runs`` runs, keeping equal windows together.

    Windows whose anchors fall in the same band of ``band_width`` offsets all contain ``length - band_width + 1`` bytes
    around the anchor, which form the bucket key. At width one the key is the whole window, so splitting always terminates.
    """
    band_width, bounded_dfs = processor.reach, []
    while True:
        offset_in_band = F.col("lead") % band_width
        bucket_key = F.substring(
            "bytes", (offset_in_band + 1).cast("int"), processor.length - band_width + 1
        )
        distinct_runs = runs.groupBy("bytes", "lead").agg(
            F.sum("copies").alias("copies"),
            *(
                F.min(f"origin.{name}").alias(name)
                for name in (*DOC_KEY_COLUMNS, "start")
            ),
        )
        origin = F.struct(*DOC_KEY_COLUMNS, "start").alias("origin")
        bucket = F.xxhash64(
            F.lit(band_width), F.col("lead") - offset_in_band, bucket_key
        ).alias("bucket")
        runs = settle(distinct_runs.select(origin, "lead", "bytes", "copies", bucket))
        oversized_buckets = settle(
            runs.groupBy("bucket")
            .count()
            .filter(F.col("count") > bucket_runs)
            .select("bucket")
        )
        if band_width == 1 or oversized_buckets.isEmpty():
            return union_all([*bounded_dfs, runs])
        bounded_dfs.append(
            broadcast_or_salted_join(runs, oversized_buckets, "bucket", "anti")
        )
        band_width = -(-band_width // 8)
        runs = _split_into_bands(
            broadcast_or_salted_join(runs, oversized_buckets, "bucket", "semi"),
            processor.length,
            band_width,
        )


def _split_into_bands(runs: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split runs so that the anchor offsets of each run's windows fall in a single band of size ``band_width``."""
    first_offset = F.col("lead")
    last_offset = first_offset - (F.length("bytes") - length)
    bands = runs.withColumn(
        "band",
        F.explode(
            F.sequence(
                last_offset - last_offset % band_width,
                first_offset,
                F.lit(band_width).cast("long"),
            )
        ),
    )
    max_offset = F.least(first_offset, F.col("band") + band_width - 1)
    min_offset = F.greatest(last_offset, "band")
    return bands.select(
        F.col("origin")
        .withField("start", F.col("origin.start") + first_offset - max_offset)
        .alias("origin"),
        max_offset.alias("lead"),
        F.substring(
            "bytes",
            (first_offset - max_offset + 1).cast("int"),
            (max_offset - min_offset + length).cast("int"),
        ).alias("bytes"),
        "copies",
    )


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side operations on windows of ``length`` bytes.

    A *place* is a run's location packed into one integer: its start, its ``lead`` (the anchor's offset in its first
    window) and its size in windows.
    """

    length: int

    @property
    def key_bytes(self) -> int:
        """Length in bytes of the bucket key, which starts at the anchor."""
        return min(64, (self.length + 1) // 2)

    @property
    def reach(self) -> int:
        """Number of possible anchor positions in a window."""
        return self.length - self.key_bytes + 1

    def anchored_runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's key (a hash of the bytes at its anchor), row index and packed location."""
        block_runs = map(
            partial(self._runs_from, texts), range(0, len(texts.data) + 1, BLOCK_BYTES)
        )
        starts, anchors, sizes = map(np.concatenate, zip(*block_runs, strict=True))
        anchor_bytes = iter_slices(texts.data, anchors, anchors + self.key_bytes)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, anchor_bytes), np.uint64)
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        return (
            keys[None],
            rows,
            self._place(starts - texts.offsets[rows], anchors - starts, sizes),
        )

    def read_runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Extract the bytes of the runs listed in each document's ``places``."""
        for batch in batches:
            for row_slice, texts in iter_text_blocks(batch["text"]):
                locations = self._locate(batch["places"][row_slice])
                for chunk in arrays.slice_by_budget(
                    locations[-1] + self.length, 4 * BLOCK_BYTES
                ):
                    rows, starts, anchor_offsets, sizes = (
                        values[chunk] for values in locations
                    )
                    origin = arrays.to_struct_array(
                        **{
                            name: batch[name][row_slice].take(rows)
                            for name in DOC_KEY_COLUMNS
                        },
                        start=starts,
                    )
                    starts = texts.offsets[rows] + starts
                    run_bytes = list(
                        iter_slices(
                            texts.data, starts, starts + sizes + self.length - 1
                        )
                    )
                    copies = np.ones_like(rows)
                    yield pa.record_batch(
                        {
                            "origin": origin,
                            "lead": anchor_offsets,
                            "bytes": run_bytes,
                            "copies": copies,
                        }
                    )

    def unique_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of complete buckets and yield the packed locations of windows that occur only once."""
        for batch in arrays.rebatch_by_group(batches, ["bucket"], _RUNS_PER_SORT):
            runs = Texts.of(batch["bytes"])
            starts = window_starts(runs.offsets, self.length)
            rows = arrays.lengths_to_segment_ids(
                np.diff(runs.offsets) - self.length + 1
            )
            order, is_group_start = sort_suffixes(
                runs,
                starts,
                arrays.group_start_mask(batch["bucket"].to_numpy()[rows]),
                self.length,
            )
            is_unique = batch["copies"].to_numpy()[rows] == 1
            is_unique[order[~arrays.singleton_mask(is_group_start)]] = False
            starts, rows = starts[is_unique], rows[is_unique]
            group_starts, sizes = arrays.group_starts_and_sizes(
                arrays.group_start_mask(rows, starts - np.arange(len(starts)))
            )
            owners, variants, run_starts = (
                batch["origin"].take(rows[group_starts]).flatten()
            )
            places = self._place(
                run_starts.to_numpy()
                + starts[group_starts]
                - runs.offsets[rows[group_starts]],
                0,
                sizes,
            )
            yield pa.record_batch(
                {"owner": owners, "variant": variants, "place": places}
            )

    def cut(
        self, texts: Texts, candidate_places: pa.ListArray, unique_places: pa.ListArray
    ) -> pa.Array:
        """Remove the non-unique windows of the candidate runs."""
        duplicates = texts.runs(
            self._marked(texts, candidate_places) & ~self._marked(texts, unique_places)
        )
        removal_mask = arrays.span_coverage_mask(
            len(texts.data), duplicates.starts, duplicates.ends + self.length - 1
        )
        spans = texts.runs(removal_mask)
        doc_offsets = texts.offsets[spans.rows]
        removed_spans = arrays.to_list_array(
            spans.firsts,
            arrays.to_struct_array(
                start=spans.starts - doc_offsets, end=spans.ends - doc_offsets
            ),
        )
        return arrays.to_struct_array(
            kept=texts.without(removal_mask).to_arrow(), removed=removed_spans
        )

    def _runs_from(
        self, texts: Texts, first: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, anchor and size of each run of windows starting in the block at byte offset ``first``."""
        data = texts.data[first : first + BLOCK_BYTES + self.length - 1]
        block = Texts(data, np.clip(texts.offsets - first, 0, len(data)))
        # Pack the hash at each position into the high 32 bits, and the position into the low 32 bits as a tiebreaker.
        min_hashes = (
            block.eight_bytes() >> np.uint64(8 * max(8 - self.key_bytes, 0))
        ) * np.uint64(0x9E3779B97F4A7C15)
        min_hashes &= np.uint64(0xFFFFFFFF00000000)
        min_hashes |= np.arange(len(data), dtype=np.uint64)
        span = 1
        while span < self.reach:
            step = min(span, self.reach - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        starts = window_starts(block.offsets, self.length)
        anchors = min_hashes[starts].astype(np.uint32)
        group_starts, sizes = arrays.group_starts_and_sizes(
            arrays.group_start_mask(anchors)
        )
        return (
            first + starts[group_starts],
            first + anchors[group_starts].astype(np.int64),
            sizes,
        )

    def _place(
        self, starts: np.ndarray, anchor_offsets: np.ndarray | int, sizes: np.ndarray
    ) -> np.ndarray:
        return (starts * self.reach + anchor_offsets) * self.reach + sizes - 1

    def _locate(
        self, places: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unpack ``places`` into row indices, starts, anchor offsets and sizes."""
        rows, packed = arrays.flattened(places)
        start_and_offset, size_minus_one = np.divmod(packed, self.reach)
        return rows, *np.divmod(start_and_offset, self.reach), size_minus_one + 1

    def _marked(self, texts: Texts, places: pa.ListArray) -> np.ndarray:
        """Return a mask of the byte positions where a window in ``places`` starts."""
        rows, starts, _, sizes = self._locate(places)
        return arrays.span_coverage_mask(
            len(texts.data),
            texts.offsets[rows] + starts,
            texts.offsets[rows] + starts + sizes,
        )
