"""Shuffle entries in binary packs, at volumes where one Spark row per entry would be too expensive.

Entries are the columns of an integer matrix and are hash-partitioned into ``n_buckets``. A pack is a row holding one
mapper's entries for one bucket. With millions of buckets a pack would hold a single entry, so each mapper's fan-out is
capped. Entries are instead routed in multiple hops, each targeting a narrower range of buckets.

An entry's route may depend on the other entries in its batch. A retried task must produce identical packs, since some
reducers have already consumed the original ones. Packs are therefore always received in a deterministic order, and the
first mapper must also read its input in a deterministic order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import group_start_mask, group_starts_and_sizes

PACK_SCHEMA = "bucket long, n int, pack binary"

_FAN_OUT = 4096
_PORTION_ENTRIES = 400_000


@dataclass(frozen=True)
class Exchange:
    """Routes entries with equal ``hashes`` to the same bucket. Hashes must be uniformly distributed int64 values."""

    n_buckets: int
    hashes: Callable[[np.ndarray], np.ndarray]

    def send(self, entries: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Partition entries into packs. Intermediate hops pick a pseudorandom bucket within the target range."""
        hashes = self.hashes(entries)
        span = self._spans()[hop]
        buckets = (
            ((hashes >> 32) + 2**31) * self.n_buckets >> 32
        ) // span * span + hashes.sum() % span
        order = np.argsort(buckets, kind="stable")
        starts, sizes = group_starts_and_sizes(group_start_mask(buckets[order]))
        packs = [
            _pack(entries.take(order[start : start + n], axis=1))
            for start, n in zip(starts, sizes, strict=True)
        ]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]],
                "n": sizes.astype(np.int32),
                "pack": pa.array(packs, pa.binary()),
            }
        )

    def deliver(
        self, packs: DataFrame, combine: Callable[[np.ndarray], np.ndarray] = np.asarray
    ) -> DataFrame:
        """Shuffle packs to their final buckets. ``combine`` can pre-aggregate entries at intermediate hops."""
        for hop in range(1, len(self._spans())):
            packs = self._dealt(packs).mapInArrow(
                partial(self._forward, hop, combine), PACK_SCHEMA
            )
        return self._dealt(packs)

    def _spans(self) -> list[int]:
        """Return, for each hop, the number of buckets over which a final bucket's entries are still spread."""
        spans = [1]
        while spans[0] * _FAN_OUT < self.n_buckets:
            spans.insert(0, spans[0] * _FAN_OUT)
        return spans

    def _forward(
        self, hop: int, combine: Callable, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self.send(combine(entries), hop)
            for bucket in unpack_buckets(batches)
            for entries in bucket
        )

    def _dealt(self, packs: DataFrame) -> DataFrame:
        # Buckets are large and may be few, so assign them round-robin; hash partitioning could cause skew.
        n_partitions = min(
            self.n_buckets,
            int(packs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partition_id = F.pmod("bucket", F.lit(n_partitions)).cast("int")
        partitioned = packs.repartitionById(n_partitions, partition_id).withColumn(
            "turn", F.xxhash64("pack")
        )
        return partitioned.sortWithinPartitions("bucket", "turn").drop("turn")


def unpack_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[np.ndarray]]:
    """Deserialize shuffled packs and yield each bucket's entries in chunks of bounded size."""
    rows = (
        (bucket, _unpack(pack.as_buffer(), n))
        for batch in batches
        for bucket, n, pack in zip(
            batch["bucket"].to_pylist(),
            batch["n"].to_pylist(),
            batch["pack"],
            strict=True,
        )
    )
    return (
        coalesce_matrices(map(itemgetter(1), group))
        for _, group in groupby(rows, itemgetter(0))
    )


def coalesce_matrices(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small entry matrices into fewer, larger ones."""
    buffer, n_buffered = [], 0
    for entries in matrices:
        buffer.append(entries)
        n_buffered += entries.shape[1]
        if n_buffered >= _PORTION_ENTRIES:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _pack(entries: np.ndarray) -> bytes:
    """Serialize entries with bytes grouped by significance, so shuffle compression removes the unused high bytes."""
    return (
        entries.view(np.uint8).reshape(len(entries), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _unpack(pack: pa.Buffer, n: int) -> np.ndarray:
    return (
        np.frombuffer(pack, np.uint8)
        .reshape(-1, 8, n)
        .transpose(0, 2, 1)
        .copy()
        .view(np.int64)[:, :, 0]
    )
