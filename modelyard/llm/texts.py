"""Text blocks backed by a single buffer, so tasks can process millions of words without a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slice_by_budget,
)

BLOCK_BYTES = 2 * 2**20

# Word patterns: anything delimited by ASCII whitespace, or runs of lowercase letters, digits and non-ASCII characters.
# Java's regex engine matches these forms several times faster than the equivalent negated character classes.
WHITESPACE_WORD_PATTERN = r"\S+"
ALNUM_WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous byte buffer. Text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from the UTF-8 bytes of a string or binary array, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lower_ascii(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, pattern: str) -> Spans:
        """Split into word spans. Like :data:`WHITESPACE_WORD_PATTERN`, ``pattern`` must treat all non-ASCII characters alike."""
        lookup_table = bytes(
            bool(re.match(pattern, chr(byte), re.ASCII)) for byte in range(256)
        )
        return self.runs(np.frombuffer(self.data.translate(lookup_table), bool))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes where ``mask`` is true. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, removal_mask: np.ndarray) -> Texts:
        """Return the texts without the bytes where ``removal_mask`` is true."""
        retained = self.runs(~removal_mask)
        return Texts(
            b"".join(iter_slices(self.data, retained.starts, retained.ends)),
            lengths_to_offsets(retained.lengths)[retained.firsts],
        )

    def eight_bytes(self) -> np.ndarray:
        """View the eight bytes starting at each position as a big-endian uint64, preserving lexicographic order."""
        return np.ndarray(len(self.data), ">u8", self.data + bytes(8), strides=(1,))


@dataclass(frozen=True)
class Spans:
    """Byte ranges ``data[start:end]`` in ascending order. Spans ``firsts[i] : firsts[i + 1]`` belong to text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """Number of spans in each text."""
        return np.diff(self.firsts)

    @property
    def rows(self) -> np.ndarray:
        """Index of the text that contains each span."""
        return lengths_to_segment_ids(self.counts)

    def to_arrow(self) -> pa.Array:
        """Return the spans as an Arrow binary array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return (
            Texts(self.data, boundaries).to_arrow().take(np.arange(1, 2 * len(self), 2))
        )

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each span's index in ``vocabulary``, an array of distinct byte strings, or -1 if absent."""
        return pc.index_in(self.to_arrow(), vocabulary).fill_null(-1).to_numpy()

    def phrases(
        self, start_indices: np.ndarray, counts: np.ndarray | int
    ) -> Iterator[bytes]:
        """Yield a space-joined n-gram of ``counts`` spans for each of ``start_indices``."""
        joined = pc.binary_join(
            to_list_array(np.array([0, len(self)]), self.to_arrow()), b" "
        )[0].as_py()
        offsets = lengths_to_offsets(self.lengths + 1)
        return iter_slices(
            joined, offsets[start_indices], offsets[start_indices + counts] - 1
        )


def window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the start of every sliding window of ``length`` elements that fits between two consecutive offsets."""
    return ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))


def iter_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    """Lazily yield ``data[start:end]`` for each start and end pair."""
    return map(data.__getitem__, map(slice, memoryview(starts), memoryview(ends)))


def iter_text_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield the row slice and texts of each size-bounded block of a column. An oversized text gets its own block."""
    for row_slice in slice_by_budget(
        pc.binary_length(column).fill_null(0).to_numpy(), block_bytes
    ):
        yield row_slice, Texts.of(column[row_slice])


def block_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column and any extra columns, one block at a time."""

    def by_block(*columns: pa.Array) -> pa.Array:
        text, *extra_columns = columns
        blocks = iter_text_blocks(text, block_bytes)
        return pa.concat_arrays(
            [
                func(texts, *(column[row_slice] for column in extra_columns))
                for row_slice, texts in blocks
            ]
        )

    return F.arrow_udf(by_block, return_type)
