"""NumPy helpers for ragged data: ranges, groups of consecutive equal values and Arrow list arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of group starts: the first row and each row that differs from the previous one in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for values in columns:
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def group_starts_and_sizes(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each group, given a mask of group starts."""
    starts = np.flatnonzero(is_group_start)
    return starts, np.diff(starts, append=len(is_group_start))


def singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in single-row groups, given a mask of group starts."""
    return is_group_start & np.roll(is_group_start, -1)


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open span."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.concatenate([[0], ends])[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flattened(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into row indices and values. Null lists are treated as empty."""
    return (
        lengths_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by numeric ``keys`` to about ``target_rows`` rows each, without splitting a group."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts, sizes = group_starts_and_sizes(
            group_start_mask(*(batch[key].to_numpy() for key in keys))
        )
        for group_slice in slice_by_budget(sizes[:-1], target_rows):
            yield batch[starts[group_slice.start] : starts[group_slice.stop]]
        pending = batch[starts[-1] :] if len(starts) else None
    if pending is not None:
        yield pending
