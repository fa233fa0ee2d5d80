"""Conversions between Arrow batches and NumPy arrays within a task, using size-bounded slices."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def iter_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES, row_bytes: int = 32
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes``, adding ``row_bytes`` overhead per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    for start, end in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // target_bytes)
    ):
        yield slice(start, end)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield (key, batch iterator) per group. The input must be sorted by the numeric ``keys``."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, end in pairwise(find_run_offsets(*columns)):
                yield tuple(column[start].item() for column in columns), batch[
                    start:end
                ]

    for key, runs in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack(values: np.ndarray, offsets: Sequence[int] | None = None) -> pa.BinaryArray:
    """Pack numeric values into a binary array, avoiding per-element serialization in Spark."""
    offsets = np.asarray([0, len(values)] if offsets is None else offsets)
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a binary or string array that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (
        np.require(values, requirements="A"),
        (offsets - offsets[0]) // values.itemsize,
    )
