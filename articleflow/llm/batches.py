"""Helpers for converting between Arrow batches and NumPy arrays within tasks, in bounded-size chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses about 20x the input size in memory, and an executor runs one Python worker per core.
MAX_CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit`` each. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with ``chunk_slices``, based on the byte size of a string or binary column.

    Python workers are reused across tasks, so unused Arrow memory is released after each batch.
    """
    for batch in batches:
        for chunk_slice in chunk_slices(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[chunk_slice]
        pa.default_memory_pool().release_unused()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data``. ``offsets`` are measured in elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def columns_to_numpy(
    rows: pa.StructArray | pa.RecordBatch | pa.Table, *names: str
) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    get_column = rows.field if isinstance(rows, pa.StructArray) else rows.column
    return [get_column(name).to_numpy(zero_copy_only=False) for name in names]


def gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Concatenate the byte ranges given by ``starts`` and ``sizes``."""
    view = memoryview(data)
    byte_ranges = [
        view[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    return np.frombuffer(b"".join(byte_ranges), np.uint8)
