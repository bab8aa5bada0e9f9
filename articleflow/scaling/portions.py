"""Chunked processing of Arrow batches, so that Python worker memory does not grow with batch size.

Spark passes up to 10,000 rows per batch. Parsing or scoring them uses many times their size in memory, and an
executor runs one worker per core for each Python operator in a stage.
"""

import math
from collections.abc import Callable, Iterator
from functools import wraps
from typing import TypeVar

import pyarrow as pa

MAX_CHUNK_BYTES = 1 << 20
# Even an empty text produces a full vector, so a byte limit alone does not bound memory.
MAX_CHUNK_ROWS = 1_000

Rows = TypeVar("Rows", pa.Array, pa.Table)


def iter_chunks(*columns: Rows) -> Iterator[tuple[Rows, ...]]:
    """Yield aligned, zero-copy slices of equal-length columns in order. An oversized row gets its own chunk."""
    num_rows = len(columns[0])
    num_bytes = sum(column.nbytes for column in columns)
    num_chunks = math.ceil(max(num_rows / MAX_CHUNK_ROWS, num_bytes / MAX_CHUNK_BYTES))
    if min(num_rows, num_chunks) <= 1:
        yield columns
        return
    chunk_size = math.ceil(num_rows / num_chunks)
    for start in range(0, num_rows, chunk_size):
        yield from iter_chunks(*(column.slice(start, chunk_size) for column in columns))


def in_portions(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Decorate an Arrow UDF to process each batch via ``iter_chunks``. A row's result must not depend on other rows."""

    @wraps(function)
    def wrapper(*columns: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [function(*chunk) for chunk in iter_chunks(*columns)]
        )
        # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()
        return results

    return wrapper
