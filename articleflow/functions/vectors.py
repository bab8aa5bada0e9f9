"""Validation, arithmetic and Arrow/NumPy conversion for vectors stored as arrays."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    flatten,
    greatest,
    lit,
    size,
    when,
)

from articleflow.scaling.portions import in_portions
from articleflow.schemas import DIMS

_PACKED_DTYPE = "<f4"


def vector_fault(vector: Column, dims: int = DIMS) -> Column:
    """Return the reason a vector is invalid for cosine search, or null if it is valid."""
    # array_contains returns null if there is no match and the array contains a null. Unlike a lambda, it supports codegen.
    has_nan_or_null = coalesce(
        array_contains(vector, lit(math.nan).cast("float")), lit(True)
    )
    max_abs = greatest(array_max(vector), -array_min(vector))
    return (
        when(vector.isNull(), "no_vector")
        .when(size(vector) != dims, "wrong_dims")
        .when(has_nan_or_null | (max_abs == math.inf), "bad_value")
        .when(vector == array_repeat(lit(0).cast("float"), dims), "zero_vector")
    )


def is_valid_vector(vector: Column, dims: int = DIMS) -> Column:
    return vector_fault(vector, dims).isNull()


def to_features(vector: Column, nested: bool = False) -> Column:
    """Convert an array to a dense MLlib vector, flattening it first if ``nested`` is set."""
    return array_to_vector(flatten(vector) if nested else vector)


def sum_vectors(vector: Column, weight: Column | None = None) -> Column:
    """Sum equal-length arrays element-wise across rows, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector), weight))


def cosine(left: Column, right: Column, dims: int = DIMS) -> Column:
    """Compute the row-wise cosine similarity of two vector columns, or null if either vector is invalid."""

    @arrow_udf("double")
    @in_portions
    def row_cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        both_valid = np.asarray(a.is_valid()) & np.asarray(b.is_valid())
        scores = np.zeros(len(a))
        scores[both_valid] = (
            to_normalized_matrix(a.filter(both_valid), dims)
            * to_normalized_matrix(b.filter(both_valid), dims)
        ).sum(axis=1)
        return pa.array(scores, mask=~both_valid)

    return row_cosine(
        when(is_valid_vector(left, dims), left),
        when(is_valid_vector(right, dims), right),
    )


def pack(vector: Column) -> Column:
    """Serialize non-null, equal-length vectors as packed float32 bytes.

    Spark caches, hashes and writes arrays element by element, but handles a binary value in one operation.
    """

    @arrow_udf("binary")
    @in_portions
    def vector_bytes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in to_matrix(vectors).astype(_PACKED_DTYPE)],
            pa.binary(),
        )

    return vector_bytes(vector)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dims: int | None = None
) -> np.ndarray:
    """Convert non-null, equal-length vectors (Arrow lists or packed bytes) to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_nested(vectors.type):
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        values = np.frombuffer(
            b"".join(vectors.to_numpy(zero_copy_only=False)), _PACKED_DTYPE
        )
    return values.astype(np.float64).reshape(
        len(vectors), dims or (len(values) // max(len(vectors), 1))
    )


def to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, dims: int | None = None
) -> np.ndarray:
    """Convert vectors with ``to_matrix`` and L2-normalize each row."""
    return l2_normalize(to_matrix(vectors, dims))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array, preserving the element type."""
    num_rows, dims = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * dims, matrix.ravel()
    )
