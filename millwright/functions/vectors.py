"""Numeric arrays as columns, and their passage to and from NumPy inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    lit,
    zip_with,
)

from millwright.columns import ColumnLike, as_column


def array_sum(column: ColumnLike) -> Column:
    """The sum of an array's elements."""
    return aggregate(column, lit(0.0), lambda total, element: total + element)


def dot(a: ColumnLike, b: ColumnLike) -> Column:
    """The dot product of two arrays."""
    return array_sum(zip_with(a, b, lambda x, y: x * y))


def squared_distance(a: ColumnLike, b: ColumnLike) -> Column:
    """The squared Euclidean distance between two arrays."""
    return array_sum(zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def is_finite_vector(column: ColumnLike, size: int) -> Column:
    """Whether an array has exactly ``size`` elements, none of them null, NaN or infinite."""
    return (
        (array_size(column) == size)
        & (array_size(array_compact(column)) == size)
        & (array_max(column) < float("inf"))
        & (array_min(column) > float("-inf"))
    )


def double_array(*columns: ColumnLike) -> Column:
    """Several numeric columns as one array of doubles."""
    return F.array(*[as_column(column).cast("double") for column in columns])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """A matrix as an Arrow column with one array per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, np.ravel(matrix)
    )


def sparse_entries(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row number, index and value of every entry of some sparse vectors, given as two Arrow columns of arrays."""
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy())
    return (
        rows,
        indices.flatten().to_numpy().astype(np.int64, copy=False),
        values.flatten().to_numpy(),
    )


def elementwise(function: Callable[..., np.ndarray], *columns: ColumnLike) -> Column:
    """Apply a NumPy function to batches of numeric columns. Nulls go in as NaN, and NaN comes out as null."""

    def run(*arrays: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            result = function(
                *[array.to_numpy(zero_copy_only=False) for array in arrays]
            )
        return pa.array(result, pa.float64(), from_pandas=True)

    return arrow_udf(run, "double")(
        *[as_column(column).cast("double") for column in columns]
    )


def squared_distances(vector: ColumnLike, others: ColumnLike) -> Column:
    """An array of a vector's squared distances to each of an array of vectors; far faster than a lambda function."""

    def run(vectors: pa.Array, lists: pa.Array) -> pa.Array:
        counts = lists.value_lengths().to_numpy()
        gaps = np.repeat(to_matrix(vectors), counts, axis=0) - to_matrix(
            lists.flatten()
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)), np.square(gaps).sum(1)
        )

    return arrow_udf(run, "array<double>")(vector, others)


def rowwise(
    function: Callable[[np.ndarray], np.ndarray],
    vector: ColumnLike,
    dtype: str = "double",
) -> Column:
    """Apply a NumPy function to batches of vectors, which it gets as a matrix. It returns a value or row for each."""

    def run(vectors: pa.Array) -> pa.Array:
        result = function(to_matrix(vectors))
        return pa.array(result) if result.ndim == 1 else from_matrix(result)

    return arrow_udf(run, dtype)(vector)
