"""Large matrices: dense ones as one array per row, sparse ones as three columns of row, column and value."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from millwright.columns import Names, as_list, desc
from millwright.functions.hashing import uniform
from millwright.functions.nested import array_literal
from millwright.functions.numbers import exact_sum
from millwright.functions.vectors import array_sum, rowwise, sparse_entries, to_matrix
from millwright.operators.aggregates import AGGREGATES
from millwright.operators.colocation import Colocated
from millwright.operators.pairs import join_in_tiles
from millwright.operators.sorting import top_k
from millwright.operators.stats.moments import sum_over_batches
from millwright.operators.windows import group_transform
from millwright.runtime import (
    bounded_iterations,
    create_local_df,
    make_loop_checkpointer,
    checkpoint_to_parquet,
    get_tuning_setting,
)

_MAX_STEPS = 500


def column_reduce(
    df: DataFrame, vector: str, function: str = "mean", by: Names = ()
) -> DataFrame:
    """Aggregate an array column element-wise per group with ``sum``, ``mean``, ``min``, ``max`` or ``std``."""
    keys = as_list(by)
    return (
        df.select(*keys, posexplode(vector).alias("_at", "_value"))
        .groupBy(*keys, "_at")
        .agg(AGGREGATES[function]("_value").alias("_value"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("_at", "_value")))["_value"].alias(vector))
    )


def block_reduce(
    df: DataFrame, row_number: str, vector: str, height: int, width: int
) -> DataFrame:
    """Downsample a matrix by summing blocks of ``height`` rows and ``width`` columns. Row numbers are 0-based."""
    starts = sequence(lit(1), size(vector), lit(width))
    slice_sums = F.transform(
        starts, lambda start: array_sum(F.slice(vector, start, width))
    ).alias(vector)
    return column_reduce(
        df.select(floor(col(row_number) / height).alias(row_number), slice_sums),
        vector,
        "sum",
        row_number,
    )


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """Multiply two sparse matrices, returning ``i``, ``j`` and ``value``. Skewed inner indices are joined in tiles."""
    products = join_in_tiles(
        a.toDF("i", "k", "left_value"), b.toDF("k", "j", "right_value"), "k"
    )
    return products.groupBy("i", "j").agg(
        F.sum(col("left_value") * col("right_value")).alias("value")
    )


def multiply_sparse_dense(
    entries: DataFrame | Colocated, dense: DataFrame, inner: str, outer: str, width: int
) -> DataFrame:
    """Multiply a sparse matrix by a tall-and-skinny dense matrix stored in the array column ``q``."""
    sums = ", ".join(f"sum(value * q[{i}])" for i in range(width))
    return (
        entries.join(dense, inner).groupBy(outer).agg(expr(f"array({sums})").alias("q"))
    )


def _orthonormalizer(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-13 * eigenvalues.max(initial=0)
    return eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])


def _rayleigh_ritz(
    gram: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply Rayleigh-Ritz extraction to the Gram matrix of [Q, Z], where Q is a basis and Z = A^T A Q.

    Returns the singular values, their vectors in terms of Q, and the next basis in terms of Z.
    """
    width = len(gram) // 2
    to_orthonormal = _orthonormalizer(gram[:width, :width])
    eigenvalues, rotation = np.linalg.eigh(
        to_orthonormal.T @ gram[:width, width:] @ to_orthonormal
    )
    leading = [
        i
        for i in np.argsort(-eigenvalues)[:k]
        if eigenvalues[i] > 1e-11 * eigenvalues.max()
    ]
    return (
        np.sqrt(eigenvalues[leading]),
        to_orthonormal @ rotation[:, leading],
        _orthonormalizer(gram[width:, width:]),
    )


def _has_converged(previous: np.ndarray, values: np.ndarray, tolerance: float) -> bool:
    return (
        not len(values)
        or len(values) == len(previous)
        and np.allclose(previous, values, tolerance, 0)
    )


def _gram(batch: pa.RecordBatch) -> np.ndarray:
    rows = to_matrix(batch[0])
    return rows.T @ rows


def _normal_product(batch: pa.RecordBatch, basis: np.ndarray) -> np.ndarray:
    """Compute the contribution of a batch of sparse rows to A^T A Q. Both Q and the result are transposed."""
    rows, columns, values = sparse_entries(batch[0], batch[1])
    products = (np.bincount(rows, values * vector[columns]) for vector in basis)
    return np.array(
        [
            np.bincount(columns, values * product[rows], basis.shape[1])
            for product in products
        ]
    )


def _subspace_iteration_in_memory(
    entries: DataFrame, top_columns: DataFrame, k: int, tolerance: float, seed: int
) -> tuple:
    """Run subspace iteration on a bounded set of columns, keeping the basis in memory.

    Returns the basis, the singular values and the coefficients of the singular vectors in that basis.
    """
    squared_norms = np.array(
        [row.mass for row in top_columns.orderBy("number").collect()]
    )
    grouped = (
        entries.join(top_columns, "column")
        .groupBy("row")
        .agg(collect_list(struct("number", "value")).alias("list"))
    )
    rows = checkpoint_to_parquet(grouped.select("list.number", "list.value"))
    # Scaling the random initialization by each column's squared norm saves about one iteration.
    product = (
        np.random.default_rng(seed).normal(size=(len(squared_norms), 2 * k + 10))
        * squared_norms[:, None]
    )
    values = np.zeros(0)
    for _ in bounded_iterations(_MAX_STEPS, "Subspace iteration"):
        basis = np.linalg.qr(product)[0]
        product = (
            sum_over_batches(
                rows, partial(_normal_product, basis=basis.T.copy()), basis.size
            )
            .reshape(-1, len(basis))
            .T
        )
        augmented = np.hstack([basis, product])
        previous = values
        values, coefficients, _ = _rayleigh_ritz(augmented.T @ augmented, k)
        if _has_converged(previous, values, tolerance):
            break
    return basis, values, coefficients


def _subspace_iteration_distributed(
    entries: DataFrame, basis: DataFrame, width: int, k: int, tolerance: float
) -> tuple:
    """Run subspace iteration on any number of columns, keeping the basis in a DataFrame of ``column`` and ``q``."""
    values = np.zeros(0)
    checkpoint = make_loop_checkpointer()
    for _ in bounded_iterations(_MAX_STEPS, "Subspace iteration"):
        product = multiply_sparse_dense(
            entries,
            multiply_sparse_dense(entries, basis, "column", "row", width),
            "row",
            "column",
            width,
        )
        augmented = checkpoint(basis.join(product.toDF("column", "z"), "column"))
        gram = sum_over_batches(
            augmented.select(concat("q", "z")), _gram, 4 * width * width
        ).reshape(2 * width, 2 * width)
        previous = values
        values, coefficients, to_next_basis = _rayleigh_ritz(gram, k)
        if _has_converged(previous, values, tolerance):
            break
        basis = augmented.select(
            "column",
            rowwise(
                lambda z, transform=to_next_basis: z @ transform, "z", "array<double>"
            ).alias("q"),
        )
        width = to_next_basis.shape[1]
    return augmented, values, coefficients


def _loadings(
    basis: DataFrame, values: np.ndarray, coefficients: np.ndarray
) -> DataFrame:
    """Return the singular vectors in long format, each signed so that its largest-magnitude loading is positive."""
    vectors = rowwise(lambda q: q @ coefficients, "q", "array<double>")
    entries = checkpoint_to_parquet(
        basis.select("column", posexplode(vectors).alias("at", "loading"))
    )
    return group_transform(
        entries, "at", flip=F.max("loading") < -F.min("loading")
    ).select(
        (col("at") + 1).alias("component"),
        "column",
        array_literal(values, "double")[col("at")].alias("singular_value"),
        when(col("flip"), -col("loading")).otherwise(col("loading")).alias("loading"),
    )


def truncated_svd(
    matrix: DataFrame, k: int, tolerance: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Compute the ``k`` leading right singular vectors of a sparse matrix, or fewer if its rank is lower.

    Returns the 1-based ``component``, the matrix column, the ``singular_value`` and the ``loading``. Uses subspace
    iteration with Rayleigh-Ritz extraction until the relative change in every singular value is within ``tolerance``.
    It runs first on the columns with the largest norms, where each iteration is one pass with no shuffle. If there are
    more columns than fit in memory, that result warm-starts a join-based iteration over all columns.
    """
    spark = matrix.sparkSession
    limit = get_tuning_setting(matrix.sparkSession, "svdColumnsInMemory", 100_000)
    entries = checkpoint_to_parquet(matrix.toDF("row", "column", "value"))
    squared_norms = entries.groupBy("column").agg(
        exact_sum(F.pow("value", 2)).alias("mass")
    )
    top_norms = top_k(squared_norms, [desc("mass"), "column"], limit + 1).collect()
    column_ddl = f"column {entries.dtypes[1][1]}"
    indexed_rows = [(*row, index) for index, row in enumerate(top_norms[:limit])]
    initial_basis = np.zeros((0, 0))
    values = np.zeros(0)
    coefficients = np.zeros((0, 0))
    if top_norms:
        top_columns = create_local_df(
            spark, indexed_rows, f"{column_ddl}, mass double, number int"
        )
        initial_basis, values, coefficients = _subspace_iteration_in_memory(
            entries, top_columns, k, tolerance, seed
        )
    basis = create_local_df(
        spark,
        zip((row.column for row in top_norms), initial_basis.tolist()),
        f"{column_ddl}, q array<double>",
    )
    if len(top_norms) > limit:
        width = 2 * k + 10
        padded = [
            coalesce(get("q", i), 1e-4 * (uniform("column", seed=seed + i) - 0.5))
            for i in range(width)
        ]
        basis = checkpoint_to_parquet(
            squared_norms.join(basis, "column", "left").select(
                "column", array(*padded).alias("q")
            )
        )
        basis, values, coefficients = _subspace_iteration_distributed(
            entries, basis, width, k, tolerance
        )
    return _loadings(basis, values, coefficients).withColumnRenamed(
        "column", matrix.columns[1]
    )
