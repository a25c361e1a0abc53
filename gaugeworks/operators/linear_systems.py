"""Solve one small linear system ``A x = b`` per row, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    arrow_udf,
    col,
    flatten,
    transform,
    when,
    zip_with,
)

from gaugeworks.functions.arrays import can_multiply, dot
from gaugeworks.functions.basic import column

# With floating-point error, singular matrices have a condition number near 1e16, far above this.
_MAX_CONDITION_NUMBER = 1e12
_NUM_REFINEMENT_STEPS = 2


def solve_systems(df: DataFrame, matrix_col: str, rhs_col: str) -> DataFrame:
    """Add ``status``, ``solution`` and ``residual`` (the largest absolute element of ``A x - b``).

    The status is ``invalid`` unless A is square, b matches its size and all elements are finite;
    ``singular`` if the rows of A are linearly dependent, regardless of b; otherwise ``solved``.
    """
    a = column(matrix_col)
    b = column(rhs_col)
    x = col("solution")
    is_valid = col("_valid")
    is_solved = x.isNotNull()
    solve_udf = arrow_udf(_solve_batch, "array<double>")
    residuals = zip_with(
        "_product", b, lambda actual, expected: F.abs(actual - expected)
    )
    return (
        df.withColumn("_valid", can_multiply(a, b) & (array_size(a) == array_size(b)))
        .withColumn(
            "solution", solve_udf(when(is_valid, flatten(a)), when(is_valid, b))
        )
        .withColumn("_product", when(is_solved, transform(a, lambda row: dot(row, x))))
        .withColumns(
            {
                "status": when(is_solved, "solved")
                .when(is_valid, "singular")
                .otherwise("invalid"),
                "residual": when(is_solved, array_max(residuals)),
            }
        )
        .drop("_valid", "_product")
    )


def _solve_batch(matrices: pa.Array, vectors: pa.Array) -> pa.Array:
    """Solve a batch of linear systems, vectorizing over systems of the same size."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy()
    solutions = [None] * len(sizes)
    for size in np.unique(sizes[sizes > 0]):
        indices = np.flatnonzero(sizes == size)
        a = matrices.take(indices).flatten().to_numpy().reshape(-1, size, size)
        b = vectors.take(indices).flatten().to_numpy().reshape(-1, size, 1)
        # Scaling by a power of two is exact and keeps tiny or huge coefficients in range.
        exponent = np.frexp(np.abs(a).max(axis=(1, 2), keepdims=True))[1]
        with np.errstate(all="ignore"):
            a, b = np.ldexp(a, -exponent), np.ldexp(b, -exponent)
            is_nonsingular = np.linalg.cond(a) < _MAX_CONDITION_NUMBER
            a, b = a[is_nonsingular], b[is_nonsingular]
            x = np.linalg.solve(a, b)
            for _ in range(_NUM_REFINEMENT_STEPS):
                x += np.linalg.solve(a, (b - a.astype(np.longdouble) @ x).astype(float))
        for index, solution in zip(indices[is_nonsingular], x[:, :, 0]):
            solutions[index] = solution
    return pa.array(solutions, pa.list_(pa.float64()))
