"""Arithmetic on array<double> columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from matinee.kernels.arrays import to_lists, to_matrix


def dot(left: str, right: str) -> Column:
    """Compute the dot product of two equal-length arrays, given as SQL expressions. Null if either is null."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    )


def leading_dots(left: str, right: str, prefix_lengths: Sequence[int | None]) -> Column:
    """Return an array of dot products, one per prefix length (None for the full vector). Null input yields zeros.

    Spark interprets `dot` element by element. For 100-dimensional vectors, Arrow batches are several times faster.
    """

    @arrow_udf("array<double>")
    def multiply(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        is_valid = np.asarray(left_vectors.is_valid()) & np.asarray(
            right_vectors.is_valid()
        )
        products = to_matrix(left_vectors.filter(is_valid)) * to_matrix(
            right_vectors.filter(is_valid)
        )
        dots = np.zeros((len(is_valid), len(prefix_lengths)))
        dots[is_valid] = np.column_stack(
            [products[:, :length].sum(axis=1) for length in prefix_lengths]
        )
        return to_lists(dots)

    return multiply(left, right)
