"""Arithmetic on small square matrices stored in a column as an array of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equivalent to 2^256 steps: enough for a five-state chain to converge even if every transition
# along the way was observed only once in 2^63.
_SQUARINGS = 256


def vector_sum(vector: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def _vector_matrix_product(vector: Column, matrix: Column) -> Column:
    scaled = F.zip_with(
        vector, matrix, lambda weight, row: F.transform(row, lambda x: weight * x)
    )
    zeros = F.array_repeat(F.lit(0.0), F.size(vector))
    return F.aggregate(
        scaled, zeros, lambda acc, row: F.zip_with(acc, row, lambda x, y: x + y)
    )


def matrix_product(left: Column, right: Column) -> Column:
    """Multiply two matrices."""
    return F.transform(left, lambda row: _vector_matrix_product(row, right))


def matrix_power(matrix: Column, exponent: Column) -> Column:
    """Raise a matrix to ``exponent``, which must be at least 1."""
    return F.aggregate(F.array_repeat(matrix, exponent - 1), matrix, matrix_product)


def long_run_matrix(transitions: Column) -> Column:
    """Compute a Markov chain's long-run distributions, with row ``i`` starting from state ``i``.

    Uses the lazy chain ``(P + I) / 2``, which has the same stationary distributions and converges
    even if the original chain is periodic.
    """

    def square(matrix: Column, _: Column) -> Column:
        # Renormalize the rows; otherwise the row-sum error would double with every squaring.
        product = matrix_product(matrix, matrix)
        return F.transform(
            product, lambda row: F.transform(row, lambda x: x / vector_sum(row))
        )

    lazy_chain = F.transform(
        transitions,
        lambda row, i: F.transform(row, lambda x, j: (x + (i == j).cast("int")) / 2),
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(_SQUARINGS)), lazy_chain, square)
