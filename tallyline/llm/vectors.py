"""Validation and arithmetic helpers for vector columns."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null with no null, infinite or NaN values. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm as a double."""
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )


def as_matrix(values: np.ndarray, bounds: np.ndarray, width: int = 1) -> np.ndarray:
    """Convert flattened vectors to rows, zero-padded to the longest one and at least ``width``."""
    lengths = np.diff(bounds)
    has_value = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, dtype=values.dtype)
    matrix[has_value] = values
    return matrix


def rescale_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale each row by a power of two to a magnitude near 1; return the float64 rows and norms.

    This preserves cosine similarity exactly and prevents overflow or underflow when squaring.
    """
    matrix = matrix.astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    return matrix, np.linalg.norm(matrix, axis=1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit L2 norm. Rows must be nonzero."""
    matrix, norms = rescale_rows(matrix)
    return matrix / norms[:, None]
