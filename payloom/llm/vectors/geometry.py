"""Vector utilities for Spark array columns and NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(column: str) -> Column:
    """Check that a vector is non-null, non-empty and non-zero, and has no null or non-finite elements."""
    # Spark sorts NaN above infinity.
    max_abs = F.greatest(F.array_max(column), -F.array_min(column))
    has_no_nulls = ~F.exists(column, lambda x: x.isNull())
    return F.coalesce((max_abs > 0) & (max_abs < math.inf) & has_no_nulls, F.lit(False))


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def group_by_dimension(batch: pa.RecordBatch, column: str) -> dict[int, pa.RecordBatch]:
    """Group the rows of a batch by the dimension of the vector in ``column``."""
    lengths = batch[column].value_lengths().to_numpy()
    return {
        length: batch.filter(pa.array(lengths == length))
        for length in np.unique(lengths).tolist()
    }


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalized rows and their original norms, scaling first to avoid overflow. Zero rows stay zero."""
    scale = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(scale > 0, scale, 1)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.maximum(norms, 1), (norms * scale).ravel()


def random_rotation(
    input_dim: int, output_dim: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a random angle-preserving matrix that maps row vectors to ``output_dim >= input_dim`` dimensions."""
    q, r = np.linalg.qr(rng.standard_normal((output_dim, input_dim)))
    return (q * np.sign(r.diagonal())).T
