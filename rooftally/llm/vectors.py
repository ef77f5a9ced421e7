"""Vector helpers shared by the embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantised components represent integer multiples of 1 / QUANTISATION_SCALE.
QUANTISATION_SCALE = 256


def is_finite(vector_col: str, max_magnitude: float = np.inf) -> Column:
    """Check that a vector is non-null and every component is a number with absolute value below ``max_magnitude``."""
    return F.forall(
        vector_col, lambda component: F.abs(component.cast("double")) < max_magnitude
    ).eqNullSafe(True)


def quantise(vector_col: str, scale: int = QUANTISATION_SCALE) -> Column:
    """Scale a vector and floor it to integers, so that sums and products are exact."""
    return F.transform(
        vector_col, lambda component: F.floor(scale * component.cast("double"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
