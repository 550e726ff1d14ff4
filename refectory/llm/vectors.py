"""Vector columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_complete(vector: Column) -> Column:
    """Whether ``vector`` is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """One row for each vector; vectors shorter than ``dims`` are padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    padded = np.zeros((len(sizes), dims), values.dtype)
    padded[np.arange(dims) < sizes[:, None]] = values
    return padded
