"""Embedding rows that can be compared, and their distinct vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors without null or non-finite components that aren't zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding") \
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
               & F.exists("embedding", lambda x: x != 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def cosines(rows: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: float) -> np.ndarray:
    """Cosines of ``rows`` with ``one``; equal rows get equal values wherever they stand."""
    return (rows * one).sum(1) / (sizes * size)
