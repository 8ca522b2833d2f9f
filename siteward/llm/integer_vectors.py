"""Embedding vectors as small integers, so that distances, sums and ties are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 64
# Integers stay below this, so that a squared distance over some hundred components fits 64 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, scale: int, dimensions: int = DIMENSIONS) -> DataFrame:
    """The rows of ``vectors`` with ``vector``: floor(scale * x) for each component x of ``embedding``.

    Rows are left out if their vector is NULL, has another length than ``dimensions``, or holds a component that is
    NULL, not finite or so large (131,072 at a scale of 1,024) that distances would not fit 64 bits.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & usable).withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    )


def as_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """An Arrow column of integer vectors, with a row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
