"""Vectors in tables: which ones can be computed with, and their entries as an array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, limit: float = float("inf")) -> DataFrame:
    """Rows (id, vector) with entries that are all there and within ``limit``, and all of one length.

    Null and empty vectors and those with null, NaN or infinite entries go.  Where lengths
    differ, the most frequent one counts (of equally frequent ones the longest).
    """
    vector = F.col("vector")
    fine = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < limit))
    kept = vectors.select("id", "vector").where(vector.isNotNull() & (F.size(vector) > 0) & fine)
    lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size("vector") == (lengths["length"] if lengths else 0))


def entries(column: pa.Array, length: int) -> np.ndarray:
    """One row of entries per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
