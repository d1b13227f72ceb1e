"""Embeddings as vectors of small integers, so that products and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Beyond this, sums of products could leave the range of a 64-bit integer.
LARGEST = 2**24


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``vec_id``, ``components`` (array of int: floor(scale * x), x as double) and the columns ``others``.

    Vectors that are null, hold a null or non-finite component or one beyond ``LARGEST`` are left out.
    """
    x = F.transform(vector_col, lambda c: c.cast("double") * scale)
    usable = F.forall(x, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    return vectors.filter(F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c).cast("int")).alias("components"),
        *others)


def as_matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """A column of integer arrays as rows of ``dims`` components; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), dims), np.int64)
    matrix[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix
