"""Helpers for columns of numeric vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def dimension(frame: DataFrame, column: str) -> int:
    """The largest length of a vector column; shorter vectors count as ending in zeros."""
    return frame.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column as a matrix with ``size`` columns."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = np.asarray(column.value_lengths())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(column), size))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def sample_vectors(frame: DataFrame, column: str, count: int, size: int) -> np.ndarray:
    """``count`` vectors chosen by a hash, so that reruns agree."""
    rows = frame.select(F.col(column).cast("array<double>").alias("v")).dropDuplicates(["v"])
    rows = rows.orderBy(F.xxhash64("v"), "v").limit(count).collect()
    return np.array([list(r.v) + [0.0] * (size - len(r.v)) for r in rows]).reshape(len(rows), size)
