"""Embeddings as vectors of whole numbers, for results that don't depend on rounding.

A component becomes ``floor(scale * x)``.  Vectors that are null or hold null or
non-finite components have no such form.  Components beyond +-``LARGEST`` count
as that, so that sums of products stay exact in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 22


def whole_vectors(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """``vec_id``, the named other columns and ``vector`` (array<int>) of all usable embeddings."""
    usable = vectors.where(
        "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )
    whole = f"transform(embedding, x -> int(floor(greatest(least(double(x) * {scale}, {LARGEST}), -{LARGEST}))))"
    return usable.select("vec_id", *others, F.expr(whole).alias("vector"))


def padded(rows: DataFrame, width: int) -> DataFrame:
    """Shorter vectors filled up with zeros to ``width`` components."""
    return rows.withColumn("vector", F.expr(f"concat(vector, array_repeat(0, {width} - size(vector)))"))


def matrix(column: pa.Array, kind: type = np.int32) -> np.ndarray:
    """A column of equally long lists, or of such rows as bytes, as a matrix."""
    if pa.types.is_binary(column.type):
        values = np.frombuffer(b"".join(column.to_pylist()), dtype=kind)
    else:
        values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(values) else np.zeros((len(column), 0))


def packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as bytes, which Spark moves and stores much faster than lists."""
    width = rows.shape[1] * rows.itemsize
    column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows).tobytes())])
    return column.cast(pa.binary())
