"""Embedding vectors as small integers, with exact inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def integer_vectors(rows: DataFrame, *extra: str, column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``vector`` (each component times ``scale``, rounded down) and the ``extra`` columns.

    Rows without an id, without a vector, or with a null or non-finite
    component are left out.  Of rows that repeat an id the one with the smallest
    vector stays (then the smallest ``extra``).
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    first = usable.groupBy("vec_id").agg(F.min(F.struct(whole.alias("vector"), *extra)).alias("row"))
    return first.select("vec_id", "row.*")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros, which change no inner product."""
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(vectors), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out[:, :width]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner product of every row of ``a`` with every row of ``b``, exact for results of up to 63 bits."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64  # floats hold these integers exactly
    return a.astype(kind) @ b.T.astype(kind)
