"""Embedding vectors as compact rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a vector must be to take part anywhere.
USABLE = "embedding is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"


def vector_rows(vectors: DataFrame, convert: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(vec_id, dims, norm, v)``: each vector after ``convert`` as bytes of 64-bit numbers.

    Vectors that are null or empty or hold null or non-finite components are
    left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [convert(x.values.to_numpy(zero_copy_only=False)) for x in batch["embedding"]]
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], pa.array([len(x) for x in found], pa.int32()),
                pa.array([float(np.sqrt(x.astype(float) @ x.astype(float))) for x in found], pa.float64()),
                pa.array([x.tobytes() for x in found], pa.binary())], ["vec_id", "dims", "norm", "v"])

    return (vectors.where(USABLE).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
            .mapInArrow(pack, "vec_id long, dims int, norm double, v binary"))


def matrix(values, dtype) -> np.ndarray:
    """The vectors of a column of bytes as the rows of one array."""
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)
