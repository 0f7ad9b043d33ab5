"""Embeddings as vectors of whole numbers, whose sums do not depend on how rows are spread."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components from this size up are not taken: squared distances of 8,192 of them must fit a long.
LARGEST = 2.0**18
#: Whole numbers per unit of a component.
STEPS = 64

VECTORS = "vec_id long, x binary"


def usable(embedding: str = "embedding") -> Column:
    """True for vectors that hold finite components below ``LARGEST`` only; false for null and empty ones."""
    fine = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.coalesce(fine & (F.size(embedding) > 0), F.lit(False))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the components times ``STEPS``, rounded down, as packed 32-bit integers.

    Rows whose ``embedding`` is not :func:`usable` are left out; null and repeated ids stay.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            steps = np.floor(np.asarray(lists.flatten(), "f8") * STEPS).astype("<i4")
            ends = 4 * np.cumsum(np.asarray(lists.value_lengths(), "i4"))
            raw = steps.tobytes()
            packed = [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["vec_id", "x"])

    return vectors.where(usable()).select("vec_id", "embedding").mapInArrow(pack, VECTORS)


def unpacked(column: pa.Array) -> np.ndarray:
    """The packed vectors of a column, all of one width, as rows of 64-bit integers."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<i4").reshape(len(rows), -1).astype("i8")


def exact_type(*arrays: np.ndarray) -> str:
    """Fast float arithmetic where inner products of these whole numbers stay exact in it, else integers."""
    most = max((float(np.abs(a).max()) for a in arrays if a.size), default=0.0)
    return "f8" if most < 2.0**19 else "i8"
