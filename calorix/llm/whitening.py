"""Whitening of embeddings: coordinates along the leading principal components, each of unit variance.

The covariance rests on every distinct vector once. Vectors are whole numbers, so its sums are exact and
do not depend on how rows are spread; only a matrix with one row per vector component reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.spectrum import leading_eigenpairs
from calorix.llm.stages import discard, stored_at
from calorix.llm.whole_vectors import exact_type, unpacked, whole_vectors

COMPONENTS = 16
#: Vectors multiplied at once; their products' sums fit 64 bits for all components that are taken.
BLOCK = 2048

SUMS = "total array<decimal(38,0)>"
WHITE = "vec_id long, component int, deviation decimal(38,0), whitened double"


def summed(fit: DataFrame, centre: np.ndarray | None = None) -> np.ndarray:
    """Exact sums over all vectors of ``fit``: of the vectors, or of their products around ``centre``.

    Every task adds up its own rows first and sends one row; Spark adds these per component.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | int = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                x = unpacked(batch.column(0).slice(at, BLOCK))
                if centre is None:
                    part = x.sum(axis=0)
                else:
                    apart = (x - centre).astype(exact_type(x - centre))
                    part = (apart.T @ apart).astype("i8").ravel()
                total = total + part.astype(object)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.decimal128(38, 0)))], names=["total"])

    parts = fit.select("x").mapInArrow(run, SUMS).select(F.posexplode("total"))
    rows = parts.groupBy("pos").agg(F.sum("col").cast("string").alias("total")).collect()
    sums = np.zeros(len(rows), object)
    for r in rows:
        sums[r.pos] = int(r.total)
    return sums


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, dict]:
    """Every vector's coordinates along the leading components, and what the fit found.

    The frame has a row per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``deviation`` (squared distance from the mean, times the square of the number of fitted
    vectors, in whole steps) and ``whitened``. The fit holds ``n``, ``eigenvalues``, ``explained``
    (shares of the whole variance) and ``identity_error``: how far the covariance of the whitened fit
    vectors is from the identity, at most.

    Vectors are ``embedding`` columns, taken as in ``whole_vectors``; of several widths, only the
    one with the most distinct vectors takes part (the larger one on ties). Rows with repeated or
    null ids all get coordinates. Components without variance are left out, so an empty table, or one
    where all vectors are equal, gives no rows.
    """
    spark = vectors.sparkSession
    x = whole_vectors(vectors)
    fit, folder = stored_at(x.select("x").distinct(), "distinct-vectors")
    widths = fit.groupBy(F.length("x").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    if widths is None:
        return spark.createDataFrame([], WHITE), {"n": 0, "eigenvalues": [], "explained": [], "identity_error": 0.0}
    size, n = widths
    fit = fit.where(F.length("x") == size)
    sums = summed(fit)
    centre = np.array([round(Fraction(s, n)) for s in sums], "i8")
    left = sums - n * centre.astype(object)
    products = summed(fit, centre).reshape(len(sums), len(sums))
    discard(spark, folder)
    covariance = ((n * products - np.outer(left, left)) / (n * n)).astype("f8")
    eigenvalues, eigenvectors = leading_eigenpairs(covariance, components)
    scaled = eigenvectors / np.sqrt(eigenvalues)[:, None]
    shift = (left / n).astype("f8")
    # Whitening is linear, so the whitened vectors' covariance follows from that of the vectors.
    identity = scaled @ covariance @ scaled.T - np.eye(len(scaled))
    found = {
        "n": n, "eigenvalues": eigenvalues.tolist(), "explained": (eigenvalues / max(np.trace(covariance), 1e-300)).tolist(),
        "identity_error": float(np.abs(identity).max()) if len(scaled) else 0.0,
    }

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(1, len(scaled) + 1, dtype="i4")
        for batch in batches:
            if not batch.num_rows or not len(scaled):
                continue
            apart = unpacked(batch.column(1)) - centre
            kind = "i8" if n * (float(np.abs(apart).max()) + 1) < 2.0**31 / len(centre) ** 0.5 else object
            exact = n * apart.astype(kind) - left.astype(kind)
            deviation = np.repeat((exact * exact).sum(axis=1), len(scaled)).tolist()
            rows = pa.array(np.repeat(np.arange(len(apart)), len(scaled)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows), pa.array(np.tile(number, len(apart))),
                    pa.array(deviation, pa.decimal128(38, 0)), pa.array(((apart - shift) @ scaled.T).ravel()),
                ],
                names=["vec_id", "component", "deviation", "whitened"],
            )

    return x.where(F.length("x") == size).mapInArrow(project, WHITE), found


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding, with the share of variance that each component explains."""
    rows, fit = whitened_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    shares = [(i, e) for i, e in enumerate(fit["explained"], 1)]
    explained = F.broadcast(spark.createDataFrame(shares, "component int, explained double"))  # one row per component
    return rows.join(explained, "component").select(
        "vec_id", "component", F.lit(fit["n"]).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", "explained", F.lit(fit["identity_error"]).alias("identity_error"),
    )
