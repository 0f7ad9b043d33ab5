"""Packing documents into fixed-length training sequences along a space-filling curve.

Each document becomes a hashed count vector of its token ids, projected to a few coordinates. The
position of that point on a Hilbert curve orders the corpus, so that documents about the same things
lie next to each other, and the ordered stream of tokens is cut into sequences. Only the last
sequence of the whole corpus can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.stages import running_starts, stored
from calorix.llm.tokens import with_token_ids, word_tokenizer_path

HASH_DIMS = 256
CURVE_DIMS = 4
CURVE_BITS = 12

PIECES = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def hilbert_position(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points (rows) whose coordinates have ``bits`` bits.

    Walks the cube from its coarsest halving to the finest: at each level the cell's corner in Gray
    order gives the next digits, after which coordinates are swapped or mirrored into the frame of
    the cell's own curve.
    """
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    dims = len(axes)
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for i in range(dims):
            upper = (axes[i] & half) != 0
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, dims):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    place = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flip) >> level) & 1
    return place


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Curve position of each document, given as its token ids."""
    sizes = np.array([len(d) for d in documents])
    ids = np.concatenate(documents).astype(np.uint32)
    cell = (ids * np.uint32(2654435761)) >> np.uint32(24)
    row = np.repeat(np.arange(len(documents)) * HASH_DIMS, sizes)
    counts = np.bincount(row + cell, minlength=len(documents) * HASH_DIMS).reshape(-1, HASH_DIMS)
    vectors = np.sqrt(counts)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (HASH_DIMS, CURVE_DIMS))
    signs -= signs.mean(axis=0)
    spread = 1 / (1 + np.exp(-1.702 * (vectors @ signs)))
    grid = np.minimum((spread * (1 << CURVE_BITS)).astype(np.int64), (1 << CURVE_BITS) - 1)
    return hilbert_position(grid, CURVE_BITS)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = 4096) -> DataFrame:
    """Pieces of documents laid out in sequences of ``length`` tokens, one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text still has
    its end id. Repeated rows and repeated or null ids are packed as separate documents. ``ids``
    holds the piece's ids as unsigned 32-bit little-endian integers; ``sequence_tokens`` joins them.
    An empty table gives no rows.
    """
    rows = docs.select("doc_id", "text")

    def place(ids: list[np.ndarray]) -> list[pa.Array]:
        return [pa.array([len(d) for d in ids], pa.int64()), pa.array(curve_keys(ids), pa.int64())]

    keyed, width = with_token_ids(
        rows, "text", tokenizer_path, end_id, more="doc_tokens long, curve_key long", measure=place
    )
    keyed = stored(keyed.withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    starts = running_starts(keyed.select("curve_key", "row", "doc_tokens"), ["curve_key", "row"], "doc_tokens", "at")
    joined = keyed.select("row", "doc_id", "ids").join(starts.select("row", "at"), "row").select("doc_id", "ids", "at")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc_id, packed, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.frombuffer(packed, width)
                edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                for a, b in zip(edges, edges[1:]):
                    piece = ids[a:b].astype("<u4").tobytes()
                    out.append((doc_id, a, b - a, piece, zlib.crc32(piece), len(ids), (at + a) // length,
                                (at + a) % length))
            if out:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                    names=["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )

    return joined.mapInArrow(cut, PIECES)


def sequence_tokens(pieces: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``n_tokens`` and the joined ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ordered.alias("p")).select(
        "sequence_id",
        "n_tokens",
        F.aggregate("p", F.lit(b""), lambda joined, piece: F.concat(joined, piece["ids"])).alias("ids"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each part of each document lies in the corpus's 4096-token training sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, word_tokenizer_path()).drop("ids")
