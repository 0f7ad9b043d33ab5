"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index turns every vector by a fast pseudo-random rotation (three rounds of random signs
and a Hadamard transform) and files it under the signed axis nearest to it. A query looks under its
several nearest axes in each table. What it finds there is ranked by exact inner products. How many axes
it takes is measured: a few queries are searched exactly first. Cells are cut into blocks of bounded
size, so a cell may hold most of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calorix.llm.stages import stored

TABLES = 4
#: Share of the true neighbours to find, and number of queries that are searched exactly to set the axes probed for it.
RECALL = 0.95
MEASURED_QUERIES = 100
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048

CELLS = "vec_id long, vector binary, cell int"
FOUND = "query_id long, vec_id long, score double"


def signed_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """Length of each rotated unit vector along every signed axis; even columns are positive directions."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    random = np.random.default_rng([table, size])
    for _ in range(3):
        turned *= random.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = turned.reshape(len(vectors), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), size)
            half *= 2
    return np.stack([turned, -turned], axis=2).reshape(len(vectors), 2 * size)


def number_type(*frames: DataFrame) -> str:
    """NumPy type that holds the components of all ``embedding`` columns unchanged."""
    return "<f4" if all(f.schema["embedding"].dataType.elementType == T.FloatType() for f in frames) else "<f8"


def in_cells(vectors: DataFrame, kind: str, tables: int, probed: float = 0.0) -> DataFrame:
    """One row per vector, table and cell: the nearest axis, or the nearest share ``probed`` of all axes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column(2))
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                ids = batch.column(0).take(pa.array(chosen))
                packed = np.asarray(batch.column(1).take(pa.array(chosen)).flatten(), kind).reshape(len(chosen), size)
                raw = pa.array([v.tobytes() for v in packed], pa.binary())
                packed = packed.astype("f8")
                scaled = packed / np.abs(packed).max(axis=1, keepdims=True)
                for table in range(tables):
                    along = signed_axes(scaled, table)
                    probes = max(1, round(along.shape[1] * probed))
                    axes = np.argsort(-along, axis=1, kind="stable")[:, :probes]
                    rows = pa.array(np.repeat(np.arange(len(packed)), probes))
                    cells = pa.array((axes + table * along.shape[1]).ravel(), pa.int32())
                    yield pa.RecordBatch.from_arrays([ids.take(rows), raw.take(rows), cells], ["vec_id", "vector", "cell"])

    return vectors.select("vec_id", "embedding", F.size("embedding")).mapInArrow(run, CELLS)


def best_in_block(queries: pa.Table, rows: pa.Table, k: int, kind: str) -> pa.Table:
    """The ``k`` rows with the largest inner product for each query; of equal ones, those with smaller ids."""
    ids, query_ids = np.asarray(rows["vec_id"]), np.asarray(queries["vec_id"])
    raw = np.array(rows["vector"].to_pylist(), dtype=object)
    order = np.lexsort((ids, np.unique(raw, return_inverse=True)[1])) if len(raw) else np.zeros(0, int)
    ids, raw = ids[order], raw[order]
    # Of equal vectors, only the first k ids besides the query's own can be among the results.
    if len(raw) > k + 1:
        keep = np.ones(len(raw), bool)
        keep[k + 1 :] = raw[k + 1 :] != raw[: -k - 1]
        ids, raw = ids[keep], raw[keep]
    found: list[tuple[np.ndarray, ...]] = []
    if len(ids) and len(query_ids):
        vectors = np.frombuffer(b"".join(raw), kind).reshape(len(ids), -1).astype("f8")
        asked = np.frombuffer(b"".join(queries["vector"].to_pylist()), kind).reshape(len(query_ids), -1).astype("f8")
        for at in range(0, len(asked), 256):
            part, part_ids = asked[at : at + 256], query_ids[at : at + 256]
            rough = part @ vectors.T
            rough[part_ids[:, None] == ids] = -np.inf
            last = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            slack = 1e-12 * np.linalg.norm(part, axis=1) * np.linalg.norm(vectors, axis=1).max()
            q, r = np.nonzero((rough >= (last - slack)[:, None]) & (rough > -np.inf))
            score = (part[q] * vectors[r]).sum(axis=1)
            order = np.lexsort((ids[r], -score, q))
            q, r, score = q[order], r[order], score[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append((part_ids[q[first]], ids[r[first]], score[first]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, t) for t in ("i8", "i8", "f8")]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def search_cells(asked: DataFrame, filed: DataFrame, k: int, kind: str, block_rows: int, block_queries: int) -> DataFrame:
    """The best ``k`` rows per query, cell and block; a large cell is cut into a grid of blocks."""
    key = [F.col("cell"), F.length("vector").alias("width")]

    def blocks(df: DataFrame, name: str, most: int) -> DataFrame:
        return df.groupBy(*key).agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    # One row per cell: at most tables x 2 x dimensions.
    grid = F.broadcast(
        blocks(filed, "row_blocks", block_rows).join(blocks(asked, "query_blocks", block_queries), ["cell", "width"])
    )

    def dealt(df: DataFrame, own: str, other: str) -> GroupedData:
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        placed = df.select("vec_id", "vector", *key).join(grid, ["cell", "width"])
        placed = placed.select("vec_id", "vector", "cell", "width", block, each)
        return placed.groupBy("cell", "width", "row_blocks", "query_blocks")

    sides = dealt(asked, "query_blocks", "row_blocks"), dealt(filed, "row_blocks", "query_blocks")
    return sides[0].cogroup(sides[1]).applyInArrow(lambda q, r: best_in_block(q, r, k, kind), FOUND)


def share_to_probe(pairs: np.ndarray, tables: int, recall: float) -> float:
    """Least share of the axes under which a query finds the share ``recall`` of its neighbours in some table.

    ``pairs`` holds a query and one of its true neighbours per row.
    """
    places = []
    for table in range(tables):
        asked, filed = (signed_axes(side, table) for side in (pairs[:, 0], pairs[:, 1]))
        rows, axis = np.arange(len(pairs)), filed.argmax(axis=1)
        places.append((asked > asked[rows, axis][:, None]).sum(axis=1))
    needed = np.sort(np.min(places, axis=0))
    return float(needed[int(np.ceil(recall * len(needed))) - 1] + 1) / asked.shape[1]


def measured_share(queries: DataFrame, vectors: DataFrame, found: DataFrame, k: int, tables: int, recall: float) -> float:
    """:func:`share_to_probe` for queries whose neighbours ``found`` are known exactly; the largest one of all widths."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    known = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.first("embedding").alias("asked"))
    pairs = F.broadcast(known.where(F.col("rank") <= k).join(asked, "query_id"))  # at most k rows per measured query
    rows = vectors.join(pairs, "vec_id").groupBy("query_id", "vec_id").agg(F.first("asked").alias("a"), F.first("embedding").alias("b"))
    by_width: dict[int, list] = {}
    for row in rows.collect():
        if len(row.a) == len(row.b):
            by_width.setdefault(len(row.a), []).append((row.a, row.b))
    return max((share_to_probe(np.array(pairs, "f8"), tables, recall) for pairs in by_width.values()), default=1.0)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, tables: int = TABLES,
                       probed: float | None = None, recall: float = RECALL, block_rows: int = BLOCK_ROWS,
                       block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` largest inner products found per query.

    Both inputs have ``vec_id`` and ``embedding``. Rows with a null id, and vectors that are null, empty
    or zero or hold null or non-finite components, take no part. A query never finds rows with its own
    id; repeated rows count once. Vectors of different dimensions are not compared. A query that finds
    fewer than ``k`` rows in the cells it probes goes through all rows instead, so it gets fewer only
    if there are no more. An empty table of either kind gives an empty result.

    ``probed`` is the share of axes that a query takes in each table. By default it is the least one that
    finds the share ``recall`` of the neighbours of ``MEASURED_QUERIES`` queries, which are searched exactly.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    vectors, queries = vectors.where(usable), queries.where(usable)
    kind = number_type(queries, vectors)

    def exact(asked: DataFrame) -> DataFrame:
        return search_cells(in_cells(asked, kind, 1, 1.0), in_cells(vectors, kind, 1), k, kind, block_rows, block_queries)

    if probed is None:
        sample = stored(queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MEASURED_QUERIES), "measured-queries")
        probed = measured_share(sample, vectors, exact(sample), k, tables, recall)
    found = search_cells(
        in_cells(queries, kind, tables, probed), in_cells(vectors, kind, tables), k, kind, block_rows, block_queries
    )
    found = stored(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "neighbours")
    served = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rest = exact(queries.join(served, "vec_id", "left_anti"))
    merged = found.union(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors)
