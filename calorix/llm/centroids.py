"""k-means over whole-number vectors, with bounds that spare most distance computations.

Every vector keeps the distance to its centroid, a lower bound on the distance to all others, and the
round in which both were measured. Later rounds loosen the two by how far the centroids have moved in
total since then, the norm of one displacement, which is never more than the sum of the moves of single
rounds. Only a vector whose loosened bounds overlap is compared with all centroids again, exactly.
(Newling and Fleuret, "Fast k-means with accurate bounds", ICML 2016.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorix.llm.stages import discard, stored, stored_at
from calorix.llm.whole_vectors import exact_type, unpacked, whole_vectors

CLUSTERS = 16
ROUNDS = 3
#: Centroids of this many rounds are kept; a vector last measured before them is measured anew.
HISTORY = 32
#: Bounds closer than this share of their size count as overlapping, so rounding errors cannot decide.
SLACK = 1e-9

STATE = "vec_id long, x binary, cluster int, was int, near double, far double, round int"
SUMS = "cluster int, total array<long>"
ASSIGNED = "vec_id long, cluster int, distance long"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to all centroids."""
    kind = exact_type(x, centroids)
    a, c = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ c.T) + (c * c).sum(axis=1)).astype("i8")


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest on ties), its distance, and that of the next one."""
    squares = squared_distances(x, centroids)
    cluster = squares.argmin(axis=1)
    rows = np.arange(len(x))
    near = np.sqrt(squares[rows, cluster].astype("f8"))
    others = squares.astype("f8")
    others[rows, cluster] = np.inf
    return cluster, near, np.sqrt(others.min(axis=1))


def reassign(x: np.ndarray, cluster: np.ndarray, near: np.ndarray, far: np.ndarray, measured: np.ndarray,
             history: dict[int, np.ndarray]) -> np.ndarray:
    """Bring ``cluster`` and the bounds up to the newest centroids of ``history``, in place.

    Returns which vectors had to be measured again.
    """
    now = max(history)
    again = np.ones(len(x), bool)
    for old in history.keys() & set(np.unique(measured).tolist()):
        rows = np.flatnonzero(measured == old)
        moved = np.linalg.norm((history[now] - history[old]).astype("f8"), axis=1)
        own = moved[cluster[rows]]
        order = np.argsort(moved)
        most = np.full(len(rows), moved[order[-1]])
        most[cluster[rows] == order[-1]] = moved[order[-2]] if len(order) > 1 else 0.0
        again[rows] = (near[rows] + own) * (1 + SLACK) + SLACK >= (far[rows] - most) * (1 - SLACK)
    cluster[again], near[again], far[again] = nearest(x[again], history[now])
    measured[again] = now
    return again


def next_state(state: DataFrame, history: dict[int, np.ndarray]) -> DataFrame:
    """The vectors with clusters for the newest centroids; ``was`` is the cluster before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            was = np.asarray(batch.column(2))
            cluster, near, far, measured = (np.array(batch.column(i)) for i in (2, 4, 5, 6))
            reassign(unpacked(batch.column(1)), cluster, near, far, measured, history)
            columns = [batch.column(0), batch.column(1), *map(pa.array, (cluster, was, near, far, measured))]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return state.mapInArrow(run, STATE)


def changed_sums(state: DataFrame) -> list:
    """What vectors that changed clusters add to each cluster's sum, per component; the last one is the cluster's size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.pad(unpacked(batch.column(0)), ((0, 0), (0, 1)), constant_values=1)
            for sign, numbers in ((1, np.asarray(batch.column(1))), (-1, np.asarray(batch.column(2)))):
                for number in np.unique(numbers[numbers >= 0]).tolist():
                    sums[number] = sums.get(number, 0) + sign * x[numbers == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))],
            names=["cluster", "total"],
        )

    changed = state.where("cluster <> was").select("x", "cluster", "was").mapInArrow(run, SUMS)
    parts = changed.select("cluster", F.posexplode("total"))
    return parts.groupBy("cluster", "pos").agg(F.sum("col")).collect()  # clusters x (components + 1) rows


def first_centroids(x: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded ids have the smallest SHA-256 digests, in that order."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = x.orderBy(digest, "x").limit(clusters).select("x").collect()
    return np.array([np.frombuffer(r.x, "<i4") for r in rows], "i8")


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = 64,
                    seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    Vectors are ``embedding`` columns of ``width`` components, taken as in ``whole_vectors``; others
    take no part. Each of ``rounds`` rounds moves every centroid to the mean of its vectors, rounded
    down; one without vectors stays. Of equally near centroids the one with the smaller number counts.
    Rows with repeated or null ids are vectors of their own. With fewer vectors than ``clusters`` there
    is one centroid per vector; an empty table gives no rows and no centroids.
    """
    x = whole_vectors(vectors.where(F.size("embedding") == width))
    unseen = [F.lit(-1).alias("cluster"), F.lit(-1).alias("was"), F.lit(0.0).alias("near"), F.lit(0.0).alias("far"),
              F.lit(-1).alias("round")]
    state, folder = stored_at(x.select("vec_id", "x", *unseen), "vectors")
    centroids = first_centroids(state, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], ASSIGNED), centroids
    history = {0: centroids}
    sums = np.zeros((len(centroids), width + 1), object)
    for number in range(1, rounds + 1):
        state, newer = stored_at(next_state(state, history), "clusters")
        discard(vectors.sparkSession, folder)
        folder = newer
        for cluster, component, change in changed_sums(state):
            sums[cluster, component] += change
        centroids = centroids.copy()
        for cluster in np.flatnonzero(sums[:, -1]):
            centroids[cluster] = sums[cluster, :-1] // sums[cluster, -1]
        history[number] = centroids
        history.pop(number - HISTORY, None)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster = np.asarray(batch.column(2))
                apart = unpacked(batch.column(1)) - centroids[cluster]
                columns = [batch.column(0), batch.column(2), pa.array((apart * apart).sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    assigned = stored(next_state(state, history).mapInArrow(measure, ASSIGNED), "assigned")
    discard(vectors.sparkSession, folder)
    return assigned, centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with the spread of its cluster and of all."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    names = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster.
    per_cluster = F.broadcast(
        spread.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(names, "cluster")
    )
    return assigned.join(per_cluster, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
