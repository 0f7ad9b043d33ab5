"""Clustering and whitening of vectors against plain NumPy."""

import hashlib
import math

import numpy as np
import pytest

from calorix.llm import centroids
from calorix.llm.centroids import cluster_vectors, reassign, squared_distances
from calorix.llm.spectrum import eigenvalues_above, leading_eigenpairs
from calorix.llm.whitening import whitened_vectors

EMBEDDINGS = "vec_id long, embedding array<float>, cluster int, x string"


def vector_rows(count: int, width: int, seed: int = 0) -> list[tuple]:
    """Made-up vectors in loose groups, with repeated rows, ties and rows that cannot take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 0.4, (5, width))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.2, width)).astype("f4").tolist(), 9, "x") for i in range(count)]
    rows += [rows[3], (None, rows[4][1], 9, "x"), (count, rows[5][1], 9, "x"), (count + 1, [0.0] * width, 9, "x")]
    bad = [None, [], [None] * width, [math.nan] * width, [math.inf] + [0.0] * (width - 1)]
    return rows + [(count + 2 + i, v, 9, "x") for i, v in enumerate(bad)]


def taken(rows: list[tuple], width: int) -> list[tuple]:
    fine = [r for r in rows if r[1] and len(r[1]) == width and all(c is not None and math.isfinite(c) for c in r[1])]
    return [(r[0], tuple(math.floor(64 * c) for c in r[1])) for r in fine]


def plain_k_means(kept: list[tuple], clusters: int, rounds: int) -> tuple[list[tuple], list[tuple]]:
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [x for _, x in order[:clusters]]

    def assign() -> list[tuple]:
        squares = [[sum((a - b) ** 2 for a, b in zip(x, c)) for c in centres] for _, x in kept]
        return [(r[0], s.index(min(s)), min(s)) for r, s in zip(kept, squares)]

    for _ in range(rounds):
        given = assign()
        for number in range(len(centres)):
            own = [x for (_, x), a in zip(kept, given) if a[1] == number]
            if own:
                centres[number] = tuple(sum(c) // len(own) for c in zip(*own))
    return assign(), centres


@pytest.mark.parametrize("clusters, rounds, history", [(4, 3, 32), (7, 6, 2)])
def test_clusters_equal_plain_k_means(spark, monkeypatch, clusters, rounds, history):
    monkeypatch.setattr(centroids, "HISTORY", history)
    rows = vector_rows(150, 6)
    df = spark.createDataFrame(rows, EMBEDDINGS).repartition(3)
    got, centres = cluster_vectors(df, clusters, rounds, width=6)
    expected, plain_centres = plain_k_means(taken(rows, 6), clusters, rounds)
    assert [tuple(c) for c in centres.tolist()] == plain_centres
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_few_and_no_vectors_to_cluster(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (2, [0.0, 1.0], 0, "")]
    got, centres = cluster_vectors(spark.createDataFrame(rows, EMBEDDINGS), 16, width=2)
    assert len(centres) == 2 and {r.distance for r in got.collect()} == {0}
    got, centres = cluster_vectors(spark.createDataFrame([], EMBEDDINGS))
    assert len(centres) == 0 and got.count() == 0


def test_bounds_spare_most_vectors_and_never_err():
    rng = np.random.default_rng(4)
    homes = rng.integers(-200, 200, (8, 10))
    x = homes[rng.integers(0, 8, 4000)] + rng.integers(-20, 20, (4000, 10))
    history = {0: homes + rng.integers(-9, 9, homes.shape)}
    cluster, near, far, measured = np.full(4000, -1), np.zeros(4000), np.zeros(4000), np.full(4000, -1)
    share = []
    for number in range(1, 7):
        share.append(reassign(x, cluster, near, far, measured, history).mean())
        assert (cluster == squared_distances(x, history[number - 1]).argmin(axis=1)).all()
        history[number] = history[number - 1] + rng.integers(-2, 3, homes.shape)
    assert share[0] == 1 and max(share[1:]) < 0.2


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(2)
    for size in (1, 2, 9, 30):
        a = rng.normal(size=(size, size))
        a = a + a.T
        values = np.linalg.eigvalsh(a)
        for shift in [*(values[:-1] + values[1:]) / 2, values[0] - 1, values[-1] + 1, 0.0]:
            assert eigenvalues_above(a, shift) == (values > shift).sum()


@pytest.mark.parametrize("spectrum", [
    [9, 5, 3, 1, 0.5, 0.1], [4, 4, 4, 2, 2, 1], [7, 7 - 1e-9, 7 - 2e-9, 1e-3, 0, 0], [1, 1, 1, 1, 1, 1], [5, 0, 0, 0, 0, 0],
])
def test_eigenpairs_of_close_equal_and_missing_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(8).normal(size=(6, 6)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 5)
    expected = [v for v in spectrum if v > 0][:5]
    assert np.allclose(values, expected, rtol=0, atol=1e-12) and len(values) == len(expected)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-11


def test_whitening_equals_numpy(spark):
    rows = vector_rows(300, 6, seed=3)
    out, fit = whitened_vectors(spark.createDataFrame(rows, EMBEDDINGS).repartition(4), components=4)
    kept = taken(rows, 6)
    x = np.array(sorted({v for _, v in kept}), "f8")
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1][:4], vectors.T[::-1][:4]
    assert fit["n"] == len(x) and fit["identity_error"] < 1e-9
    assert np.allclose(fit["eigenvalues"], values) and np.allclose(fit["explained"], values / np.cov(x.T, bias=True).trace())
    got = out.collect()
    assert len(got) == 4 * len(kept)
    expected = {i: np.array(v) for i, v in kept}
    sums = [sum(int(v[j]) for v in x) for j in range(6)]
    signs = {}
    for r in got:
        v = expected[r.vec_id]
        assert int(r.deviation) == sum((len(x) * int(a) - s) ** 2 for a, s in zip(v, sums))
        plain = (v - x.mean(axis=0)) @ vectors[r.component - 1] / math.sqrt(values[r.component - 1])
        if abs(plain) > 1e-6:
            assert signs.setdefault(r.component, math.copysign(1, plain * r.whitened)) * r.whitened == pytest.approx(plain)


def test_vectors_without_spread_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")]):
        out, fit = whitened_vectors(spark.createDataFrame(rows, EMBEDDINGS))
        assert out.count() == 0 and fit["eigenvalues"] == []
