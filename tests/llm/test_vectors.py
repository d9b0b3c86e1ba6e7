"""Clusters and whitening of embeddings on small tables with odd rows, against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerlens.llm import centroid_clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int, n int"


def _vectors() -> list[list[float] | None]:
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 6))
    near = [(middles[k % 5] + 0.3 * rng.normal(size=6)).tolist() for k in range(400)]
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [float("nan"), *[1.0] * 5], [float("inf"), *[1.0] * 5], [0.0] * 6]
    return [*near, *odd, *near[:60], *[near[7]] * 50]


def _kept() -> dict[int, list[float]]:
    return {k: v for k, v in enumerate(_vectors())
            if v is not None and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(k, v, "x", k, k) for k, v in enumerate(_vectors())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("count,rounds", [(1, 2), (6, 0), (6, 8)])
def test_clusters_match_brute_force(table, count, rounds):
    kept = _kept()
    ids = list(kept)
    rows = np.floor(1024 * np.array([kept[k] for k in ids], dtype=np.float32).astype(float)).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"5:{ids[k]}".encode()).hexdigest())[:count]
    centroids = rows[order]
    for number in range(rounds + 1):
        every = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        owner = every.argmin(axis=1)
        if number < rounds:
            centroids = np.array([rows[owner == k].sum(axis=0) // max((owner == k).sum(), 1) if (owner == k).any() else c
                                  for k, c in enumerate(centroids)])
    own = every.min(axis=1)
    want = {i: (k, d, own[owner == k].sum(), own.sum(), centroids[k].tolist()) for i, k, d in zip(ids, owner, own)}
    got = centroid_clusters.cluster(table, count, rounds, size=6, seed="5").collect()
    assert {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in got} == want
    assert len(got) == len(ids)


def test_bounds_hold_and_spare_most_comparisons():
    rng = np.random.default_rng(1)
    middles = rng.integers(-900, 900, (12, 8))
    rows = middles[rng.integers(0, 12, 3000)] + rng.integers(-120, 120, (3000, 8))
    at = centroid_clusters.Round(rows[:12])
    owners, lowers, compared, tighter = np.zeros(3000, np.int64), np.zeros(3000), [], 0
    for _ in range(12):
        owners, lowers, own, count = centroid_clusters.assign(rows, owners, lowers, at)
        every = ((rows[:, None] - at.centroids) ** 2).sum(axis=2)
        assert (owners == every.argmin(axis=1)).all() and (own == every.min(axis=1)).all()
        others = every.astype(float)
        others[np.arange(3000), owners] = np.inf
        assert (lowers <= np.sqrt(others.min(axis=1)) + 1e-6).all()
        compared.append(count)
        member = owners[:, None] == np.arange(12)
        moved = np.array([rows[m].sum(axis=0) // m.sum() if m.any() else c for m, c in zip(member.T, at.centroids)])
        radius = np.sqrt(np.where(member, own[:, None], 0).max(axis=0))
        loosen = centroid_clusters.loosening(at.centroids, moved, radius)
        drift = np.sqrt(((moved - at.centroids) ** 2).sum(axis=1))
        assert (loosen <= drift.max() * (1 + 1e-6)).all()
        tighter += (loosen < 0.9 * drift.max()).sum()
        at = centroid_clusters.Round(moved, loosen)
    assert compared[0] == 3000 and sum(compared[1:]) < 0.4 * 3000 * 11 and tighter > 12


def test_entries_too_large_for_exact_distances_raise_an_error():
    with pytest.raises(ValueError, match="too large"):
        centroid_clusters.exact_kind(np.array([[2.0 ** 31, 0.0]]))
    far = np.array([[1 << 28, 5], [-(1 << 28), 6]])
    assert centroid_clusters.exact_kind(far) is np.int64
    assert centroid_clusters.squared_distances(far, far).tolist() == [[0, (1 << 58) + 1], [(1 << 58) + 1, 0]]


@pytest.mark.parametrize("values", [
    np.linspace(1, 40, 30), np.repeat([5.0, 2.0, 1.0], 10), 10.0 ** -np.arange(30), np.r_[np.ones(3), np.zeros(27)], np.zeros(30)])
def test_components_match_a_direct_solution(values):
    turned = np.linalg.qr(np.random.default_rng(2).normal(size=(30, 30)))[0]
    matrix = (turned * values) @ turned.T
    found, vectors = whitening.largest_components((matrix + matrix.T) / 2, 12)
    want = np.sort(values[values > 1e-10])[::-1][:12]
    assert np.allclose(found[:len(want)], want, rtol=0, atol=1e-12) and len(found) - len(want) in (0, 1)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_eigenvalues_are_counted_where_the_diagonal_is_empty():
    matrix = np.array([[0.0, 2.0, 0.0], [2.0, 0.0, 0.0], [0.0, 0.0, 0.0]])
    assert [whitening.count_above(matrix, level) for level in (-3, -1, 1e-9, 1, 3)] == [3, 2, 1, 1, 0]


def test_whitened_vectors_match_a_direct_solution(table):
    kept = _kept()
    whole = {k: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) + 1_000_000 for k, v in kept.items()}
    fitted = np.unique(np.array(list(whole.values())), axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(table, count=4).collect()
    assert len(got) == 4 * len(kept)
    signs = {}
    for row in got:
        k = -row.component
        away = n * whole[row.vec_id] - total
        want = (away / n) @ vectors[:, k] / np.sqrt(values[k])
        assert (row.n, row.deviation) == (n, (away ** 2).sum())
        assert row.explained == pytest.approx(values[k] / values.sum()) and row.identity_error < 1e-10
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-9)
        if abs(want) > 1e-6:
            assert signs.setdefault(k, np.sign(want * row.whitened)) == np.sign(want * row.whitened)


def test_nothing_to_cluster_or_whiten(spark, table, empty):
    assert centroid_clusters.cluster(empty, 3, 2, size=6).count() == 0
    assert whitening.whiten(empty).count() == 0
    assert whitening.whiten(table.where("vec_id = 1")).count() == 0
    same = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(4)], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
    assert {r.cluster for r in centroid_clusters.cluster(same, 9, 3, size=2).collect()} == {0}


def test_deviation_beyond_64_bits_is_null(spark):
    far = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1e9, 0.0]), (3, [0.5e9, 7.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.deviation for r in whitening.whiten(far, count=1).collect()}
    assert got[1] is None and got[2] is None and got[3] == (3 * 448 - 512) ** 2
