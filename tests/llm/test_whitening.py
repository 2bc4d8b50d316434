"""Whitened embeddings against an eigendecomposition of the whole covariance at once."""

from __future__ import annotations

import math

import numpy as np
import pytest

from layercake.llm.whitening import Spectrum, whiten

RNG = np.random.default_rng(5)


@pytest.mark.parametrize("x", [
    RNG.normal(size=(700, 12)) * RNG.uniform(1, 300, 12),
    np.repeat(RNG.normal(size=(5, 12)) * 100, 3, axis=0),
    np.zeros((5, 12)), np.eye(12) * 100, RNG.integers(-2, 3, (900, 12)),
    RNG.normal(size=(50, 1)) * 9,
], ids=["stretched", "few directions", "nothing varies", "equal eigenvalues", "small integers", "one dimension"])
def test_updates_give_the_scatter(x):
    x = np.floor(x).astype(np.int64)
    parts = [Spectrum.empty(x.shape[1]) for _ in range(2)]
    for k, at in enumerate(range(0, len(x), 100)):
        parts[k % 2].add_vectors(x[at:at + 100])
    whole, other = parts
    if other.n:
        whole.add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert whole.n == len(x) and whole.sums == x.sum(axis=0).tolist()
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(x.shape[1]), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-12 * max(scatter.max(), 1))


def brute_force(vectors: list[list[float]], k: int):
    x = np.array([[math.floor(256 * c) for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:k]
    whitened = (x - sums / n) @ axes[:, order] / np.sqrt(values[order])
    return n, ((n * x - sums) ** 2).sum(axis=1), np.abs(whitened), values[order] / values.sum()


def test_whitening_of_odd_rows(spark):
    vectors = (RNG.normal(size=(300, 6)) * [5, 4, 3, 2, 1, .5]).tolist()
    good = [*vectors, vectors[0], vectors[1], [-0.0] * 6, [0.0] * 6]
    bad = [None, [], [1.0] * 5, *([1.0, x, 1.0, 1.0, 1.0, 1.0] for x in (None, float("nan"), float("-inf")))]
    rows = [(i, v, "clash") for i, v in enumerate([*good, *bad])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string").repartition(5)
    got = whiten(frame, components=4).orderBy("vec_id", "component").collect()
    n, deviations, whitened, explained = brute_force(good, 4)
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, c) for i in range(len(good)) for c in (1, 2, 3, 4)]
    assert {r["n"] for r in got} == {n} and [int(r["deviation"]) for r in got[::4]] == deviations.tolist()
    assert np.allclose(np.abs([r["whitened"] for r in got]).reshape(-1, 4), whitened, atol=1e-9)
    assert np.allclose([r["explained"] for r in got[:4]], explained, rtol=1e-12)
    assert max(r["identity_error"] for r in got) < 1e-12


def test_numbers_beyond_64_bits_stay_exact(spark):
    big = 2.0 ** 40
    got = whiten(spark.createDataFrame([(1, [big, 0.0]), (2, [-big, 1.0])], "vec_id long, embedding array<double>"))
    want = (2 * 2 ** 48) ** 2 + 256 ** 2
    assert {int(r["deviation"]) for r in got.collect()} == {want}


def test_nothing_to_learn(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whiten(empty).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    rows = whiten(same).collect()
    assert len(rows) == 4 and {(r["n"], int(r["deviation"]), r["whitened"], r["explained"], r["identity_error"]) for r in rows} == {
        (1, 0, None, None, None)}
