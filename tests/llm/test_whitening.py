"""Whitening compared with numpy's full eigendecomposition on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tablepulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, n string, component string"
ODD = [(901, None), (902, []), (903, [float("nan")] * 6), (904, [None] * 6), (905, [float("inf")] + [0.0] * 5), (906, [1.0])]


def by_component(spark, vectors, **options) -> tuple[np.ndarray, list]:
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(vectors)] + [(i, v, "x", "y") for i, v in ODD]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).orderBy("vec_id", "component").collect()
    assert {r["vec_id"] for r in found} == set(range(len(vectors)))
    return np.array([r["whitened"] for r in found]).reshape(len(vectors), -1), found


def expected(vectors: np.ndarray, steps: int = 256):
    x = np.floor(vectors * steps).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    return x, fit, variances[::-1], axes[:, ::-1]


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(120, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 5
    vectors[40:80] = vectors[40]  # a third of all rows are copies, which count once
    white, rows = by_component(spark, vectors)
    x, fit, variances, axes = expected(vectors)
    wanted = (x - fit.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4])
    assert np.allclose(np.abs((white * wanted).sum(axis=0)), (wanted**2).sum(axis=0))
    assert np.allclose(np.abs(white), np.abs(wanted), atol=1e-9)
    assert np.allclose([r["explained"] for r in rows[:4]], variances[:4] / variances.sum())
    assert rows[0]["n"] == len(fit) == 81 and max(r["identity_error"] for r in rows) < 1e-10
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(r["deviation"]) for r in rows[::4]] == exact.tolist()


def test_equal_variances_give_as_many_components(spark):
    corners = np.concatenate([np.eye(6), -np.eye(6)])
    white, rows = by_component(spark, corners)
    assert white.shape == (12, 4) and np.allclose(white.T @ white / 12, np.eye(4))
    assert {round(r["explained"], 9) for r in rows} == {round(1 / 6, 9)}


def test_only_directions_with_variance_count(spark):
    line = np.outer(np.arange(9.0), [1, 2, 0, 0, 0, 0])
    white, _ = by_component(spark, line)
    assert white.shape == (9, 1) and np.isclose(abs(white[0, 0]), 4 / np.sqrt(60 / 9))


def test_deviations_beyond_64_bits_stay_exact(spark):
    vectors = np.array([[1e12] * 6, [-1e12] * 6, [3.0] * 6])
    _, rows = by_component(spark, vectors, steps=1)
    total = [int(v) for v in vectors[:, 0]]
    assert [int(r["deviation"]) for r in rows] == [6 * (3 * v - sum(total)) ** 2 for v in total]


@pytest.mark.parametrize("rows", [[], ODD[:5], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_nothing_to_whiten_gives_no_rows(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
