"""Whitening against numpy's eigendecomposition of the whole matrix."""

import numpy as np
import pytest

from tallyspark.llm import whitening
from tallyspark.llm.whitening import Spectrum, fit_whitening, rank_one_update

SCHEMA = "id long, vector array<double>, whitened string"


def scatter(vectors):
    apart = vectors - vectors.mean(axis=0)
    return apart.T @ apart


@pytest.mark.parametrize("kind", ["random", "diagonal", "equal", "few", "offset"])
def test_rank_one_updates_equal_the_whole_decomposition(kind):
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(40, 12))
    if kind == "diagonal":
        rows = np.eye(12)[draw.integers(0, 12, 40)]
    elif kind == "equal":
        rows[:] = rows[0]
    elif kind == "few":
        rows = rows[:3]
    elif kind == "offset":
        rows = np.floor(rows * 9) + 1e6
    energy, axes = np.zeros(12), np.eye(12)
    apart = rows - rows.mean(axis=0)
    for row in apart:
        energy, axes = rank_one_update(energy, axes, row)
    expected = apart.T @ apart
    size = max(1, np.abs(expected).max())
    assert np.allclose(axes @ np.diag(energy) @ axes.T, expected, atol=1e-10 * size)
    assert np.allclose(axes.T @ axes, np.eye(12), atol=1e-10)
    assert (np.diff(energy) >= 0).all()


def test_combined_spectra_equal_one_of_all_vectors():
    vectors = np.random.default_rng(5).normal(size=(300, 8)) * np.arange(1, 9) + 50
    total = Spectrum(8)
    for part in np.split(vectors, [3, 100, 101, 250]):
        one = Spectrum(8)
        one.add_vectors(part)
        total.combine(one)
    assert total.n == 300
    assert np.allclose(total.mean, vectors.mean(axis=0))
    assert np.allclose(total.axes @ np.diag(total.energy) @ total.axes.T, scatter(vectors))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(500, 6)) @ draw.normal(size=(6, 6)) + 1e4
    vectors[:150] = vectors[0]  # a frequent vector
    odd = [None, [], [1.0, 2.0], [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(n, v, "clash") for n, v in enumerate([*vectors.tolist(), *odd])]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(df, components=4)
    energy, axes = np.linalg.eigh(scatter(vectors) / 500)
    assert np.allclose(model.variance, energy[::-1][:4])
    assert np.allclose(model.explained, energy[::-1][:4] / energy.sum())
    assert np.allclose(np.abs((model.axes * axes[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    assert model.identity_error < 1e-8
    got = model.transform(df).toPandas().sort_values("id")
    assert got["id"].tolist() == list(range(500))
    white = np.stack(got["whitened"])
    assert np.allclose(white.T @ white / 500, np.eye(4), atol=1e-8)


def test_without_variance(spark):
    alike = fit_whitening(spark.createDataFrame([(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")], SCHEMA))
    assert alike.axes.shape == (2, 0)
    assert fit_whitening(spark.createDataFrame([(1, None, "")], SCHEMA)) is None
    assert fit_whitening(spark.createDataFrame([], SCHEMA)) is None


def test_blocks_do_not_change_the_result(monkeypatch):
    vectors = np.random.default_rng(7).normal(size=(90, 5))
    whole = Spectrum(5)
    whole.add_vectors(vectors)
    parts = Spectrum(5)
    for at in range(0, 90, 7):
        parts.add_vectors(vectors[at : at + 7])
    assert np.allclose(whole.energy, parts.energy)
    assert whitening.BLOCK_ROWS > 7
