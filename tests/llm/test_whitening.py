"""Whitening against a direct eigendecomposition of the covariances."""

import numpy as np

from cinecrate.llm.whitening import singular_directions, whitened_vectors
from cinecrate.sources.readers import read_table
from tests.conftest import data_dir


def test_bidiagonalisation_finds_equal_and_missing_deviations():
    draw = np.random.default_rng(1)
    turn, _ = np.linalg.qr(draw.standard_normal((9, 9)))
    x = np.linalg.qr(draw.standard_normal((40, 9)))[0] * [5, 5, 5, 3, 2, 2, 1e-3, 0, 0] @ turn
    directions, values = singular_directions(lambda c: np.concatenate([[(x @ c) @ (x @ c)], x.T @ (x @ c)]), 9, 0.3)
    assert np.allclose(values, [25, 25, 25, 9, 4, 4, 1e-6, 0, 0], atol=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(9), atol=1e-12)
    assert np.allclose(np.square(x @ directions.T).sum(0), values, atol=1e-9)


def test_components_are_those_of_the_covariances(spark):
    table = read_table(spark, data_dir("sf0.001"), "embeddings")
    rows = sorted(table.select("vec_id", "embedding").collect())
    x = np.floor(64 * np.array([r.embedding for r in rows], float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, :-33:-1] / np.sqrt(values[:-33:-1])
    got = whitened_vectors(table, "vec_id", "embedding").orderBy("vec_id", "component").toPandas()
    found = got.whitened.to_numpy().reshape(want.shape)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    assert (got.deviation.to_numpy().reshape(want.shape)[:, 0] == ((n * x - sums) ** 2).sum(1)).all()
    assert np.allclose(got.explained[:32], values[:-33:-1] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9 and set(got.n) == {n}


def test_odd_vectors(spark):
    """Made-up vectors: one without direction of its own, shorter, missing and non-finite ones, and repeated ids."""
    rows = [(1, [1.0, 0.0, 5.0]), (1, [-1.0, 0.0, 5.0]), (2, [0.0, 2.0, 5.0]), (None, [0.0, -2.0, 5.0]),
            (3, None), (4, []), (5, [1.0, None, 0.0]), (6, [float("nan")] * 3), (7, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], "k long, e array<double>, n string, component int")
    got = whitened_vectors(table, "k", "e").collect()
    assert len(got) == 8 and {r.component for r in got} == {1, 2} and {r.n for r in got} == {4}
    assert {round(abs(r.whitened), 9) for r in got} == {0.0, round(2 ** 0.5, 9)}
    assert sorted(round(r.explained, 9) for r in got) == [0.2] * 4 + [0.8] * 4
    short = spark.createDataFrame([(1, [1.0]), (2, [1.0, 1.0])], "k long, e array<double>")
    assert [r.component for r in whitened_vectors(short, "k", "e").collect()] == [1, 1]
    assert whitened_vectors(table.filter("k = 2"), "k", "e").count() == 0
    assert whitened_vectors(table.limit(0), "k", "e").count() == 0
