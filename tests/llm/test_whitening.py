"""Whitened vectors, against numpy over the whole table."""

import numpy as np
import pytest

from leadflow.llm.whitening import whitened_vectors

COLUMNS = "vec_id long, embedding array<float>, k0 string, copies int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 7).astype(np.float32).tolist()
    rows = [(k, v, "a", 1) for k, v in enumerate(vectors)]
    rows += [(1000 + k, vectors[0], None, None) for k in range(500)]  # one vector holds most rows
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    return [*rows, (None, vectors[1], "a", 1), rows[2], *((2000 + k, v, "a", 1) for k, v in enumerate(bad))]


@pytest.mark.parametrize("weighted", [False, True])
def test_equals_a_direct_computation(spark, rows, weighted):
    got = whitened_vectors(spark.createDataFrame(rows, COLUMNS), components=4, weighted=weighted).toPandas()
    usable = [(i, v) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all()]
    x = np.array([np.floor(64 * np.array(v)).astype(int) + 1_000_000 for _, v in usable])
    fit = x if weighted else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    white = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])

    assert len(got) == 4 * len(usable)
    assert (got["n"] == n).all()
    assert got["identity_error"].max() < 1e-9
    by_id = {i: k for k, (i, _) in enumerate(usable)}
    got = got[got["vec_id"].notna()]
    at, component = [by_id[int(i)] for i in got["vec_id"]], got["component"].to_numpy() - 1
    assert (got["deviation"].to_numpy() == ((n * x - sums) ** 2).sum(axis=1)[at]).all()
    signs = np.sign([np.sum(got["whitened"].to_numpy()[component == k] * white[np.array(at)[component == k], k]) for k in range(4)])
    np.testing.assert_allclose(got["whitened"].to_numpy() * signs[component], white[at, component], atol=1e-9)
    np.testing.assert_allclose(got["explained"], (values[::-1] / values.sum())[component], rtol=1e-9)


def test_lengths_are_apart_and_flat_components_are_null(spark):
    data = [(1, [0.0, 1.0]), (2, [1.0, 1.0]), (3, [5.0]), (4, [5.0])]
    got = whitened_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], r["deviation"], r["explained"], r["whitened"] is None) for r in got) == [
        (1, 1, 2, 64**2, 1.0, False),
        (1, 2, 2, 64**2, 0.0, True),
        (2, 1, 2, 64**2, 1.0, False),
        (2, 2, 2, 64**2, 0.0, True),
        (3, 1, 1, 0, 0.0, True),
        (4, 1, 1, 0, 0.0, True),
    ]


def test_no_vectors(spark):
    assert whitened_vectors(spark.createDataFrame([], COLUMNS)).collect() == []
