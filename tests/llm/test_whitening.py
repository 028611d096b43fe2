"""Whitening against NumPy's eigendecomposition of the exact covariance."""

import numpy as np
import pytest

from footfall.llm.whitening import (
    Spectrum, embedding_components, fit_whitening, secular_roots, updated, whiten)


def test_secular_roots():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40):
        d = np.sort(rng.random(size)) * 10 ** rng.uniform(-6, 6)
        z = rng.normal(size=size) * 10 ** rng.uniform(-6, 3, size)
        distance, pole = secular_roots(d, z * z)
        want = np.linalg.eigvalsh(np.diag(d) + np.outer(z, z))
        assert np.allclose(d[pole] + distance, want, rtol=1e-10, atol=1e-13 * want[-1])


@pytest.mark.parametrize("rank", [1, 3, 12])
def test_rank_one_updates(rank):
    rng = np.random.default_rng(rank)
    rows = rng.normal(size=(60, rank)) @ rng.normal(size=(rank, 12)) * 100
    rows[10:15] = rows[9]
    rows[20] = 0
    spectrum = Spectrum(0, np.zeros(12), np.zeros(12), np.eye(12))
    for row in rows:
        spectrum = updated(spectrum, row)
    scatter = rows.T @ rows
    assert np.allclose(spectrum.vectors.T @ spectrum.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, scatter,
                       atol=1e-11 * np.trace(scatter))


def expected(rows, count):
    x = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(x.T @ x / len(x))
    order = np.argsort(-values)[:count]
    return x @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whole_table(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    x = np.floor(1024 * np.stack(table.embedding).astype(float)).astype(np.int64) + 100_000
    white, share = expected(x.astype(float), 8)
    n, total = len(x), x.sum(axis=0)
    deviation = ((n * x - total) ** 2).sum(axis=1)
    rows = embedding_components(spark, sf001).toPandas().sort_values(["vec_id", "component"])
    assert len(rows) == 8 * n and set(rows.n) == {n}
    order = np.argsort(table.vec_id.to_numpy())
    found = rows.whitened.to_numpy().reshape(n, 8)
    white = white[order] * np.sign((white[order] * found).sum(axis=0))
    assert np.allclose(found, white, atol=1e-8)
    assert (rows.deviation.to_numpy().reshape(n, 8) == deviation[order][:, None]).all()
    assert np.allclose(rows.explained.to_numpy()[:8], share, rtol=1e-10)
    assert rows.identity_error.nunique() == 1 and rows.identity_error.iloc[0] < 1e-9


def test_odd_rows(spark):
    rng = np.random.default_rng(7)
    good = [(i % 50, rng.normal(size=3).tolist(), 1) for i in range(60)]
    odd = [(1, None, 1), (2, [], 1), (3, [1.0, None, 2.0], 1), (4, [float("nan"), 1.0, 2.0], 1),
           (5, [float("inf"), 1.0, 2.0], 1), (6, [1.0, 2.0], 1), (None, [1.0, 2.0, 3.0], 1)]
    df = spark.createDataFrame(good + odd, "vec_id long, vector array<double>, whitened int").repartition(5)
    model = fit_whitening(df)
    assert (model.n, len(model.variances)) == (61, 3) and model.error < 1e-12
    rows = whiten(df, model).collect()
    white, _ = expected(np.array([v for _, v, _ in good] + [[1.0, 2.0, 3.0]]), 3)
    assert len(rows) == 61 and sum(r.vec_id is None for r in rows) == 1
    assert np.allclose(np.sort(np.abs([r.whitened for r in rows]), axis=0), np.sort(np.abs(white), axis=0))
    assert fit_whitening(df.where("false")) is None
    same = fit_whitening(df.where("vec_id is null"))
    assert same.n == 1 and not len(same.variances)
    flat = fit_whitening(spark.createDataFrame([([i, 2 * i],) for i in range(9)], "vector array<int>"))
    assert len(flat.variances) == 1 and np.isclose(flat.total, flat.variances[0])
