"""Whitening against numpy over the distinct vectors, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string, note string"


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_numpy_over_the_distinct_vectors(spark, by_copies):
    rng = np.random.default_rng(3)
    made = rng.normal(size=(60, 5)) * [3, 2, 1, 0.5, 0.1]
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(100 + i, made[0].tolist()) for i in range(90)] + [(3, made[3].tolist()), (None, made[4].tolist())]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5)]
    df = spark.createDataFrame([(*r, "old", "kept") for r in rows + odd], SCHEMA).repartition(5)
    found, model, error = whitening.whiten(df, "embedding", 3, by_copies)
    got = found.collect()
    assert len(got) == len(rows) and {r.note for r in got} == {"kept"} and error < 1e-9
    whole = {tuple(np.floor(256 * np.array(v)).astype(int)) for _, v in rows}
    fitted = np.array([np.floor(256 * np.array(v)).astype(int) for _, v in rows] if by_copies else sorted(whole))
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T.astype(float), bias=True))
    assert model.n == n and np.allclose(model.explained, values[::-1][:3] / values.sum())
    for r in got:
        x = np.floor(256 * np.array(r.embedding)).astype(int)
        assert int(r.deviation) == ((n * x - sums) ** 2).sum()
        expected = (x - sums / n) @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs(r.whitened), np.abs(expected))


def test_whitening_of_few_equal_long_and_uneven_vectors(spark):
    def run(vectors):
        rows = [(i, v, "", "") for i, v in enumerate(vectors)]
        found, model, _ = whitening.whiten(spark.createDataFrame(rows, SCHEMA), "embedding")
        return {r.vec_id: r for r in found.collect()}, model

    assert run([])[0] == {} and run([None])[1] is None
    equal, _ = run([[1.0, 2.0]] * 3)
    assert [len(r.whitened) for r in equal.values()] == [0, 0, 0] and equal[0].deviation == 0
    uneven, _ = run([[1.0], [0.0, 1.0], []])
    assert len(uneven) == 3 and all(len(r.whitened) == 2 for r in uneven.values())
    long, _ = run([[1e12, 0.0], [-1e12, 1.0]])  # n * x and its square don't fit in 64 bits
    assert int(long[0].deviation) == (2 * 256 * 10**12) ** 2 + 256**2
