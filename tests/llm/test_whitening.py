import numpy as np
import pytest

from pagesmith.llm import whitening


@pytest.mark.parametrize("values", [np.arange(12.0), [5, 5, 5, 2, 2, 1, 0, 0], [3.0] * 6, [0.0] * 5, [1e9, 1e9 - 1e-3, 1, 1e-6], [7.0], [2, 1]])
@pytest.mark.parametrize("rotated", [True, False])
def test_leading_components_solve_the_matrix(values, rotated):
    values = np.sort(np.array(values, dtype=float))[::-1]
    q = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0] if rotated else np.eye(len(values))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 6)
    size = max(values[0], 1e-300)
    assert np.allclose(found, values[:6], rtol=0, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * size


def test_whitened_vectors(spark):
    rnd = np.random.default_rng(3)
    x = np.floor(rnd.normal(size=(400, 6)) @ rnd.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(7, x[7].tolist()), (900, x[7].tolist()), (None, x[8].tolist()), (901, None), (902, []), (903, [1, 2])]
    got = whitening.whitened(spark.createDataFrame([(*r, "own") for r in rows], "vec_id bigint, vector array<bigint>, n string"), 4).toPandas()
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    e, v = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * 403 and (got.n == n).all() and got.identity_error.max() < 1e-9
    for c in range(1, 5):
        part = got[(got.component == c) & (got.vec_id < 400)].drop_duplicates("vec_id").sort_values("vec_id")
        expected = (x - total / n) @ v[:, -c] / np.sqrt(e[-c])
        assert min(np.abs(part.whitened - s * expected).max() for s in (1, -1)) < 1e-7
        assert np.allclose(part.explained, e[-c] / e.sum()) and part.deviation.tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()


def test_odd_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    assert whitening.whitened(frame([])).collect() == []
    assert whitening.whitened(frame([(1, [3, 4]), (2, [3, 4])])).collect() == []
    line = whitening.whitened(frame([(1, [0, 0]), (2, [3_000_000_000, 4_000_000_000])])).collect()
    assert [(r.vec_id, r.component, r.deviation, round(abs(r.whitened), 9)) for r in sorted(line)] == [(1, 1, None, 1.0), (2, 1, None, 1.0)]
