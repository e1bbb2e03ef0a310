"""Principal directions against a dense eigenvalue solver on small vectors."""

import numpy as np
import pytest

from latetrack.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int"


def dense(entries, components):
    x = np.floor(64 * np.asarray(entries, np.float32).astype(float)).astype(np.int64) + 1_000_000
    apart = len(x) * x - x.sum(0)
    centred = apart / len(x)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return (apart ** 2).sum(1), centred @ directions / np.sqrt(values), values / centred.var(0).sum()


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    entries = rng.normal(size=(200, 12)) * np.linspace(0.3, 2, 12)
    entries[7] = entries[8]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(entries)]
    odd = [(900, None, 1), (901, [float("nan")] * 12, 1), (902, [None] + [0.5] * 11, 1), (903, [float("inf")] * 12, 1), (904, [], 1)]
    out = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA), 5).toPandas().sort_values(["vec_id", "component"])
    deviation, whitened, explained = dense(entries, 5)
    assert out["vec_id"].tolist() == np.repeat(np.arange(200), 5).tolist()
    assert out["deviation"].tolist() == np.repeat(deviation, 5).tolist() and set(out["n"]) == {200}
    got = out["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(np.abs(got), np.abs(whitened), atol=1e-10) and np.allclose(np.cov(got.T, bias=True), np.eye(5), atol=1e-10)
    assert np.allclose(out["explained"][:5], explained, rtol=1e-12) and out["identity_error"].max() < 1e-10


def test_fewer_directions_and_empty_tables(spark):
    flat = [(i, [float(i), 2.0 * i, 0.0], 1) for i in range(9)]
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    out = whitening.whiten(table(flat + [(20, [1.0], 1), (21, [3.0], 1)])).collect()
    assert {r["component"] for r in out} == {1} and {(r["vec_id"] > 10, r["n"]) for r in out} == {(False, 9), (True, 2)}
    assert whitening.whiten(table([(1, [0.5, 1.0], 1)] * 4)).count() == 0
    assert whitening.whiten(table([])).count() == 0


@pytest.mark.parametrize("dim", [40, 400])
def test_search_settles_to_double_precision(dim):
    rng = np.random.default_rng(dim)
    axes = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    values = np.sort(rng.random(dim) ** 4)[::-1]
    values[3] = values[4]  # a tie
    matrix = (axes * values) @ axes.T
    found, directions = whitening.leading_directions(lambda m: matrix @ m, dim, 20, values.sum())
    assert np.allclose(found, values[:20], atol=1e-13)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12
    assert np.allclose(directions.T @ directions, np.eye(20), atol=1e-13)


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(12, 12))
    matrix = matrix + matrix.T
    right = rng.normal(size=(12, 3))
    assert np.allclose(matrix @ whitening.minres(lambda m: matrix @ m, right, 12), right, atol=1e-6)
