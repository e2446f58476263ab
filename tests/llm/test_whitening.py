"""Whitening against NumPy's eigenvectors, on small made-up tables."""

import numpy as np
import pytest

from faultscope.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, deviation string, component string, place string"


def test_solver_matches_a_full_decomposition():
    random = np.random.default_rng(1)
    flat = random.standard_normal((400, 70))
    equal = flat @ np.diag(np.r_[np.full(40, 3.0), np.ones(30)])
    for rows in (flat, equal, flat / np.arange(1, 71), flat[:, :3], flat * [1.0, *[0.0] * 69]):
        covariance = rows.T @ rows / len(rows)
        values, directions = whitening.strongest_directions(lambda block: covariance @ block, covariance.shape[0], 4)
        assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-12, atol=1e-12 * values[0])
        assert np.allclose(covariance @ directions.T, directions.T * values, atol=1e-10 * values[0])


def test_deviations_are_exact_or_null():
    rows = np.array([[3, -4], [2**40, 1]])
    assert whitening.deviations(rows[:1], 5, [1, 2]) == [14**2 + 22**2]
    assert whitening.deviations(rows, 5, [1, 2]) == [14**2 + 22**2, None]


def test_whitened_rows_match_direct_algebra(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((90, 6)) * [3, 2, 1, 0.5, 0.5, 0.1]).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v, None, "x", "x", "x") for i, v in enumerate([*vectors, vectors[0], vectors[0], *odd])]
    table = spark.createDataFrame([*rows, rows[1], (None, vectors[2], 1, None, None, None)], SCHEMA).repartition(4)
    found = whitening.whiten(table, "vec_id", "embedding", components=4).collect()

    x = np.floor(256 * np.array(vectors, dtype=np.float64)).astype(np.int64)
    x, sums = np.unique(x, axis=0), np.unique(x, axis=0).sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 4 * (len(vectors) + 4)
    signs, source = {}, {None: 2, 90: 0, 91: 0}
    for row in found:
        vector = np.floor(256 * np.array(vectors[source.get(row["vec_id"], row["vec_id"])], dtype=np.float64)).astype(np.int64)
        place = row["component"] - 1
        direct = (vector - sums / len(x)) @ directions[:, place] / np.sqrt(values[place])
        signs.setdefault(place, 1 if abs(direct - row["whitened"]) < abs(direct + row["whitened"]) else -1)
        assert row["whitened"] == pytest.approx(signs[place] * direct, abs=1e-9)
        assert row["n"] == len(x) and row["deviation"] == ((len(x) * vector - sums) ** 2).sum()
        assert row["explained"] == pytest.approx(values[place] / values.sum()) and row["identity_error"] < 1e-9


def test_tables_without_variance_have_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0], 1, "x", "x", "x"), (2, [1.0, 2.0], 1, "x", "x", "x")], SCHEMA)
    assert whitening.whiten(one, "vec_id", "embedding").columns == [
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
