"""Whitening against a full eigendecomposition, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlake.llm.whitening import main_components, whiten


def _expected(vectors: np.ndarray, k: int):
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    return n, ((n * vectors - sums) ** 2).sum(axis=1), (vectors - sums / n) @ directions / np.sqrt(values), values / centred.var(axis=0).sum()


@pytest.mark.parametrize("width", [6, 90])
def test_whitened_values_equal_a_full_decomposition(spark, width):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(300, width)) * np.linspace(40, 4, width)).astype(np.int64) + 1_000_000
    vectors[50:60] = vectors[50]
    odd = [(900, None), (901, [1, None] * (width // 2)), (902, []), (903, [1] * (width + 1))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, vector array<long>")
    got = whiten(table, 4).collect()
    n, deviation, whitened, explained = _expected(vectors, 4)
    found = np.zeros((300, 4))
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (n, deviation[r["vec_id"]]) and r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9
    assert len(got) == 1200 and np.allclose(found * np.sign((found * whitened).sum(axis=0)), whitened, atol=1e-8)


def test_components_are_certified():
    values = np.append(np.linspace(50, 30, 10), np.linspace(29.5, 1, 190))
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(200, 200)))[0]
    covariance = (turn * values) @ turn.T
    found, directions = main_components(lambda block: covariance @ block, 200, 10)
    assert np.allclose(found, values[:10], rtol=1e-12) and np.allclose(np.abs(directions.T @ turn[:, :10]), np.eye(10), atol=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    kind = "vec_id long, vector array<long>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], kind)).count() == 0
    line = whiten(spark.createDataFrame([(1, [5, 5]), (2, [7, 5])], kind)).collect()
    assert sorted(abs(r["whitened"]) for r in line) == pytest.approx([1.0, 1.0])


def test_distances_beyond_a_long_are_null(spark):
    rows = [(1, [0]), (2, [4_000_000_000]), (3, [1_999_999_999])]
    got = {r["vec_id"]: r["deviation"] for r in whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()}
    assert got[1] is None and got[2] is None and got[3] == (3 * 1_999_999_999 - 5_999_999_999) ** 2
