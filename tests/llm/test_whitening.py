"""Whitened components against numpy's eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from swellgrade.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n int"


def expected(entries: np.ndarray, components: int):
    x = np.floor(64 * entries.astype("float64")).astype("int64") + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return centred @ vectors / np.sqrt(values), values, ((n * x - sums) ** 2).sum(axis=1)


def found(rows, components: int) -> np.ndarray:
    return np.array([row["whitened"] for row in sorted(rows, key=lambda row: (row["vec_id"], row["component"]))]).reshape(-1, components)


@pytest.mark.parametrize("dims", [5, 60])
def test_components_equal_those_of_numpy(spark, dims):
    draw = np.random.default_rng(dims)
    entries = (draw.standard_normal((300, dims)) * np.linspace(3, 0.5, dims)).astype("float32")
    odd = [(900, None, 0), (901, [None, *[1.0] * (dims - 1)], 0), (902, [float("nan")] * dims, 0), (903, [float("inf")] * dims, 0), (904, [1.0], 0), (905, [], 0)]
    table = spark.createDataFrame([(i, row.tolist(), i) for i, row in enumerate(entries)] + odd, VECTORS).repartition(3)
    rows = whitening.whitened(table, 5).collect()
    whitened, values, deviation = expected(entries, 5)
    got = found(rows, 5)
    got *= np.sign((got * whitened).sum(axis=0))
    assert np.abs(got - whitened).max() < 1e-8
    assert {(row["vec_id"], row["deviation"]) for row in rows} == set(enumerate(deviation.tolist()))
    assert all(row["n"] == 300 and row["identity_error"] < 1e-10 for row in rows)
    shares = {row["component"]: row["explained"] for row in rows}
    assert np.allclose([shares[k] * sum(np.linalg.eigvalsh(np.cov(np.floor(64 * entries.astype("float64")).T, bias=True))) for k in range(1, 6)], values)


def test_the_filter_converges_in_few_passes(spark, monkeypatch):
    """With many more dimensions than components, the components still come from a few passes."""
    draw = np.random.default_rng(7)
    entries = draw.standard_normal((400, 120)) * np.r_[np.linspace(6, 4, 8), np.linspace(2, 1, 112)]
    grid, dims = whitening.on_grid(spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(entries)], VECTORS))
    passes = []
    times = whitening.times_covariance
    monkeypatch.setattr(whitening, "times_covariance", lambda *given: passes.append(1) or times(*given))
    whitening.leading_components(grid, whitening.Centre(*whitening.exact_sums(grid, dims)), 8)
    assert 3 < len(passes) < 40


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0)] * 3, [(1, None, 0)]):
        assert whitening.whitened(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_vectors_on_a_line_have_one_component(spark):
    rows = whitening.whitened(spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], 0) for i in range(9)], VECTORS), 3).collect()
    assert {row["component"] for row in rows} == {1}
    assert abs(rows[0]["explained"] - 1) < 1e-12


def test_large_deviations_are_exact_or_null():
    centre = whitening.Centre(3, [3, 4])
    assert centre.deviations(np.array([[1, 2]])) == [4]
    assert centre.deviations(np.array([[1 << 29, 2]])) == [(3 * (1 << 29) - 3) ** 2 + 4]
    assert centre.deviations(np.array([[1 << 39, 2]])) == [None]
