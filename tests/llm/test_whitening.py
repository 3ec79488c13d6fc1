"""Whitening, against covariances in exact fractions."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from orbitrec.llm.whitening import fit_whitening, on_grid, whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string"


def _rows() -> list[tuple]:
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5)) + 3).astype(np.float32).tolist()
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [3e38] * 5, [1.0, 2.0], []]
    return [(i, v, "other") for i, v in enumerate(vectors + vectors[:20] + vectors[:1] * 50 + odd)]


def test_whitening_equals_exact_covariances(spark):
    rows = _rows()
    found = {r.vec_id: r for r in whiten(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", 3).collect()}
    assert set(found) == set(range(130))
    x = {i: [int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for i, v, _ in rows[:130]}
    distinct = sorted({tuple(v) for v in x.values()})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    centred = [[Fraction(c) - Fraction(s, n) for c, s in zip(v, sums, strict=True)] for v in distinct]
    exact = [[float(sum(v[i] * v[j] for v in centred) / n) for j in range(5)] for i in range(5)]
    spread, axes = np.linalg.eigh(np.array(exact))
    spread, axes = spread[::-1], axes[:, ::-1]
    for i, r in found.items():
        away = np.array([float(Fraction(c) - Fraction(s, n)) for c, s in zip(x[i], sums, strict=True)])
        assert np.abs(r.whitened) == pytest.approx(np.abs(away @ axes[:, :3] / np.sqrt(spread[:3])), abs=1e-9)
        assert int(r.deviation) == sum((n * c - s) ** 2 for c, s in zip(x[i], sums, strict=True))
        assert r.n == n and r.explained == pytest.approx((spread[:3] / spread.sum()).tolist())
        assert r.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    values = [(2**40, 5), (-(2**40), 7), (2**40 + 1, 6)]
    vectors = spark.createDataFrame([(list(v),) for v in values], "x array<bigint>")
    fitted = fit_whitening(vectors)
    x = np.array(values, object)
    assert [int(d) for d in fitted.deviation(np.array(values))] == [
        sum((3 * a - s) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for v in x
    ]


def test_without_spread_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    rows = whiten(same, "vec_id", "embedding").collect()
    assert [(r.n, r.whitened, r.explained, r.identity_error) for r in rows] == [(1, [None, None], [0.0, 0.0], 0.0)] * 2
    assert whiten(same.limit(0), "vec_id", "embedding").collect() == []
    assert on_grid(same.where("vec_id > 5"), "embedding").count() == 0
