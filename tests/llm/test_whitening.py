"""Whitening against the full covariance in memory. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from aularisk.llm.whitening import leading_components, whiten


def expected(vectors, count):
    x = np.floor(64 * np.array(vectors, np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    c = (n * fit - total) / n
    e, q = np.linalg.eigh(c.T @ c / n)
    e, q = e[::-1][:count], q[:, ::-1][:, :count]
    apart = n * x - total
    return n, (apart ** 2).sum(axis=1), (apart / n) @ q / np.sqrt(e), e / (c ** 2).sum() * n


def test_equals_the_full_covariance(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((900, 24)) * np.linspace(3, 0.5, 24)).astype(np.float32)
    x[500:] = x[7]  # one vector holds almost half of all rows
    rows = [(i, v.tolist(), 1, "z") for i, v in enumerate(x)]
    odd = [(1000, None, 1, "z"), (1001, [], 1, "z"), (1002, [1.0] * 23 + [None], 1, "z"), (1003, [float("nan")] * 24, 1, "z"),
           (1004, [float("inf")] * 24, 1, "z"), (1005, [1.0, 2.0], 1, "z"), (None, x[3].tolist(), 1, "z")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n long, component string").repartition(6)
    got = {}
    for r in whiten(df, 6).collect():
        got.setdefault(r.vec_id, []).append(r)
    assert set(got) == set(range(900)) | {None}
    n, deviation, whitened, explained = expected(x, 6)
    table = np.zeros((900, 6))
    for i in range(900):
        assert {(r.n, r.deviation) for r in got[i]} == {(n, deviation[i])}
        assert sorted(r.component for r in got[i]) == [1, 2, 3, 4, 5, 6]
        for r in got[i]:
            table[i, r.component - 1] = r.whitened
            assert abs(r.explained / explained[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((table * whitened).sum(axis=0))
    assert np.abs(table * signs - whitened).max() < 1e-7


def test_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], kind)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], kind)).count() == 0
    flat = [(i, [float(i), 2.0 * i, 0.0]) for i in range(5)]  # a line has one component
    assert whiten(spark.createDataFrame(flat, kind)).select("component").distinct().count() == 1


def test_components_of_difficult_spectra():
    rng = np.random.default_rng(4)
    for values in (np.append([4e4, 130], np.linspace(70, 50, 126)), np.linspace(66, 58, 64), 2.0 ** -np.arange(200.0),
                   np.append(np.ones(5), np.zeros(95)), np.append([5.0, 3.0], np.full(78, 1e-3))):
        basis = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
        a, passes = (basis * values) @ basis.T, []
        e, q = leading_components(lambda b, a=a, passes=passes: passes.append(1) or a @ b, len(values), 16)
        largest = np.sort(values)[::-1][:16]
        assert np.abs(e - largest).max() <= 1e-12 * values.max()
        assert np.abs(a @ q - q * e).max() <= 1e-11 * values.max()
        assert len(passes) < 120, (values[:3], len(passes))
