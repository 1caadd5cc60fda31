"""Whitening, against a plain version on all rows at once."""

import numpy as np

from contractlens.llm import queries, whitening
from contractlens.llm.eigen import leading_eigenpairs


def test_eigenpairs_match_a_full_decomposition():
    rng = np.random.default_rng(0)
    turned = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    cases = [np.zeros((3, 3)), np.diag([3.0, 3, 3, 1, 1, 0]), turned @ np.diag([2.0, 2, 2 - 1e-9, 1, 1, 0]) @ turned.T]
    cases += [a.T @ a for a in (rng.normal(size=(3 * n, n)) for n in (1, 2, 3, 64))]
    for matrix in cases:
        values, vectors = leading_eigenpairs(matrix, 4)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * max(1, np.abs(matrix).max() * len(matrix)))
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(1, np.abs(matrix).max()))
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def _check(rows, found):
    """``rows``: vec_id and vector of all usable rows."""
    x = np.floor(256 * np.array([v for _, v in rows], dtype=np.float64)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    variance = np.cov(distinct.T, bias=True)
    values, vectors = np.linalg.eigh(variance)
    order = np.argsort(-values)[:4]
    expected = (x - total / n) @ vectors[:, order] / np.sqrt(values[order])
    got = {(r["vec_id"], r["component"]): r for r in found}
    assert len(got) == len(found) == 4 * len(rows)
    signs = [np.sign(sum(got[i, k + 1]["whitened"] * expected[j, k] for j, (i, _) in enumerate(rows))) for k in range(4)]
    for j, (i, _) in enumerate(rows):
        for k in range(4):
            row = got[i, k + 1]
            assert row["n"] == n and row["deviation"] == int(((n * x[j] - total) ** 2).sum())
            assert np.isclose(row["whitened"], signs[k] * expected[j, k], atol=1e-8)
            assert np.isclose(row["explained"], values[order[k]] / np.trace(variance), rtol=1e-9) and row["identity_error"] < 1e-9


def test_whitening_matches_a_plain_version_on_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(200, 12)) * np.linspace(3, 0.3, 12) + 0.7).tolist()
    vectors += [vectors[0]] * 100 + [[0.0] * 12]  # a third are copies
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 12, [None] + [1.0] * 11, [-inf] + [0.0] * 11, [1e30] * 12, [1.0] * 11]
    rows = list(enumerate(vectors))
    everything = [(i, v, "x") for i, v in rows] + [(1000 + i, v, "x") for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(everything, "vec_id long, embedding array<double>, n string").repartition(5)).collect()
    _check(rows, found)


def test_few_or_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [0.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert [round(abs(r["whitened"]), 9) for r in two] == [1.0] * 3 and all(r["component"] == 1 and abs(r["explained"] - 1) < 1e-12 for r in two)


def test_stored_vectors(spark, tiny):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect() if r["embedding"]]
    found = queries.whitened_vectors(spark, tiny)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    _check(rows, found.collect())
