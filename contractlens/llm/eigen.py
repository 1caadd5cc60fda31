"""Leading eigenvalues and eigenvectors of a symmetric matrix."""

from __future__ import annotations

import numpy as np


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction: diagonal and off-diagonal of t, and the orthogonal q with a = q t q'."""
    a, n = a.astype(np.float64).copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray, tiny: float) -> np.ndarray:
    """Sturm count: how many eigenvalues lie below each x."""
    below, pivot = np.zeros(len(x), np.int64), np.ones(len(x))
    for value, off in zip(diagonal, np.append(0.0, beside * beside), strict=True):
        pivot = value - x - off / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues come from bisection on Sturm counts, eigenvectors from inverse
    iteration; those of close eigenvalues are kept at right angles. The sign of a
    vector makes its greatest entry positive.
    """
    n = len(matrix)
    k = min(k, n)
    diagonal, beside, q = tridiagonal(matrix)
    around = np.append(0.0, np.abs(beside)) + np.append(np.abs(beside), 0.0)
    scale = float((np.abs(diagonal) + around).max())
    if k == 0 or scale == 0:
        return np.zeros(k), np.eye(n)[:, :k]
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    wanted = n - 1 - np.arange(k)  # so many eigenvalues lie below the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        under = _count_below(diagonal, beside, middle, np.finfo(float).tiny / np.finfo(float).eps) > wanted
        low, high = np.where(under, low, middle), np.where(under, middle, high)
        if (high - low).max() <= 2 * np.finfo(float).eps * scale:
            break
    values = (low + high) / 2

    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors, random = np.zeros((n, k)), np.random.default_rng(5)
    for i, value in enumerate(values):
        near = vectors[:, [j for j in range(i) if values[j] - value < 1e-3 * scale]]
        shifted = t - (value + (i + 1) * 2 * np.finfo(float).eps * scale) * np.eye(n)  # never quite singular
        x = random.normal(size=n)
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x -= near @ (near.T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    vectors = q @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
