"""Leading eigenvectors of a symmetric matrix that fits into memory, such as a covariance matrix."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis Q of a tridiagonal T with Q T Q' = ``matrix``, by Householder reflections."""
    t = np.array(matrix, float)
    basis = np.eye(len(t))
    for k in range(len(t) - 2):
        mirror = t[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            t[k + 1 :] -= 2 * np.outer(mirror, mirror @ t[k + 1 :])
            t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ mirror, mirror)
            basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ mirror, mirror)
    return np.diag(t).copy(), np.diag(t, 1).copy(), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues lie below it: the negative pivots of T - x."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    pivot, below = np.ones_like(at), np.zeros(len(at), int)
    for d, squared in zip(diagonal, np.append(0.0, off**2)):
        pivot = d - at - squared / pivot
        pivot[np.abs(pivot) < least] = -least
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection on the number of eigenvalues below a point."""
    reach = np.abs(np.append(0.0, off)) + np.abs(np.append(off, 0.0))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    rank = len(diagonal) - 1 - np.arange(k)
    for _ in range(100):
        middle = (low + high) / 2
        above = count_below(diagonal, off, middle) <= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors come from inverse iteration on the tridiagonal form; those of close eigenvalues are made
    orthogonal to each other at every step. The largest entry of each vector is positive.
    """
    diagonal, off, basis = tridiagonal(matrix)
    k, size = min(k, len(diagonal)), max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    values = leading_values(diagonal, off, k)
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((len(diagonal), k))
    for j, value in enumerate(values):
        close = vectors[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * size]
        # Equal eigenvalues are told apart by a shift that double precision does not see in the result.
        shifted = whole - (value + (j + 1) * 4 * EPS * size) * np.eye(len(diagonal))
        vector = np.random.default_rng(j).normal(size=len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector -= close @ (close.T @ vector)
            vector /= np.linalg.norm(vector)
        vectors[:, j] = vector
    vectors = basis @ vectors
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(k)])
