"""Singular values and right singular vectors of a small matrix, accurate even where they are tiny.

Householder reflections make the matrix bidiagonal; the differential qd algorithm finds the squares of
its singular values with quotients and sums of positive numbers, so small ones keep their relative accuracy; a
factorisation from both ends that meets in the middle (a twisted one) gives the vector of each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns ``x`` into a multiple of the first axis (zero if it is one)."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size > 0 and np.any(x[1:]) else np.zeros_like(x)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, above, w``: the square matrix ``r`` is an orthogonal matrix times the bidiagonal one times ``w.T``."""
    a, n = np.array(r, float), r.shape[0]
    w = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential qd transform; None if the shift was above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        total = d + e[k]
        part = q[k + 1] / total if total > 0 else 1.0
        new_q.append(total)
        new_e.append(e[k] * part)
        d = (d * part if total > 0 else q[k + 1]) - shift
    return (new_q + [d], new_e) if d >= 0 else None


def _safe_shift(q: list[float], e: list[float]) -> float:
    """At most the smallest value: one over the sum of all values' inverses."""
    row = total = 0.0
    for k in range(len(q) - 1, -1, -1):
        if q[k] <= 0:
            return 0.0
        row = (1 + (e[k] * row if k < len(e) else 0.0)) / q[k]
        total += row
    return (1 - 4 * len(q) * EPS) / total if np.isfinite(total) else 0.0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling."""
    found, blocks = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS ** 2 * (moved + min(q[k], q[k + 1]))), None)
            if cut is not None:  # the matrix falls apart here
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _safe_shift(q, e)
            done = _step(q, e, shift)
            if done is None:
                shift, done = 0.0, _step(q, e, 0.0)
            (q, e), moved = done, moved + shift
        found.append(moved + q[0])
    return np.sort(found)[::-1]


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit vector z with B.T B z = value z, for a bidiagonal matrix B without zeros above its diagonal."""
    n, tiny = len(diagonal), np.finfo(float).tiny
    d = np.where(diagonal == 0, tiny ** 0.5, diagonal) ** 2
    low = above / np.where(diagonal[:-1] == 0, tiny ** 0.5, diagonal[:-1])
    down, up = np.empty(n), np.empty(n)
    left, right = np.empty(n - 1), np.empty(n - 1)
    down[0], up[n - 1] = -value, d[n - 1] - value
    for i in range(n - 1):
        left[i] = d[i] * low[i] / ((down[i] + d[i]) or tiny)
        down[i + 1] = left[i] * low[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        part = d[i] / ((d[i] * low[i] ** 2 + up[i + 1]) or tiny)
        right[i] = low[i] * part
        up[i] = up[i + 1] * part - value
    k = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[k] = 1.0
    for i in range(k - 1, -1, -1):
        z[i] = -left[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] = -right[i] * z[i]
    return z / np.linalg.norm(z)


def right_singular(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of ``r`` and their right singular vectors, as columns.

    Values too close together to tell their vectors apart share a plane; vectors in it are made orthogonal.
    """
    diagonal, above, w = bidiagonalise(r)
    n = len(diagonal)
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0.0))
    if scale == 0:
        return np.zeros(count), w[:, :count]
    above[np.abs(above) <= EPS * scale * 1e-3] = 0.0
    ends = [0, *(np.flatnonzero(above == 0) + 1), n]
    pairs = []
    for start, end in zip(ends, ends[1:]):  # between zeros above the diagonal, values are apart
        values = squared_singular_values(diagonal[start:end], above[start:end - 1])
        pairs += [(value, start, end) for value in values]
    pairs.sort(key=lambda p: -p[0])
    b = np.diag(diagonal) + np.diag(above, 1)
    square, vectors, rng = b.T @ b, np.zeros((n, count)), np.random.default_rng(0)
    for i, (value, start, end) in enumerate(pairs[:count]):
        z = np.zeros(n)
        z[start:end] = _twisted_vector(diagonal[start:end], above[start:end - 1], value)
        near = [j for j in range(i) if pairs[j][0] - value <= 1e-5 * pairs[0][0]]
        for _ in range(3 if near else 0):
            rest = z - vectors[:, near] @ (vectors[:, near].T @ z)
            if np.linalg.norm(rest) > 0.5:
                z = rest / np.linalg.norm(rest)
                continue
            z = np.linalg.solve(square - (value + 16 * EPS * pairs[0][0]) * np.eye(n), rng.standard_normal(n))
            z /= np.linalg.norm(z)
            z -= vectors[:, near] @ (vectors[:, near].T @ z)
            z /= np.linalg.norm(z)
        vectors[:, i] = z
    return np.array([p[0] for p in pairs[:count]]), w @ vectors
