"""Principal directions of a triangular factor: bidiagonal form, its singular values by dqds, its vectors by twisted factors.

All of it works on one square matrix, whose size is the length of the vectors it stands for, not their number.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v.x) is zero beyond its first entry; zeros if x is already."""
    v = x.copy()
    if not x[1:].any():
        return np.zeros_like(x)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce a square matrix by reflections from both sides to an upper bidiagonal one.

    Returns its diagonal, the entries above it, and the orthogonal matrix that turns its right singular vectors into
    those of ``a``.
    """
    a, n = a.astype(float), len(a)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step with a shift; the last result tells whether it was small enough."""
    d, ds, new_q, new_e = q[0] - shift, [], [], []
    for i, above in enumerate(e):
        ds.append(d)
        total = d + above
        new_q.append(total)
        new_e.append(above * (q[i + 1] / total) if total else 0.0)
        d = (q[i + 1] * (d / total) if total else q[i + 1]) - shift
    return [*new_q, d], new_e, [*ds, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix in falling order, each to high relative accuracy.

    A step without shift gives a lower bound of the smallest remaining value, which then serves as the next shift; so no
    step subtracts too much, and the last row separates after a few of them.
    """
    scale = max(np.abs(diagonal).max(), np.abs(above).max(initial=0)) or 1.0
    q, e = (((x / scale) ** 2).tolist() for x in (diagonal, above))
    found, shifted = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= _EPS**2 * (shifted + q[-1]) or e[-1] < 1e-300:
            found.append(shifted + q.pop())
            e = e[:-1]
            continue
        q, e, d = _transform(q, e, 0.0)
        bound = 0.0 if min(d) <= 0 else (1 - 8 * len(q) * _EPS) / sum(1 / x for x in d)
        new_q, new_e, d = _transform(q, e, bound)
        if bound and min(d) >= 0:
            q, e, shifted = new_q, new_e, shifted + bound
    return np.sort(found)[::-1] * scale**2


def _twisted(q: np.ndarray, low: np.ndarray, value: float) -> np.ndarray:
    """The eigenvector for ``value`` of the matrix L D L', with D = ``q`` and ``low`` below L's diagonal of ones.

    The shifted matrix is factored from the top and from the bottom. Where both meet with the smallest remainder, the
    vector has a large entry, from which the others follow by multiplications alone.
    """
    n, tiny = len(q), _EPS * max(value, 1e-300) * _EPS
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        pivot = s[i] + q[i] or tiny
        down[i] = q[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = q[i] * low[i] ** 2 + p[i + 1] or tiny
        up[i] = low[i] * q[i] / pivot
        p[i] = p[i + 1] * (q[i] / pivot) - value
    top = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[top] = 1
    for i in range(top - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(top, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest eigenvalues of R'R with their unit eigenvectors as columns, and the sum of all eigenvalues.

    At most ``most`` are returned, and none that are zero to rounding. Values that lie very close together have no
    vectors of their own; theirs are made orthogonal within the space they span. Signs are chosen so that a vector's
    entry of largest size is positive.
    """
    diagonal, above, right = bidiagonal(r)
    values = squared_singular_values(diagonal, above)
    keep = min(most, int((values > values[0] * (len(r) * _EPS) ** 2).sum())) if values[0] > 0 else 0
    # a zero on the diagonal has no L D L' form; this moves no kept value by more than rounding
    diagonal = np.where(np.abs(diagonal) > np.sqrt(values[0]) * _EPS**2, diagonal, np.sqrt(values[0]) * _EPS**2 or 1)
    q, low = diagonal**2, above / diagonal[:-1]
    vectors = np.zeros((len(r), keep))
    full = np.diag(diagonal) + np.diag(above, 1)
    square = full.T @ full
    for k in range(keep):
        near = [i for i in range(k) if values[i] - values[k] < 1e-5 * values[i]]
        z = _twisted(q, low, values[k])
        if near:  # inverse iteration, kept apart from the vectors of the neighbouring values
            others, start = vectors[:, near], np.random.default_rng(k).normal(size=len(r))
            shifted = square - values[k] * (1 + 4 * _EPS) * np.eye(len(r)) + np.eye(len(r)) * _EPS * values[0]
            z = z - others @ (others.T @ z)
            z = z if np.linalg.norm(z) > 0.5 else start
            for _ in range(4):
                z = np.linalg.solve(shifted, z)
                for _ in range(2):
                    z -= others @ (others.T @ z)
                z /= np.linalg.norm(z)
        vectors[:, k] = z
    vectors = right @ vectors
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(keep)]) if keep else 1
    return values[:keep], vectors * signs, float(values.sum())
