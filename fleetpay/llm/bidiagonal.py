"""Leading right singular directions of a square matrix through its bidiagonal form.

Householder reflections reduce the matrix to an upper bidiagonal one.  The
squares of its singular values come from differential quotient-difference
sweeps with shifts (dqds), which never subtract and so stay accurate for small
values too.  Each direction is then read off a twisted factorisation.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square ``matrix``,
    falling, and their unit right singular vectors as columns."""
    diagonal, above, reflectors = _bidiagonal(matrix)
    size = diagonal.size
    scale = max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0))
    if scale == 0.0:
        return np.zeros(min(count, size)), np.eye(size)[:, :count]
    above[np.abs(above) <= EPS * scale] = 0.0
    edges = [0, *(np.flatnonzero(above == 0.0) + 1).tolist(), size]
    found = [(value, first, last) for first, last in zip(edges, edges[1:])
             for value in squared_singular_values(diagonal[first:last], above[first:last - 1])]
    values, vectors = [], []
    for value, first, last in sorted(found, reverse=True)[:count]:
        near = [v[first:last] for w, v in zip(values, vectors) if abs(w - value) <= 1e-3 * w]
        vector = np.zeros(size)
        vector[first:last] = _twisted_vector(diagonal[first:last], above[first:last - 1], value, near, scale)
        values.append(value)
        vectors.append(vector)
    directions = np.stack(vectors, axis=1)
    for at, v in reversed(reflectors):
        directions[at:] -= 2.0 * np.outer(v, v @ directions[at:])
    return np.array(values), directions


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The unit vector whose reflection turns ``x`` into a multiple of the first
    axis, and that multiple."""
    length = float(np.linalg.norm(x))
    target = -math.copysign(length, x[0])
    v = x.copy()
    v[0] -= target
    norm = np.linalg.norm(v)
    return (v / norm, target) if norm > 0.0 else (np.zeros_like(x), 0.0)


def _bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Diagonal, superdiagonal, and the reflections applied from the right."""
    a = np.array(matrix, float)
    size = len(a)
    diagonal, above, right = np.zeros(size), np.zeros(max(size - 1, 0)), []
    for k in range(size):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1:] -= 2.0 * np.outer(v, v @ a[k:, k + 1:])
        if k < size - 1:
            v, above[k] = _reflector(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2.0 * np.outer(a[k + 1:, k + 1:] @ v, v)
            right.append((k + 1, v))
    return diagonal, above, right


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> list[float]:
    """Squares of the singular values of an upper bidiagonal matrix, by dqds.

    A first sweep without a shift sums the inverses of all squares, which gives
    a shift just below the least of them; the second sweep applies it.  The last
    entry then converges to the least value and is split off."""
    values, parts = [], [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, shift = parts.pop()
        while q:
            cut = next((k for k in range(len(e) - 1, -1, -1)
                        if e[k] <= (4.0 * EPS) ** 2 * (shift + min(q[k], q[k + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], shift))
                q, e = q[cut + 1:], e[cut + 1:]
            if len(q) == 1:
                values.append(q[0] + shift)
                break
            if 1.5 * q[0] < q[-1]:
                q.reverse()
                e.reverse()
            below = 0.999999 * _least_bound(q, e)
            while (swept := _sweep(q, e, below)) is None:
                below = below / 2.0 if below > EPS * (shift + q[-1]) else 0.0
            q, e = swept
            shift += below
    return values


def _least_bound(q: list[float], e: list[float]) -> float:
    """A lower bound of the least squared singular value: one over the sum of
    all inverses."""
    d, inverses = q[0], 0.0
    for k in range(len(q)):
        if d <= 0.0:
            return 0.0
        inverses += 1.0 / d
        if k < len(e):
            d = q[k + 1] * (d / (d + e[k]))
    return 1.0 / inverses


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds sweep, or None if ``shift`` is above the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0.0:
            return None
        total = d + e[k]
        ratio = q[k + 1] / total if total > 0.0 else 0.0
        new_q.append(total)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return None if d < 0.0 else ([*new_q, d], new_e)


def _twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float, near: list[np.ndarray], scale: float) -> np.ndarray:
    """Unit eigenvector for ``value`` of the square of a bidiagonal matrix.

    The matrix less ``value`` is factorised from the top and from the bottom.
    Where the two meet with the least remainder, the vector is largest, and both
    halves follow from there by multiplications alone.  Among values that nearly
    agree, the next best place is taken if the vector points along one in ``near``."""
    tiny = EPS * EPS * scale * scale
    a = np.where(np.abs(diagonal) < EPS * scale, EPS * scale, diagonal)
    pivot, lower, size = (a * a).tolist(), (above / a[:-1]).tolist(), a.size
    solid = lambda x: x if abs(x) > tiny else tiny
    down, down_rest = [], [-value]
    for k in range(size - 1):
        d = solid(down_rest[k] + pivot[k])
        down.append(pivot[k] * lower[k] / d)
        down_rest.append(down[k] * lower[k] * down_rest[k] - value)
    up, up_rest = [0.0] * (size - 1), [0.0] * (size - 1) + [pivot[-1] - value]
    for k in range(size - 2, -1, -1):
        ratio = pivot[k] / solid(pivot[k] * lower[k] ** 2 + up_rest[k + 1])
        up[k] = lower[k] * ratio
        up_rest[k] = up_rest[k + 1] * ratio - value
    remainders = np.abs(np.array(down_rest) + np.array(up_rest) + value)
    best = None
    for twist in np.argsort(remainders, kind="stable")[:len(near) + 1]:
        z = np.zeros(size)
        z[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -up[k] * z[k]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in near:
                z -= (other @ z) * other
        if best is None or np.linalg.norm(z) > np.linalg.norm(best):
            best = z
        if np.linalg.norm(best) > 0.5:
            break
    return best / np.linalg.norm(best)
