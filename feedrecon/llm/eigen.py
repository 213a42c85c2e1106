"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

An integral of shifted inverses around an interval of the real line projects onto the
vectors whose eigenvalues lie in it (the FEAST method). A Rayleigh-Ritz step then
takes single vectors out of the projection, and the inertia of two shifted matrices
tells how many there must be, so that none is missed.

The matrix is one of dimensions by dimensions and fits in memory.
"""

from __future__ import annotations

import numpy as np

POINTS = 8  # of the integral, on the upper half of the circle
ROUNDS = 30
TOLERANCE = 1e-13  # of a residual, against the largest eigenvalue
NOISE = 1e-12  # eigenvalues below this share of the trace are rounding
SPREAD = 4.0  # the most that an interval's ends differ by


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix.

    Each step eliminates the largest pivot, or a pair where an entry off the diagonal
    is much larger; such a pair has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        sizes = np.abs(rest)
        single = int(np.argmax(np.diagonal(sizes)))
        pair = np.unravel_index(np.argmax(sizes), sizes.shape)
        if sizes[pair] == 0:
            break
        pivots = [single] if sizes[single, single] >= 0.64 * sizes[pair] else list(pair)
        above += int(len(pivots) == 2 or rest[single, single] > 0)
        others = np.delete(np.arange(len(rest)), pivots)
        across = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivots, pivots)], across.T)
    return above


def _ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best eigenpairs within the span of ``basis``, largest first."""
    space, sizes, _ = np.linalg.svd(basis, full_matrices=False)
    space = space[:, sizes > sizes[0] * 1e-13]
    values, inner = np.linalg.eigh(space.T @ matrix @ space)
    return values[::-1], space @ inner[:, ::-1]


def _between(matrix: np.ndarray, low: float, high: float, number: int) -> np.ndarray:
    """The ``number`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    centre, radius, size = (high + low) / 2, (high - low) / 2, len(matrix)
    x, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - x))
    inverses = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    projector = sum(w / 2 * radius * (turn * inverse).real for w, turn, inverse in zip(weights, turns, inverses))

    # Vectors just outside the interval fade slowly, so the space has room for them.
    margin = radius / 2
    room = count_above(matrix, low - margin) - count_above(matrix, high + margin) + 4
    while True:
        room = min(room, size)
        basis = np.random.default_rng(3).standard_normal((size, room)) if room < size else np.eye(size)
        for _ in range(ROUNDS):
            values, vectors = _ritz(matrix, projector @ basis if room < size else basis)
            inside = (values > low) & (values <= high)
            far = np.linalg.norm(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside], axis=0)
            if room == size or inside.sum() == number and (far <= TOLERANCE * np.abs(matrix).max() * size).all():
                return vectors[:, inside]
            basis = vectors
        room *= 2


def _gap(matrix: np.ndarray, near: float, floor: float) -> float:
    """A place at or a little below ``near`` that no eigenvalue touches."""
    step = max(near, floor) * 1e-9
    while count_above(matrix, near - step) != count_above(matrix, near + step):
        near -= 3 * step
    return near


def largest_eigenpairs(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` largest eigenvalues, falling, and unit eigenvectors as columns.

    ``matrix`` has no negative eigenvalues. Those that are zero but for rounding are
    left out, so there may be fewer.
    """
    trace = float(np.trace(matrix))
    if trace <= 0:
        return np.empty(0), np.empty((len(matrix), 0))
    floor = trace * NOISE
    wanted = min(number, count_above(matrix, floor))

    # From the top down, intervals whose ends are of one magnitude.
    high, found, vectors = trace * 1.01, 0, []
    while found < wanted:
        low = high / SPREAD
        total = count_above(matrix, low)
        for _ in range(20):  # no more of the spectrum than is asked for, ties apart
            if total <= wanted:
                break
            middle = (low + high) / 2
            if count_above(matrix, middle) < wanted:
                break
            low, total = middle, count_above(matrix, middle)
        low = floor if low <= floor else _gap(matrix, low, floor)
        total = count_above(matrix, low)
        if total > found:
            vectors.append(_between(matrix, low, high, total - found))
        high, found = low, total
    values, vectors = _ritz(matrix, np.hstack(vectors))
    if len(values) != found:
        raise ArithmeticError(f"{len(values)} eigenvalues found where there are {found}")
    return values[:wanted], vectors[:, :wanted]
