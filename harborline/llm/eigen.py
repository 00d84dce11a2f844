"""The leading eigenpairs of a symmetric matrix by contour integration.

An integral around an interval of the real line, taken over solves with the shifted matrix
at a few complex points, projects any vectors onto the eigenvectors whose eigenvalues lie
in the interval.  A small eigenproblem inside that space extracts them, and the signs in a
triangular factorisation tell how many there must be.
"""

from __future__ import annotations

import numpy as np

#: Complex points on the upper half of each contour.
POINTS = 12
#: An interval's upper end as a multiple of its lower one.
SPREAD = 4.0
ROUNDS = 80


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``.

    Elimination keeps the signs: ``matrix - shift`` has as many positive eigenvalues as
    positive pivots.  Where all pivots left vanish, the shift moves up by a trifle.
    """
    rest = matrix - shift * np.eye(len(matrix))
    scale = np.abs(rest).max() or 1.0
    positive = 0
    for k in range(len(rest)):
        p = k + int(np.argmax(np.abs(np.diagonal(rest)[k:])))
        rest[[k, p]] = rest[[p, k]]
        rest[:, [k, p]] = rest[:, [p, k]]
        pivot = rest[k, k]
        if abs(pivot) <= 1e-15 * scale:
            return count_above(matrix, shift + 1e-13 * max(scale, abs(shift)))
        positive += pivot > 0
        column = rest[k + 1:, k].copy()
        rest[k + 1:, k + 1:] -= np.outer(column, column / pivot)
    return positive


def interval_filter(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """The matrix that keeps eigenvectors between ``low`` and ``high`` and damps the others."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius, one = (low + high) / 2, (high - low) / 2, np.eye(len(matrix))
    total = np.zeros_like(matrix)
    for node, weight in zip(nodes, weights):
        turn = np.exp(1j * np.pi * (1 + node) / 2)
        total += weight / 2 * np.real(radius * turn * np.linalg.solve((centre + radius * turn) * one - matrix, one))
    return total


def pairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in (low, high] and their unit eigenvectors as columns."""
    size, accepted = len(matrix), 4e-15 * len(matrix) ** 0.5 * np.abs(matrix).sum(axis=1).max()
    keep = interval_filter(matrix, low, high)
    width = min(size, 2 * count + 4)
    while True:
        space, last = np.random.default_rng(width).standard_normal((size, width)), np.inf
        for _ in range(ROUNDS):
            space, _ = np.linalg.qr(keep @ space)
            values, turned = np.linalg.eigh(space.T @ matrix @ space)
            space = space @ turned
            inside = (values > low) & (values <= high)
            if inside.sum() == count:
                found, vectors = values[inside], space[:, inside]
                error = np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max()
                if error <= accepted or (error <= 100 * accepted and error >= last / 2):
                    return found, vectors
                last = error
        if width == size:
            raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but they were not all found")
        width = min(size, 2 * width)


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` has no negative eigenvalues beyond rounding.  Fewer come back where fewer
    eigenvalues are above rounding, none for an empty or zero matrix.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) * 1.001
    low = 1e-12 * top
    inside = count_above(matrix, low) if top else 0
    wanted = min(count, inside)
    if not wanted:
        return np.empty(0), np.empty((len(matrix), 0))
    high = top
    while inside > wanted and high > low * (1 + 1e-9):
        middle = (low * high) ** 0.5
        above = count_above(matrix, middle)
        if above >= wanted:
            low, inside = middle, above
        else:
            high = middle
        if inside <= 2 * wanted and high < low * SPREAD:
            break
    values, vectors, above = [], [], inside
    while above:
        high = min(top, low * SPREAD)
        over = 0 if high == top else count_above(matrix, high)
        if above > over:
            found = pairs_between(matrix, low, high, above - over)
            values.append(found[0])
            vectors.append(found[1])
        low, above = high, over
    values, vectors = np.concatenate(values), np.concatenate(vectors, axis=1)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order], vectors[:, order]
