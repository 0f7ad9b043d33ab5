"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The signs of the pivots of an LDLᵀ factorization of ``matrix - shift I`` tell how many eigenvalues lie
above the shift (Sylvester's law of inertia). Such counts narrow each eigenvalue down to an interval
that holds no other; Rayleigh quotient iteration then converges to it cubically, and the counts at the
interval's ends prove which one in order it is. The matrix has one row per vector component, so it is
small whatever the number of vectors.
"""

from __future__ import annotations

import numpy as np

#: An eigenvalue interval this narrow, as a share of the largest eigenvalue, holds equal eigenvalues.
EQUAL = 1e-13
#: Share of the trace below which an eigenvalue cannot be told from zero.
ZERO = 1e-13
#: Growth bound of pivoting with blocks of one and two rows (Bunch and Parlett, 1971).
PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``, from the pivots of an LDLᵀ factorization."""
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        apart = np.abs(rest)
        np.fill_diagonal(apart, 0.0)
        one, pair = int(diagonal.argmax()), np.unravel_index(apart.argmax(), apart.shape)
        if max(diagonal[one], apart[pair]) == 0:
            break
        chosen = [one] if diagonal[one] >= PIVOT * apart[pair] else list(pair)
        pivot = rest[np.ix_(chosen, chosen)]
        # A block of two has a negative determinant: one positive and one negative eigenvalue.
        above += len(chosen) == 2 or bool(pivot[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), chosen)
        cross = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - cross @ np.linalg.solve(pivot, cross.T)
    return above


def refined(matrix: np.ndarray, low: float, high: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair from the shift amid ``low`` and ``high``, orthogonal to the eigenvectors ``found``."""

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    size = np.abs(matrix).sum(axis=1).max()
    value = (low + high) / 2
    vector = unit(np.random.default_rng(len(found)).standard_normal(len(matrix)))
    best = (np.inf, value, vector)
    for turn in range(12):
        try:
            vector = unit(np.linalg.solve(matrix - value * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            value += np.spacing(size)
            continue
        quotient = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if error < best[0]:
            best = (error, quotient, vector)
        elif best[0] < 1e-12 * size:
            break
        value = quotient if turn else value  # the second step keeps the shift, to settle on the nearest pair
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as rows.

    Eigenvalues that cannot be told from zero are left out. Equal ones get orthogonal eigenvectors.
    """
    trace = float(np.trace(matrix))
    values: list[float] = []
    vectors = np.zeros((0, len(matrix)))
    if not trace > 0:
        return np.array(values), vectors
    floor, top = ZERO * trace, trace * (1 + 1e-12)
    counts = {floor: eigenvalues_above(matrix, floor), top: 0}
    for number in range(1, min(most, counts[floor]) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            alone = counts[low] == number and counts[high] == number - 1
            if alone or high - low <= EQUAL * trace:
                value, vector = refined(matrix, low, high, vectors)
                if not alone or low < value < high:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
