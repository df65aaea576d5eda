"""Non-negative least squares over length combinations, using the Lawson-Hanson active set method.

A combination is a zero-padded row of lengths. Its column in the design matrix counts the
occurrences of each length. The method keeps at most one combination per length, and this sparsity
makes the solution robust to rounding.
"""

import numpy as np

# Stop when no combination would reduce the error by a significant fraction of one piece.
_TOLERANCE = 0.05
_STEPS_PER_LENGTH = 8
_EPSILON = 1e-7
_DEFERRED_UPDATES = 64


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat count of each combination that best approximates `histogram`."""
    active = _ActiveSet(combinations, len(histogram))
    lengths_by_position = np.ascontiguousarray(combinations.T)
    tolerance = max(_TOLERANCE, _EPSILON * histogram.mean())
    for _ in range(_STEPS_PER_LENGTH * len(histogram) if len(combinations) else 0):
        residual = histogram - active.lengths_used()
        residual[0] = 0
        gains = sum(residual.take(lengths) for lengths in lengths_by_position)
        best = gains.argmax()
        if gains[best] <= tolerance or not active.admit(best, gains[best]):
            break
    repeats = np.zeros(len(combinations))
    repeats[active.members[active.in_use]] = active.repeats[active.in_use]
    return repeats


class _ActiveSet:
    """The active combinations, one per slot, with their least-squares repeat counts."""

    def __init__(self, combinations: np.ndarray, slots: int):
        self._combinations = combinations
        self._inverse = _InverseGram(slots)
        self.members = np.zeros(slots, np.intp)
        self.in_use = np.zeros(slots, bool)
        self.repeats = np.zeros(slots)

    def lengths_used(self) -> np.ndarray:
        """Return the number of pieces of each length used by the current solution."""
        lengths = self._combinations[self.members]
        weights = np.repeat(self.repeats, lengths.shape[1])
        return np.bincount(lengths.ravel(), weights, len(self.members))

    def admit(self, combination: int, gain: float) -> bool:
        """Add a combination and re-solve, unless it is linearly dependent on the active set."""
        column = np.bincount(
            self._combinations[combination], minlength=len(self.members)
        )
        column[0] = 0
        dot_products = (
            column[self._combinations[self.members]].sum(axis=1) * self.in_use
        )
        nonzero = np.flatnonzero(dot_products)
        direction = -dot_products[nonzero] @ self._inverse.rows(nonzero) * self.in_use
        schur_complement = column @ column + dot_products @ direction
        if schur_complement < _EPSILON:
            return False
        slot = self.in_use.argmin()
        self.members[slot], self.in_use[slot], direction[slot] = combination, True, 1
        self._inverse.add_outer(direction, 1 / schur_complement)
        self._move_to(self.repeats + direction * (gain / schur_complement))
        return True

    def _move_to(self, target: np.ndarray) -> None:
        """Step towards the unconstrained solution, dropping combinations whose count reaches 0."""
        while len(negative := np.flatnonzero(target < 0)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - target[negative]
            )
            slot = negative[step_sizes.argmin()]
            self.repeats += step_sizes.min() * (target - self.repeats)
            row = self._inverse.rows(slot) * self.in_use
            self._inverse.add_outer(row, -1 / row[slot])
            self.in_use[slot] = False
            target = (target - row * (target[slot] / row[slot])) * self.in_use
        self.repeats = target


class _InverseGram:
    """A symmetric matrix whose rank-one updates are buffered and applied as one matrix product."""

    def __init__(self, size: int):
        self._settled = np.zeros((size, size))
        self._vectors = np.zeros((_DEFERRED_UPDATES, size))
        self._scales = np.zeros(_DEFERRED_UPDATES)
        self._deferred = 0

    def rows(self, indices) -> np.ndarray:
        """Return the rows at `indices`, including pending updates."""
        return (
            self._settled[indices]
            + (self._vectors.T[indices] * self._scales) @ self._vectors
        )

    def add_outer(self, vector: np.ndarray, scale: float) -> None:
        """Add `scale` times the outer product of `vector` with itself."""
        if self._deferred == _DEFERRED_UPDATES:
            self._settled = self.rows(slice(None))
            self._scales[:], self._deferred = 0, 0
        self._vectors[self._deferred], self._scales[self._deferred] = vector, scale
        self._deferred += 1
