"""Per-task computations for a conjugate gradient step, given all equations for a set of users.

The unknowns of the non-user blocks are concatenated into one vector, each block starting at its
``offset``. Every per-user vector in the iteration is a weighted sum over each user's equations,
where each term is a multiple of the target plus one coefficient per non-user unknown. These
*coefficients*, with the target multiplier last, represent the vector implicitly between passes.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from halfstar.operators.kernels import Columns

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UserEquations:
    """Conjugate gradient operations on bundled equations whose ``user`` block has the given ``penalty``."""

    def __init__(
        self, user: str, penalty: float, offsets: dict[str, int], size: int
    ) -> None:
        self.user = user
        self.penalty = penalty
        self.offsets = offsets
        self.size = size

    def start(self, chunk: Columns, _: None) -> np.ndarray:
        """Return the weight sums per non-user unknown, followed by the weighted target sums."""
        terms = chunk["weight"], chunk["weight"] * chunk["target"]
        return np.concatenate([self._per_unknown(chunk, values) for values in terms])

    def step(
        self, chunk: Columns, coefficients: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return the users' :func:`compute_step_totals`, then the matrix-vector product per non-user unknown.

        ``coefficients`` represent the users' residual, their search direction, and the search
        direction of the non-user unknowns.
        """
        diagonal = self._diagonal(chunk)
        non_user_terms = self._per_equation(chunk, coefficients[2])
        residual, scaled_direction = (
            self._per_user(chunk, self._per_equation(chunk, c))
            for c in coefficients[:2]
        )
        direction = scaled_direction / diagonal
        curvature = scaled_direction + self._per_user(chunk, non_user_terms)
        matvec = self._per_unknown(
            chunk, chunk["weight"] * (non_user_terms + direction[chunk["owner"]])
        )
        return np.append(
            compute_step_totals(residual, direction, curvature, diagonal), matvec
        )

    def values(self, coefficients: np.ndarray, chunk: Columns) -> Columns:
        """Return each user's ``key`` and the ``value`` computed from ``coefficients``."""
        values = self._per_user(
            chunk, self._per_equation(chunk, coefficients)
        ) / self._diagonal(chunk)
        keys = np.zeros(len(values), np.int64)
        keys[chunk["owner"]] = chunk[self.user]
        return {"key": keys[1:], "value": values[1:]}

    def _diagonal(self, chunk: Columns) -> np.ndarray:
        return np.append(1.0, self._per_user(chunk, 1.0)[1:] + self.penalty)

    def _per_equation(self, chunk: Columns, coefficients: np.ndarray) -> np.ndarray:
        return coefficients[-1] * chunk["target"] + sum(
            coefficients[offset:][chunk[block]]
            for block, offset in self.offsets.items()
        )

    def _per_user(self, chunk: Columns, values: np.ndarray | float) -> np.ndarray:
        return np.append(0.0, np.bincount(chunk["owner"], chunk["weight"] * values)[1:])

    def _per_unknown(self, chunk: Columns, values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(offset + chunk[block], values, self.size)
            for block, offset in self.offsets.items()
        )


STEP_TOTALS = ("correction", "residual_norm", "curvature_norm", "overlap", "bend")


def compute_step_totals(
    residual: np.ndarray,
    direction: np.ndarray,
    curvature: np.ndarray,
    diagonal: np.ndarray,
) -> np.ndarray:
    """Compute ``STEP_TOTALS`` for a subset of the unknowns. The first is a maximum and the rest are sums."""
    correction = residual / diagonal
    dot_products = (
        residual @ correction,
        curvature @ (curvature / diagonal),
        correction @ curvature,
        direction @ curvature,
    )
    return np.array([np.abs(correction).max(), *dot_products])
