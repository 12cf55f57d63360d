"""MLlib-compatible L-BFGS updates and convergence criteria for solvers that keep their vectors on the executors."""

from typing import Self

import numpy as np

from phenoloom.learning.line_search import Trial, find_wolfe_step
from phenoloom.learning.specs import Settings

HISTORY_SIZE = 10
MIN_STEP_SIZE = 1e-10
# A fit converges when this many consecutive objective values are within tolerance, relative to the initial objective.
_CONVERGENCE_WINDOW = 20
_MIN_GRADIENT_NORM = 1e-8

# Solver vector layout: weights, gradient, then the deltas of both for each step in the history, newest first.
WEIGHTS, GRADIENT = 0, 1


def has_converged(
    objectives: list[float], gradient_norm: float, tolerance: float
) -> bool:
    """Return whether the objective has plateaued or the gradient norm is within tolerance."""
    recent = objectives[1:][-_CONVERGENCE_WINDOW:]
    has_plateaued = (
        len(recent) == _CONVERGENCE_WINDOW
        and max(recent) - recent[-1] <= tolerance * objectives[0]
    )
    return has_plateaued or gradient_norm <= max(
        tolerance * objectives[-1], _MIN_GRADIENT_NORM
    )


def descent_direction(products: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion and return the direction as coefficients of the stored vectors."""
    coeffs = -np.eye(len(products))[GRADIENT]
    history = [
        (s_idx, s_idx + 1)
        for s_idx in range(2, len(products), 2)
        if products[s_idx, s_idx + 1] > 0
    ]
    alphas = []
    for s_idx, y_idx in history:
        alphas.append(coeffs @ products[s_idx] / products[s_idx, y_idx])
        coeffs[y_idx] -= alphas[-1]
    if history:
        s_idx, y_idx = history[0]
        coeffs *= products[s_idx, y_idx] / products[y_idx, y_idx]
    for (s_idx, y_idx), alpha in zip(reversed(history), reversed(alphas), strict=True):
        coeffs[s_idx] += alpha - coeffs @ products[y_idx] / products[s_idx, y_idx]
    return coeffs


class _EvaluationRequired(Exception):
    """Raised when the line search requests a step size that has not been evaluated yet."""


class LbfgsOptimizer:
    """An L-BFGS optimizer whose caller evaluates the objective, so multiple optimizers can share a data pass.

    ``point`` is the next point to evaluate until ``done`` is set, after which it holds the solution.
    """

    def __init__(self, start: np.ndarray, settings: Settings):
        self.point, self.done = start, False
        self.objectives: list[float] = []
        self._settings = settings
        self._vectors = self._direction = None
        self._trials: list[Trial] = []
        self._length, self._retrying = 0.0, False

    @classmethod
    def solved(cls, point: np.ndarray, objectives: list[float]) -> Self:
        """Create an already finished optimizer with ``point`` as its solution."""
        optimizer = cls(point, Settings())
        optimizer.objectives, optimizer.done = objectives, True
        return optimizer

    def advance(self, objective: float, gradient: np.ndarray) -> None:
        """Advance the optimizer using the objective value and gradient at ``point``."""
        if self._vectors is None:
            self._vectors, self.objectives = np.array([self.point, gradient]), [
                objective
            ]
        else:
            self._trials.append(
                Trial(self._length, objective, float(gradient @ self._direction))
            )
        while self._trials or self._begin_search():
            try:
                accepted = self._replay_search()
            except _EvaluationRequired:
                self.point = self._vectors[WEIGHTS] + self._length * self._direction
                return
            self._trials = []
            if (
                accepted is not None
                and accepted.length * self._steepness >= MIN_STEP_SIZE
            ):
                self._accept(objective, gradient)
            elif self._retrying:
                break
            else:
                # Reset the history after a failed line search, and stop after two consecutive failures.
                self._vectors, self._retrying = self._vectors[:2], True
        self.point, self.done = self._vectors[WEIGHTS].copy(), True
        self._vectors = self._direction = None

    @property
    def _steepness(self) -> float:
        return float(np.linalg.norm(self._vectors[GRADIENT]))

    def _begin_search(self) -> bool:
        settings = self._settings
        if len(self.objectives) > settings.max_iter or has_converged(
            self.objectives, self._steepness, settings.tol
        ):
            return False
        self._direction = (
            descent_direction(self._vectors @ self._vectors.T) @ self._vectors
        )
        self._trials = [
            Trial(
                0.0,
                self.objectives[-1],
                float(self._vectors[GRADIENT] @ self._direction),
            )
        ]
        return True

    def _replay_search(self) -> Trial | None:
        """Replay the line search over the recorded trials. It is deterministic and can only accept the last trial."""
        recorded_trials = iter(self._trials)

        def evaluate(step_size: float) -> Trial:
            self._length, trial = step_size, next(recorded_trials, None)
            if trial is None:
                raise _EvaluationRequired
            return trial

        is_first = len(self.objectives) == 1
        return find_wolfe_step(
            evaluate, 1 / float(np.linalg.norm(self._direction)) if is_first else 1.0
        )

    def _accept(self, objective: float, gradient: np.ndarray) -> None:
        latest_vectors = np.array([self.point, gradient])
        self._vectors = np.vstack(
            [
                latest_vectors,
                latest_vectors - self._vectors[:2],
                self._vectors[2 : 2 * HISTORY_SIZE],
            ]
        )
        self.objectives.append(objective)
        self._retrying = False
