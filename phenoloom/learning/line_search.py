"""Strong Wolfe line search (Nocedal and Wright, algorithms 3.5 and 3.6)."""

import math
from collections.abc import Callable
from typing import NamedTuple

# These match MLlib's line search parameters.
_SUFFICIENT_DECREASE = 1e-4
_CURVATURE = 0.9
_STEP_GROWTH_FACTOR = 1.5
_BRACKET_MARGIN = 0.1
_MAX_TRIALS = 10


class Trial(NamedTuple):
    """The objective value and directional derivative at a given step size."""

    length: float
    value: float
    slope: float


def find_wolfe_step(
    evaluate: Callable[[float], Trial], step_size: float
) -> Trial | None:
    """Search from ``step_size`` and return the first trial meeting the strong Wolfe conditions, or ``None``."""
    origin = evaluate(0.0)

    def satisfies_armijo(trial: Trial) -> bool:
        return (
            trial.value
            <= origin.value + _SUFFICIENT_DECREASE * trial.length * origin.slope
        )

    def satisfies_curvature(trial: Trial) -> bool:
        return abs(trial.slope) <= _CURVATURE * abs(origin.slope)

    def zoom(low: Trial, high: Trial) -> Trial | None:
        for _ in range(_MAX_TRIALS):
            interpolated_step = _cubic_minimum(*sorted((low, high)))
            if interpolated_step is None:
                break
            trial = evaluate(interpolated_step)
            if not satisfies_armijo(trial) or trial.value >= low.value:
                high = trial
            elif satisfies_curvature(trial):
                return trial
            else:
                low, high = trial, (
                    low if trial.slope * (high.length - low.length) >= 0 else high
                )
        return None

    previous = origin
    for _ in range(_MAX_TRIALS if origin.slope <= 0 else 0):
        trial = evaluate(step_size)
        if not satisfies_armijo(trial) or (
            previous is not origin and trial.value >= previous.value
        ):
            return zoom(previous, trial)
        if satisfies_curvature(trial):
            return trial
        if trial.slope >= 0:
            return zoom(trial, previous)
        previous = trial
        step_size = step_size * _STEP_GROWTH_FACTOR
    return None


def _cubic_minimum(left: Trial, right: Trial) -> float | None:
    """Return the cubic interpolant's minimizer, clamped away from both endpoints, or ``None`` if it has none."""
    width = right.length - left.length
    try:
        d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
        d2 = math.sqrt(d1 * d1 - left.slope * right.slope)
        fraction_from_right = (right.slope + d2 - d1) / (
            right.slope - left.slope + 2 * d2
        )
    except (ValueError, ZeroDivisionError):
        return None
    return right.length - width * min(
        max(fraction_from_right, _BRACKET_MARGIN), 1 - _BRACKET_MARGIN
    )
