"""Model specifications, solver settings and solver results."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession

from phenoloom.sources.tables import create_local_dataframe

# Finite substitute for the infinite intercept of a single-class fit. It yields the same probabilities.
SATURATED_MARGIN = 1000.0


@dataclass(frozen=True)
class Settings:
    """Settings for L-BFGS logistic regression on features scaled to unit sample standard deviation.

    The objective is the mean loss plus ``reg_param / 2`` times the squared norm of the scaled weights.
    The intercept is never penalized, and constant features get a weight of 0.
    """

    reg_param: float = 0.0
    fit_intercept: bool = False
    max_iter: int = 100
    tol: float = 1e-4


# Used by the standard report. Without regularization, rare features can get very large weights.
UNPENALIZED = Settings()
# Use when probabilities or comparable weights matter.
PENALIZED = Settings(reg_param=0.1, fit_intercept=True)
# Minimum number of examples per class needed to validate a model with useful precision.
MIN_CLASS_SIZE = 30


class FitSpec(NamedTuple):
    """Specification of one model. Both column expressions are over an example's ``patient_id`` and ``label``."""

    phenotype: str
    settings: Settings
    trains_on: Column | None = None
    row_weight: Column | None = None


class Solution(NamedTuple):
    """Solver result with ``(idx, weight)`` rows on the original feature scale. A missing ``idx`` has weight 0."""

    weights: DataFrame
    intercept: float
    objective: float | None

    @classmethod
    def constant(
        cls, spark: SparkSession, intercept: float, objective: float | None
    ) -> Self:
        """Create an intercept-only model, with all feature weights equal to 0."""
        return cls(
            create_local_dataframe(spark, [], "idx int, weight double"),
            intercept,
            objective,
        )
