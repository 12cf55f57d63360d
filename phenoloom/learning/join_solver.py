"""Join-based solver for vocabularies whose weight vector is too large for a single process.

Implements vector-free L-BFGS (Chen, Wang and Zhou, NIPS 2014). The weights, gradient and history are stored
in a DataFrame with one row per feature, and only their dot products are collected to the driver. A patient's
features are never aggregated into a single row either.

Without regularization, rare features can separate the classes, making the weights depend on the optimization path.
This solver therefore matches MLlib's scaling, initialization, history, line search and convergence criteria.
"""

import math
from collections.abc import Callable
from contextlib import closing
from functools import cache
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.learning.lbfgs import (
    GRADIENT,
    HISTORY_SIZE,
    MIN_STEP_SIZE,
    WEIGHTS,
    descent_direction,
    has_converged,
)
from phenoloom.learning.line_search import Trial, find_wolfe_step
from phenoloom.learning.specs import SATURATED_MARGIN, Settings, Solution
from phenoloom.operators.joins import ReusableLookupJoin, lookup_join
from phenoloom.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_aggregates,
)

_INTERCEPT_IDX = -1


class _SolverVectors(NamedTuple):
    """L-BFGS state: weights, gradient, and the deltas of both for each step in the history, newest first.

    ``table`` holds each feature's ``idx``, its components of the ``vectors``, and the ``centre`` subtracted from
    its values. The intercept is represented as a feature with no values and a centre of -1. ``products`` holds the
    pairwise dot products, ``offsets`` the dot products with the centres, and ``intercepts`` the intercept components.
    """

    table: DataFrame
    products: np.ndarray
    offsets: np.ndarray
    intercepts: np.ndarray

    def penalized_product(self, left: np.ndarray, right: np.ndarray) -> float:
        """Return the dot product of two linear combinations of the vectors, excluding the intercept."""
        return float(
            left @ self.products @ right
            - (left @ self.intercepts) * (right @ self.intercepts)
        )


class _Losses(NamedTuple):
    """The loss, its derivative with respect to step size, and the residual, summed over patients after a step."""

    loss: float
    slope: float
    residual: float


def solve(rows: DataFrame, entries: DataFrame, settings: Settings) -> Solution:
    """Fit a model to ``(patient_id, label, row_weight)`` rows and their ``(patient_id, idx, value)`` entries."""
    weight = F.col("row_weight")
    class_totals = {
        name: F.sum(F.when(F.col("label") == label, weight))
        for label, name in enumerate(("no", "yes"))
    }
    rows, stats = materialize_with_aggregates(
        rows,
        rows=F.count("*"),
        total=F.sum(weight),
        squares=F.sum(weight**2),
        **class_totals,
    )
    if not stats["rows"]:
        return Solution.constant(rows.sparkSession, intercept=0.0, objective=None)
    if settings.fit_intercept and not (stats["yes"] and stats["no"]):
        return Solution.constant(
            rows.sparkSession,
            SATURATED_MARGIN if stats["yes"] else -SATURATED_MARGIN,
            objective=0.0,
        )

    design_matrix, scales = _standardize(rows, entries, stats, settings.fit_intercept)
    log_odds = math.log(stats["yes"] / stats["no"]) if settings.fit_intercept else 0.0
    patients = rows.withColumns(
        {"share": weight / stats["total"], "margin": F.lit(log_odds)}
    ).drop("row_weight")
    initial_weights = scales.withColumn(
        "weight", F.when(F.col("idx") == _INTERCEPT_IDX, log_odds).otherwise(0.0)
    )
    with closing(ReusableLookupJoin(design_matrix, "idx")) as by_feature, closing(
        ReusableLookupJoin(design_matrix, "patient_id")
    ) as by_patient:
        vectors, objective = _JoinOptimizer(
            by_feature, by_patient, patients, settings
        ).run(initial_weights)
    weights = vectors.table.join(scales.dropna(), "idx").selectExpr(
        "idx", f"vectors[{WEIGHTS}] / scale AS weight"
    )
    return Solution(weights, 0.0 - float(vectors.offsets[WEIGHTS]), objective)


def _standardize(
    rows: DataFrame, entries: DataFrame, stats: dict, fit_intercept: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the scaled entries ``x``, and the ``scale`` and ``centre`` of each non-constant feature."""
    weight = F.col("row_weight")
    value = F.col("value")
    nonzero_entries = materialize(
        lookup_join(entries.filter(value != 0), rows.drop("label"), "patient_id")
    )

    sum_sq_deviations = (
        F.sum(weight * value * value) - F.sum(weight * value) ** 2 / stats["total"]
    )
    degrees_of_freedom = stats["total"] - stats["squares"] / stats["total"]
    has_variance = (F.count("*") < stats["rows"]) | (F.min(value) < F.max(value))
    scale = F.when(
        has_variance & (sum_sq_deviations > 0),
        F.sqrt(F.try_divide(sum_sq_deviations, F.lit(degrees_of_freedom))),
    )
    centre = (
        F.sum(weight * value) / stats["total"] / scale if fit_intercept else F.lit(0.0)
    )
    scales = (
        nonzero_entries.groupBy("idx")
        .agg(scale.alias("scale"), centre.alias("centre"))
        .dropna()
    )
    if fit_intercept:
        scales = scales.union(
            rows.sparkSession.range(1).selectExpr(
                str(_INTERCEPT_IDX), "double(NULL)", "-1D"
            )
        )
    scales = materialize(scales)
    return (
        materialize(
            lookup_join(nonzero_entries, scales, "idx").selectExpr(
                "patient_id", "idx", "value / scale AS x"
            )
        ),
        scales,
    )


class _JoinOptimizer:
    """A single L-BFGS run. Each iteration joins the design matrix twice; the line search reads only patient margins."""

    def __init__(
        self,
        by_feature: ReusableLookupJoin,
        by_patient: ReusableLookupJoin,
        patients: DataFrame,
        settings: Settings,
    ):
        self._by_feature = by_feature
        self._by_patient = by_patient
        self._patients = patients
        self._settings = settings
        self._feature_state = IterationState()
        self._patient_state = IterationState()

    def run(self, initial_weights: DataFrame) -> tuple[_SolverVectors, float]:
        """Optimize from each feature's initial ``weight`` and return the final vectors and objective value."""
        initial_losses = _Losses(
            *self._patients.withColumn("shift", F.lit(0.0))
            .agg(_losses_at(0.0))
            .first()[0]
        )
        vectors = self._store(
            self._with_gradient(initial_weights, initial_losses),
            F.array("weight", "gradient"),
            count=2,
        )
        objectives = [initial_losses.loss]
        retrying = False
        while len(objectives) <= self._settings.max_iter and not self._has_converged(
            vectors, objectives
        ):
            num_vectors = 2 if retrying else len(vectors.products)
            step = self._step(vectors, num_vectors, is_first=len(objectives) == 1)
            # Reset the history after a failed line search, and stop after two consecutive failures.
            if step is None and retrying:
                break
            retrying = step is None
            if step is not None:
                vectors, objective = step
                objectives.append(objective)
        return vectors, objectives[-1]

    def _has_converged(self, vectors: _SolverVectors, objectives: list[float]) -> bool:
        return has_converged(
            objectives,
            math.sqrt(vectors.products[GRADIENT, GRADIENT]),
            self._settings.tol,
        )

    def _step(
        self, vectors: _SolverVectors, num_vectors: int, is_first: bool
    ) -> tuple[_SolverVectors, float] | None:
        """Take one step using the first ``num_vectors`` vectors, or return ``None`` if no step size is acceptable."""
        coeffs = np.zeros(len(vectors.products))
        coeffs[:num_vectors] = descent_direction(
            vectors.products[:num_vectors, :num_vectors]
        )
        direction_sql = " + ".join(
            f"vectors[{i}] * double('{coeff}')" for i, coeff in enumerate(coeffs)
        )
        features = vectors.table.withColumn("direction", F.expr(direction_sql))
        initial_step_size = (
            1 / math.sqrt(coeffs @ vectors.products @ coeffs) if is_first else 1.0
        )
        get_losses = self._shift_patients(
            features, float(coeffs @ vectors.offsets), initial_step_size
        )

        def evaluate(step_size: float) -> Trial:
            weights = np.eye(len(coeffs))[WEIGHTS] + step_size * coeffs
            reg_param = self._settings.reg_param
            objective = get_losses(
                step_size
            ).loss + reg_param / 2 * vectors.penalized_product(weights, weights)
            return Trial(
                step_size,
                objective,
                get_losses(step_size).slope
                + reg_param * vectors.penalized_product(weights, coeffs),
            )

        accepted = find_wolfe_step(evaluate, initial_step_size)
        if (
            accepted is None
            or accepted.length * math.sqrt(vectors.products[GRADIENT, GRADIENT])
            < MIN_STEP_SIZE
        ):
            return None
        self._patients = self._patients.withColumn(
            "margin", F.col("margin") + accepted.length * F.col("shift")
        )
        weight_delta = accepted.length * F.col("direction")
        updated_features = features.withColumn(
            "weight", F.get("vectors", WEIGHTS) + weight_delta
        )
        latest_vectors = F.array(
            "weight",
            "gradient",
            weight_delta,
            F.col("gradient") - F.get("vectors", GRADIENT),
        )
        num_retained = min(num_vectors, 2 * HISTORY_SIZE) - 2
        history = F.concat(latest_vectors, F.slice("vectors", 3, num_retained))
        return (
            self._store(
                self._with_gradient(updated_features, get_losses(accepted.length)),
                history,
                count=4 + num_retained,
            ),
            accepted.value,
        )

    def _shift_patients(
        self, features: DataFrame, offset: float, initial_step_size: float
    ) -> Callable[[float], _Losses]:
        """Materialize each margin's ``shift`` per unit step and return a function from step size to losses.

        Losses at 0 and ``initial_step_size`` are computed during materialization, so they need no extra pass.
        """
        grouped_entries = self._by_feature.join(
            features.select("idx", "direction")
        ).groupBy("patient_id")
        patients_with_shift = (
            self._patients.drop("shift")
            .join(
                grouped_entries.agg(F.expr("sum(x * direction) AS shift")),
                "patient_id",
                "left",
            )
            .withColumn("shift", F.zeroifnull("shift") - offset)
        )
        materialized, aggregates = self._patient_state.advance(
            patients_with_shift,
            origin=_losses_at(0.0),
            first=_losses_at(initial_step_size),
        )
        self._patients = materialized
        precomputed = {
            0.0: aggregates["origin"],
            initial_step_size: aggregates["first"],
        }
        return cache(
            lambda step_size: _Losses(
                *(
                    precomputed.get(step_size)
                    or materialized.agg(_losses_at(step_size)).first()[0]
                )
            )
        )

    def _with_gradient(self, features: DataFrame, losses: _Losses) -> DataFrame:
        residuals = self._patients.selectExpr(
            "patient_id", f"{_residual('margin')} AS residual"
        )
        raw_gradient = (
            self._by_patient.join(residuals)
            .groupBy("idx")
            .agg(F.expr("sum(x * residual) AS slope"))
        )
        l2_gradient = F.when(F.col("idx") == _INTERCEPT_IDX, 0.0).otherwise(
            self._settings.reg_param * F.col("weight")
        )
        gradient = (
            F.zeroifnull("slope") - losses.residual * F.col("centre") + l2_gradient
        )
        return features.join(raw_gradient, "idx", "left").withColumn(
            "gradient", gradient
        )

    def _store(
        self, features: DataFrame, vectors: Column, count: int
    ) -> _SolverVectors:
        pairs = list(combinations_with_replacement(range(count), 2))
        table, aggregates = self._feature_state.advance(
            features.select("idx", "centre", vectors.alias("vectors")),
            products=_sum_array([f"vectors[{i}] * vectors[{j}]" for i, j in pairs]),
            offsets=_sum_array([f"vectors[{i}] * centre" for i in range(count)]),
            intercepts=F.max(F.when(F.col("idx") == _INTERCEPT_IDX, F.col("vectors"))),
        )
        products = np.zeros((count, count))
        for (i, j), product in zip(pairs, aggregates["products"], strict=True):
            products[i, j] = products[j, i] = product
        return _SolverVectors(
            table,
            products,
            np.array(aggregates["offsets"]),
            np.array(aggregates["intercepts"] or [0] * count),
        )


def _sum_array(terms: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'coalesce(sum({term}), 0D)' for term in terms)})")


def _residual(margin: str) -> str:
    return f"share * (1 / (1 + exp(-{margin})) - label)"


def _losses_at(step_size: float) -> Column:
    margin = f"(margin + double('{step_size}') * shift)"
    signed_margin = f"(1 - 2 * label) * {margin}"
    loss = f"share * (greatest({signed_margin}, 0) + log1p(exp(-abs({signed_margin}))))"
    return _sum_array([loss, f"{_residual(margin)} * shift", _residual(margin)])
