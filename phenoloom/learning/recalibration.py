"""Recalibrate models for new patients by fitting a slope and intercept to their margins (Cox, 1958; Platt, 1999).

All models are fitted together using Newton's method. Each iteration runs one aggregation over the histogram
of distinct margins and collects only six sums per model.
"""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from phenoloom.functions.numeric import probability
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.metrics import BY_PHENOTYPE, compute_margin_histogram
from phenoloom.sources.scratch import materialize, scratch_scope
from phenoloom.sources.tables import create_local_dataframe

_SCHEMA = (
    "phenotype string, positives bigint, negatives bigint, slope double, intercept double,"
    " loss_before double, loss_after double"
)
# Precision limit for comparing mean losses, and the predicted improvement below which a step is the final one.
_LOSS_TOLERANCE = 1e-13
_MIN_IMPROVEMENT = 1e-18


@dataclass
class _SearchState:
    """Newton's method state for one model, with log-odds ``point[0] * (margin - centre) + point[1]``."""

    centre: float
    point: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf
    finished: bool = False

    def advance(self, evaluation: Row) -> None:
        """Accept the trial step and compute the next one, or halve the step if the loss increased."""
        if not evaluation.loss <= self.loss + _LOSS_TOLERANCE:
            self.step /= 2
            return
        self.point, self.loss = self.point + self.step, evaluation.loss
        self.step = (
            -np.linalg.pinv(np.reshape(evaluation.curvature, (2, 2)))
            @ evaluation.gradient
        )
        self.finished = -self.step @ evaluation.gradient <= _MIN_IMPROVEMENT

    def line(self) -> tuple[float, float]:
        """Return the calibration slope and intercept."""
        slope, centred_intercept = (self.point + self.step).tolist()
        return slope, centred_intercept - slope * self.centre


def fit_recalibration(scores: DataFrame) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` that minimize each phenotype's mean logistic loss.

    The result also includes the class counts and the loss before and after recalibration. If the margins of the
    two classes do not overlap, the loss has no minimum and ``slope``, ``intercept`` and ``loss_after`` are null.
    """
    spark = scores.sparkSession
    with scratch_scope(spark):
        histogram = materialize(compute_margin_histogram(scores, BY_PHENOTYPE))
        summaries = _summarize_histogram(histogram).collect()
        searches = {
            summary.phenotype: _SearchState(
                summary.centre,
                np.array([0, math.log(summary.positives / summary.negatives)]),
            )
            for summary in summaries
            if summary.overlaps
        }
        while active_searches := {
            phenotype: search
            for phenotype, search in searches.items()
            if not search.finished
        }:
            for evaluation in _evaluate_steps(histogram, active_searches).collect():
                active_searches[evaluation.phenotype].advance(evaluation)

    rows = []
    for summary in summaries:
        search = searches.get(summary.phenotype)
        params, loss = (search.line(), search.loss) if search else ((None, None), None)
        rows.append(
            (
                summary.phenotype,
                summary.positives,
                summary.negatives,
                *params,
                summary.loss,
                loss,
            )
        )
    return create_local_dataframe(spark, rows, _SCHEMA)


def apply_recalibration(scores: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Return recalibrated ``(phenotype, patient_id, probability)`` rows for models with a slope and intercept."""
    joined = lookup_join(
        scores,
        calibrations.select("phenotype", "slope", "intercept").dropna(),
        "phenotype",
    )
    calibrated_probability = probability(
        F.col("slope") * F.col("margin") + F.col("intercept")
    )
    return joined.select(
        "phenotype", "patient_id", calibrated_probability.alias("probability")
    )


def _summarize_histogram(histogram: DataFrame) -> DataFrame:
    def any_margin_below(left_class: str, right_class: str) -> Column:
        return F.expr(
            f"min(margin) FILTER (WHERE {left_class} > 0) < max(margin) FILTER (WHERE {right_class} > 0)"
        )

    return histogram.groupBy("phenotype").agg(
        (
            any_margin_below("positives", "negatives")
            & any_margin_below("negatives", "positives")
        ).alias("overlaps"),
        _mean_per_example(F.expr("(positives + negatives) * margin")).alias("centre"),
        _mean_loss(F.col("margin")).alias("loss"),
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    )


def _evaluate_steps(
    histogram: DataFrame, searches: dict[str, _SearchState]
) -> DataFrame:
    """Compute the ``loss``, ``gradient`` and Hessian (``curvature``) at each search's next trial point."""
    trials = [
        (phenotype, search.centre, *(search.point + search.step))
        for phenotype, search in searches.items()
    ]
    trial_params = create_local_dataframe(
        histogram.sparkSession,
        trials,
        "phenotype string, centre double, slope double, level double",
    )
    x = F.col("margin") - F.col("centre")
    log_odds = F.col("slope") * x + F.col("level")
    residual = F.col("negatives") * probability(log_odds) - F.col(
        "positives"
    ) * probability(-log_odds)
    variance = (
        F.expr("positives + negatives") * probability(log_odds) * probability(-log_odds)
    )
    return (
        lookup_join(histogram, trial_params, "phenotype")
        .groupBy("phenotype")
        .agg(
            _mean_loss(log_odds).alias("loss"),
            F.array(*(_mean_per_example(residual * term) for term in (x, 1))).alias(
                "gradient"
            ),
            F.array(
                *(_mean_per_example(variance * term) for term in (x * x, x, x, 1))
            ).alias("curvature"),
        )
    )


def _mean_per_example(bin_total: Column) -> Column:
    return F.sum(bin_total) / F.expr("sum(positives + negatives)")


def _mean_loss(log_odds: Column) -> Column:
    def softplus(value: Column) -> Column:
        return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))

    return _mean_per_example(
        F.col("positives") * softplus(-log_odds)
        + F.col("negatives") * softplus(log_odds)
    )
