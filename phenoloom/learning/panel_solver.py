"""Fit a batch of models in shared passes over the training data, without collecting weights or gradients.

Examples are partitioned by patient and optimizers by model. In each pass, one shuffle sends every patient block
the weights for its features, and a second sends every optimizer its partial gradients. Only the number of active
optimizers is collected to the driver. The optimizers use MLlib's update rules, so they produce the same models.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.learning.example_blocks import Block, Moments, build_example_blocks
from phenoloom.learning.lbfgs import LbfgsOptimizer
from phenoloom.learning.specs import SATURATED_MARGIN, Settings, Solution
from phenoloom.sources.scratch import IterationState, materialize

# Checkpoint optimizer state at this interval to truncate its lineage and limit recomputation after executor loss.
_PASSES_PER_CHECKPOINT = 16


class ModelSpec(NamedTuple):
    """Solver settings and excluded feature indices for one model in a batch."""

    settings: Settings
    hidden: list[int]


class _Optimizer:
    """Optimizer for one model's standardized weights, with the intercept stored as the last element."""

    def __init__(self, spec: ModelSpec, moments: Moments):
        self._settings = spec.settings
        self._total = moments.total
        degrees_of_freedom = (
            moments.total - moments.squares / moments.total if moments.total else 0.0
        )
        feature_mask = (moments.spreads > 0) & (degrees_of_freedom > 0)
        feature_mask[spec.hidden] = False
        self._factors = np.sqrt(
            np.divide(
                degrees_of_freedom,
                moments.spreads,
                out=np.zeros(len(feature_mask)),
                where=feature_mask,
            )
        )
        self._means = moments.means if spec.settings.fit_intercept else None

        initial_point = np.zeros(len(feature_mask) + 1)
        if not moments.total:
            self.descent = LbfgsOptimizer.solved(initial_point, [])
        elif spec.settings.fit_intercept and not (
            moments.positives and moments.negatives
        ):
            initial_point[-1] = (
                SATURATED_MARGIN if moments.positives else -SATURATED_MARGIN
            )
            self.descent = LbfgsOptimizer.solved(initial_point, [0.0])
        else:
            initial_point[-1] = (
                math.log(moments.positives / moments.negatives)
                if spec.settings.fit_intercept
                else 0.0
            )
            self.descent = LbfgsOptimizer(initial_point, spec.settings)

    def model(self) -> tuple[np.ndarray, float]:
        """Return the current weights on the original feature scale, and the intercept."""
        weights = self.descent.point[:-1] * self._factors
        return weights, (
            0.0
            if self._means is None
            else float(self.descent.point[-1] - weights @ self._means)
        )

    def advance(self, partial_sums: Iterable[tuple[np.ndarray, tuple]]) -> None:
        """Advance the optimizer using each block's column indices and partial sums for the current model."""
        point = self.descent.point
        loss, gradient = 0.0, np.zeros(len(point))
        for columns, (block_loss, residual, block_gradient) in partial_sums:
            loss += block_loss
            gradient[columns] += block_gradient
            gradient[-1] += 0.0 if self._means is None else residual
        gradient /= self._total
        if self._means is not None:
            gradient[:-1] -= gradient[-1] * self._means
        l2_gradient = self._settings.reg_param * point[:-1]
        gradient[:-1] = gradient[:-1] * self._factors + l2_gradient
        self.descent.advance(
            float(loss / self._total + l2_gradient @ point[:-1] / 2), gradient
        )


class _OptimizerGroup(NamedTuple):
    """One task's optimizers keyed by model index, and the column indices of every block."""

    optimizers: dict[int, _Optimizer]
    columns: list[np.ndarray]


def solve(
    rows: DataFrame,
    members: Sequence[ModelSpec],
    size: int,
    partitions: int,
    teams: int,
) -> list[Solution]:
    """Fit models to ``(indices, values, stakes)`` rows with ``size`` features, using ``teams`` optimizer groups.

    ``stakes`` holds the row's sample weight per model: negated for label 0, and 0 if the model excludes the row.
    """
    spark = rows.sparkSession
    checkpoint = IterationState()
    blocks = build_example_blocks(rows, partitions).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    block_stats = blocks.flatMap(
        partial(_compute_block_stats, len(members), teams)
    ).partitionBy(teams, int)
    state = previous_state = block_stats.mapPartitionsWithIndex(
        partial(_build_optimizer_group, members, size), preservesPartitioning=True
    )
    try:
        for pass_number in count(1):
            num_active = sum(
                state.persist(StorageLevel.MEMORY_AND_DISK)
                .map(_count_active_optimizers)
                .collect()
            )
            state.cleanShuffleDependencies()
            if previous_state is not state:
                previous_state.unpersist()
            if not num_active:
                return _build_solutions(spark, state)
            previous_state = state
            weights = state.flatMap(_scatter_weights).partitionBy(partitions, int)
            partial_sums = blocks.union(weights).mapPartitionsWithIndex(
                partial(_evaluate, teams)
            )
            if pass_number % _PASSES_PER_CHECKPOINT:
                state_with_sums = state.union(partial_sums.partitionBy(teams, int))
                state = state_with_sums.mapPartitionsWithIndex(
                    _step_optimizers, preservesPartitioning=True
                )
            else:
                next_state = state.union(
                    partial_sums.partitionBy(teams, int)
                ).mapPartitionsWithIndex(_step_optimizers)
                state = (
                    checkpoint.advance_objects(spark, next_state)
                    .partitionBy(teams, int)
                    .mapValues(lambda team: team)
                )
                next_state.cleanShuffleDependencies()
    finally:
        blocks.cleanShuffleDependencies()
        for cached_rdd in (blocks, previous_state, state):
            cached_rdd.unpersist()


def _compute_block_stats(
    models: int, teams: int, numbered: tuple[int, Block]
) -> Iterator[tuple]:
    block_idx, block = numbered
    moments = block.moments(models)
    for group_idx in range(teams):
        yield group_idx, (
            block_idx,
            (
                block.columns,
                {
                    model_idx: moments[model_idx]
                    for model_idx in range(group_idx, models, teams)
                },
            ),
        )


def _build_optimizer_group(
    members: Sequence[ModelSpec], size: int, team: int, received: Iterable[tuple]
) -> Iterator[tuple]:
    block_stats = _sort_by_sender(received)

    def densify_moments(columns: np.ndarray, moments: Moments) -> Moments:
        means, sum_sq_deviations = np.zeros((2, size))
        means[columns], sum_sq_deviations[columns] = moments.means, moments.spreads
        return moments._replace(means=means, spreads=sum_sq_deviations)

    def build_optimizer(model_idx: int) -> _Optimizer:
        block_moments = (
            densify_moments(columns, moments[model_idx])
            for columns, moments in block_stats
        )
        return _Optimizer(members[model_idx], reduce(Moments.merge, block_moments))

    _, moments_by_model = block_stats[0]
    yield team, _OptimizerGroup(
        {model_idx: build_optimizer(model_idx) for model_idx in moments_by_model},
        [columns for columns, _ in block_stats],
    )


def _count_active_optimizers(numbered: tuple[int, _OptimizerGroup]) -> int:
    return sum(
        not optimizer.descent.done for optimizer in numbered[1].optimizers.values()
    )


def _scatter_weights(numbered: tuple[int, _OptimizerGroup]) -> Iterator[tuple]:
    group_idx, group = numbered
    active_models = [
        (model_idx, *optimizer.model())
        for model_idx, optimizer in group.optimizers.items()
        if not optimizer.descent.done
    ]
    for block_idx, columns in enumerate(group.columns):
        yield block_idx, (
            group_idx,
            [
                (model_idx, weights[columns], intercept)
                for model_idx, weights, intercept in active_models
            ],
        )


def _evaluate(teams: int, number: int, records: Iterator[tuple]) -> Iterator[tuple]:
    """Compute one block's partial loss and gradient sums for each active model.

    A union of co-partitioned RDDs concatenates matching partitions, so the block is the first record.
    """
    (_, block), *messages = records
    model_indices, weights, intercepts = zip(
        *(
            model
            for group_models in _sort_by_sender(messages)
            for model in group_models
        ),
        strict=True
    )
    sums_by_group = defaultdict(dict)
    losses = block.losses(
        list(model_indices), np.column_stack(weights), np.array(intercepts)
    )
    for model_idx, model_sums in zip(model_indices, losses, strict=True):
        sums_by_group[model_idx % teams][model_idx] = model_sums
    return (
        (group_idx, (number, group_sums))
        for group_idx, group_sums in sums_by_group.items()
    )


def _step_optimizers(number: int, records: Iterator[tuple]) -> Iterator[tuple]:
    (_, group), *messages = records
    partial_sums = _sort_by_sender(messages)
    for model_idx, optimizer in group.optimizers.items():
        if not optimizer.descent.done:
            optimizer.advance(
                zip(
                    group.columns,
                    (block_sums[model_idx] for block_sums in partial_sums),
                    strict=True,
                )
            )
    yield number, group


def _sort_by_sender(received: Iterable[tuple]) -> list:
    """Return the payloads of ``(recipient, (sender, payload))`` records in sender order, for deterministic sums."""
    payloads = dict(message for _, message in received)
    return [payloads[sender] for sender in sorted(payloads)]


def _extract_results(numbered: tuple[int, _OptimizerGroup]) -> Iterator[tuple]:
    for model_idx, optimizer in numbered[1].optimizers.items():
        (weights, intercept), objectives = (
            optimizer.model(),
            optimizer.descent.objectives,
        )
        yield model_idx, (weights + 0.0).tolist(), intercept, (
            objectives[-1] if objectives else None
        )


def _build_solutions(spark: SparkSession, state: RDD) -> list[Solution]:
    schema = "model int, weights array<double>, intercept double, objective double"
    results = materialize(
        spark.createDataFrame(
            state.flatMap(_extract_results), schema, verifySchema=False
        )
    )
    exploded_weights = F.posexplode("weights").alias("idx", "weight")
    # Hint a shuffle hash join, because a broadcast join would collect the weights to the driver.
    return [
        Solution(
            results.filter(F.col("model") == model_idx)
            .select(exploded_weights)
            .hint("shuffle_hash"),
            intercept,
            objective,
        )
        for model_idx, intercept, objective in sorted(results.drop("weights").collect())
    ]
