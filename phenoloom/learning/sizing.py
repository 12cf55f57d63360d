"""Heuristics for choosing concurrency, partition counts and batch sizes when fitting models."""

import math
from typing import NamedTuple

from phenoloom.concurrency import MAX_CONCURRENT_ACTIONS

# MLlib broadcasts a dense weight vector in each iteration and keeps about 20 more in one process.
# Concurrent fits share this budget; larger vocabularies use the join solver instead.
MAX_DENSE_WEIGHTS = 4_000_000

# MLlib also collects a dense gradient in each iteration of each fit. If the total weight count across fits
# exceeds this limit, the models are fitted in batches, which collects no gradients.
MAX_COLLECTED_WEIGHTS = 150_000
# Each batched pass has about one second of fixed overhead, so data that fits in one task gets a higher limit.
_SMALL_DATA_ALLOWANCE = 4
# A task holds one weight and one gradient component for each of its features and each model in the batch.
_MAX_WEIGHTS_PER_MODEL_BATCH = 8_000_000
_MAX_PANEL_MODELS = 128
_MAX_WEIGHTS_PER_OPTIMIZER_GROUP = 500_000
_MIN_WEIGHTS_PER_TEAM = 100_000

# Below the minimum, task overhead exceeds compute time. The maximum is about 200 MB.
_MIN_ENTRIES_PER_TASK = 1_000_000
_MAX_ENTRIES_PER_TASK = 16_000_000
_TASKS_PER_CORE = 2


class FitLayout(NamedTuple):
    """The number of concurrent fits and the number of partitions per fit."""

    at_once: int
    partitions: int


class ModelBatchLayout(NamedTuple):
    """The number of models per batch, and the partition counts for the examples and the optimizers."""

    models: int
    partitions: int
    teams: int


def num_iteration_partitions(entries: int, cores: int) -> int:
    """Return the partition count for repeatedly scanning vectors with the given total number of entries."""
    usable_cores = min(cores, math.ceil(entries / _MIN_ENTRIES_PER_TASK))
    return max(1, usable_cores, math.ceil(entries / _MAX_ENTRIES_PER_TASK))


def num_assembly_partitions(entries: int, cores: int) -> int:
    """Return the partition count for vector assembly, which costs more per entry than a training pass."""
    return max(
        num_iteration_partitions(entries, cores),
        min(cores, math.ceil(10 * entries / _MIN_ENTRIES_PER_TASK)),
    )


def num_fixed_partitions(entries: int) -> int:
    """Return a partition count based only on data size, for estimators whose results depend on partitioning."""
    return max(1, math.ceil(entries / _MIN_ENTRIES_PER_TASK / 4))


def plan_fit_layout(
    fits: int, entries: int, dense_weights: int, cores: int
) -> FitLayout:
    """Choose the number of concurrent fits and the partition count for each.

    Small fits run concurrently on a few cores each. Large fits run sequentially because each caches its examples.
    """
    target_concurrency = math.ceil(
        _TASKS_PER_CORE * cores / num_iteration_partitions(entries, cores=1)
    )
    max_fits_in_memory = MAX_DENSE_WEIGHTS // max(dense_weights, 1)
    concurrency = max(
        1, min(fits, target_concurrency, max_fits_in_memory, MAX_CONCURRENT_ACTIONS)
    )
    return FitLayout(
        concurrency, num_iteration_partitions(entries, math.ceil(cores / concurrency))
    )


def needs_model_batching(fits: int, entries: int, dense_weights: int) -> bool:
    """Return whether there are too many models or features to fit each model individually with MLlib."""
    limit_multiplier = _SMALL_DATA_ALLOWANCE if entries <= _MIN_ENTRIES_PER_TASK else 1
    return fits * dense_weights > limit_multiplier * MAX_COLLECTED_WEIGHTS


def plan_model_batches(
    fits: int, entries: int, dense_weights: int, cores: int
) -> ModelBatchLayout:
    """Plan the fewest model batches that fit in memory, all of roughly equal size."""
    max_batch_size = max(
        1, min(_MAX_PANEL_MODELS, _MAX_WEIGHTS_PER_MODEL_BATCH // dense_weights)
    )
    batch_size = math.ceil(fits / math.ceil(fits / max_batch_size))
    num_weights = batch_size * dense_weights
    num_groups = max(
        min(cores, math.ceil(num_weights / _MIN_WEIGHTS_PER_TEAM)),
        math.ceil(num_weights / _MAX_WEIGHTS_PER_OPTIMIZER_GROUP),
    )
    partitions = num_iteration_partitions(entries, cores)
    # Each pass waits for its last task, so round up to a multiple of the core count to fill the final task wave.
    return ModelBatchLayout(
        batch_size,
        partitions if partitions <= cores else cores * math.ceil(partitions / cores),
        num_groups,
    )
