"""Fit multiple models on shared training data. Small fits run concurrently; large ones are batched to share passes."""

from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.concurrency import run_concurrently
from phenoloom.learning import join_solver, mllib_solver, panel_solver
from phenoloom.learning.examples import TrainingData
from phenoloom.learning.sizing import (
    plan_fit_layout,
    plan_model_batches,
    needs_model_batching,
)
from phenoloom.learning.specs import FitSpec, Solution
from phenoloom.operators.cohorts import remove_anchor_features
from phenoloom.operators.dictionary import anchor_features
from phenoloom.operators.scoring import ModelMetadata, ModelSet
from phenoloom.operators.vectors import build_phenotype_indexes
from phenoloom.sources.model_store import ModelStore
from phenoloom.sources.scratch import new_scratch_folder, scratch_scope
from phenoloom.sources.versions import read_parquet_folders

_WEIGHTS_SCHEMA = (
    "model int, phenotype string, feature string, idx bigint, weight double"
)


def fit_models(
    data: TrainingData, specs: Sequence[FitSpec], num_prior_fits: int = 0
) -> ModelSet:
    """Fit one model per spec and return them in input order, with ``idx`` indexing the full vocabulary.

    Iterative callers pass ``num_prior_fits`` to bound the total data collected to the driver across calls.
    """
    paths = [new_scratch_folder(data.spark) for _ in specs]

    def write_weights(model_idx: int, model: ModelMetadata, weights: DataFrame) -> None:
        id_columns = {"model": F.lit(model_idx), "phenotype": F.lit(model.phenotype)}
        weights.withColumns(id_columns).write.parquet(paths[model_idx])

    models = _fit_each(data, specs, write_weights, num_prior_fits)
    weights = read_parquet_folders(data.spark, paths, _WEIGHTS_SCHEMA)
    return ModelSet(models, weights, anchor_features(data.dictionary))


def fit_missing_models(
    data: TrainingData, specs: Sequence[FitSpec], store: ModelStore
) -> list[str]:
    """Fit the phenotypes that have no model in the store and return their names.

    Each model is saved as soon as it is fitted, using its phenotype's dense feature index.
    """
    missing_specs = [spec for spec in specs if not store.has(spec.phenotype)]
    _fit_each(
        data,
        missing_specs,
        lambda _, model, weights: _save(data, store, model, weights),
    )
    return [spec.phenotype for spec in missing_specs]


def save_models(data: TrainingData, model_set: ModelSet, store: ModelStore) -> None:
    """Save models for distinct phenotypes, each with its own dense feature index, overwriting existing models."""

    def save_model(model_idx: int) -> None:
        weights = model_set.weights.filter(F.col("model") == model_idx)
        _save(data, store, model_set.models[model_idx], weights)

    run_concurrently(data.spark, save_model, range(len(model_set.models)))


def _save(
    data: TrainingData, store: ModelStore, model: ModelMetadata, weights: DataFrame
) -> None:
    index = build_phenotype_indexes(data.vocabulary, data.anchors_of(model.phenotype))
    store.save(
        model.phenotype,
        index.join(weights.select("feature", "weight"), "feature"),
        model.intercept,
    )


def _fit_each(
    data: TrainingData,
    specs: Sequence[FitSpec],
    save: Callable[[int, ModelMetadata, DataFrame], None],
    num_prior_fits: int = 0,
) -> list[ModelMetadata]:
    """Fit each spec and call ``save`` with its index, model metadata and ``(feature, idx, weight)`` rows."""
    dense_weights = data.vocabulary.size if data.has_vectors else 0

    def finalize_model(model_idx: int, solution: Solution) -> ModelMetadata:
        model = ModelMetadata(
            specs[model_idx].phenotype, solution.intercept, solution.objective
        )
        feature_index = remove_anchor_features(
            data.vocabulary.table.select("feature", "idx"),
            data.anchors_of(model.phenotype),
        )
        weights = feature_index.join(solution.weights, "idx", "left").withColumn(
            "weight", F.zeroifnull("weight")
        )
        save(model_idx, model, data.units.divide(weights, "weight"))
        return model

    if specs and (
        data.in_panels_only
        or needs_model_batching(
            num_prior_fits + len(specs), data.entries, dense_weights
        )
    ):
        return _fit_in_model_batches(data, specs, finalize_model)
    layout = plan_fit_layout(
        len(specs),
        data.entries,
        dense_weights,
        data.spark.sparkContext.defaultParallelism,
    )

    def fit_model(model_idx: int) -> ModelMetadata:
        with scratch_scope(data.spark):
            return finalize_model(
                model_idx, _solve(data, specs[model_idx], layout.partitions)
            )

    return run_concurrently(data.spark, fit_model, range(len(specs)), layout.at_once)


def _fit_in_model_batches(
    data: TrainingData,
    specs: Sequence[FitSpec],
    finalize_model: Callable[[int, Solution], ModelMetadata],
) -> list[ModelMetadata]:
    num_features = data.vocabulary.size
    excluded_indices = data.hidden_positions()
    models = []
    layout = plan_model_batches(
        len(specs),
        data.entries,
        num_features,
        data.spark.sparkContext.defaultParallelism,
    )
    for batch in batched(specs, layout.models):
        model_specs = [
            panel_solver.ModelSpec(
                spec.settings, excluded_indices.get(spec.phenotype, [])
            )
            for spec in batch
        ]
        num_groups = min(layout.teams, len(batch))
        with scratch_scope(data.spark):
            solutions = panel_solver.solve(
                data.panel_rows(batch),
                model_specs,
                num_features,
                layout.partitions,
                num_groups,
            )
            indexed_solutions = list(enumerate(solutions, len(models)))
            models += run_concurrently(
                data.spark, lambda pair: finalize_model(*pair), indexed_solutions
            )
    return models


def _solve(data: TrainingData, spec: FitSpec, partitions: int) -> Solution:
    training_rows = data.training_rows(spec)
    if data.has_vectors:
        return mllib_solver.solve(training_rows, spec.settings, partitions)
    non_anchor_features = remove_anchor_features(
        data.features, data.anchors_of(spec.phenotype)
    )
    return join_solver.solve(
        training_rows, data.coordinates(non_anchor_features), spec.settings
    )
