"""Score a feature table with linear models. Imported and newly trained models use the same scoring logic."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.numeric import round_margin, indicator, probability
from phenoloom.operators.dictionary import anchor_features, collect_phenotype_names
from phenoloom.operators.features import build_demographic_features, build_term_features
from phenoloom.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    materialize_for_size_estimate,
)
from phenoloom.operators.ordering import top_k
from phenoloom.sources.scratch import materialize
from phenoloom.sources.tables import create_local_dataframe

# Each model is aggregated in its own column. A batch of this size fits in one codegen function and one bitmask.
MODELS_PER_PASS = 48

_SCORE_SCHEMA = "patient_id string, model int, phenotype string, margin double, anchored boolean, is_example boolean"


class ModelMetadata(NamedTuple):
    """A linear model's attributes, excluding its weights."""

    phenotype: str
    intercept: float = 0.0
    # The regularized training loss; None if the model was imported or had no training data.
    objective: float | None = None


class ModelSet(NamedTuple):
    """A collection of linear models with their weights stored in a DataFrame.

    ``weights`` has columns ``(model, phenotype, idx, feature, weight)``, where ``model`` is an index into
    ``models``. ``hidden`` contains the ``(phenotype, feature)`` pairs to exclude from scoring.
    """

    models: Sequence[ModelMetadata]
    weights: DataFrame
    hidden: DataFrame

    def heads(self) -> DataFrame:
        """Return one ``(model, phenotype, intercept, objective)`` row per model."""
        rows = [(model_id, *model) for model_id, model in enumerate(self.models)]
        schema = "model int, phenotype string, intercept double, objective double"
        return create_local_dataframe(self.weights.sparkSession, rows, schema)

    def table(self) -> DataFrame:
        """Return the weights joined with each model's intercept and objective."""
        return self.weights.join(
            broadcast_if_small(self.heads()), ["model", "phenotype"]
        )

    def known_features(self) -> DataFrame:
        """Return the distinct feature names in ``weights`` or ``hidden``."""
        return (
            self.weights.select("feature")
            .union(self.hidden.select("feature"))
            .dropna()
            .distinct()
        )

    def visible_weights(self) -> DataFrame:
        """Return the weights, excluding those of hidden features."""
        return self.weights.join(
            broadcast_if_small(self.hidden), ["phenotype", "feature"], "left_anti"
        )


def load_imported_models(weights: DataFrame, dictionary: DataFrame) -> ModelSet:
    """Load models without intercepts from ``(phenotype, idx, feature, weight)`` rows."""
    return _model_set(
        [ModelMetadata(name) for name in collect_phenotype_names(weights)],
        weights,
        dictionary,
    )


def load_stored_models(weights: DataFrame, dictionary: DataFrame) -> ModelSet:
    """Load models from model store rows, where the weight with a null ``idx`` is the intercept."""
    names = collect_phenotype_names(weights)
    intercepts = dict(
        weights.filter("idx IS NULL").select("phenotype", "weight").collect()
    )
    models = [ModelMetadata(name, intercepts.get(name, 0.0)) for name in names]
    return _model_set(models, weights.filter("idx IS NOT NULL"), dictionary)


def _model_set(
    models: list[ModelMetadata], weights: DataFrame, dictionary: DataFrame
) -> ModelSet:
    names = F.lit([model.phenotype for model in models]).cast("array<string>")
    model_id = F.array_position(names, F.col("phenotype")) - 1
    return ModelSet(
        models,
        weights.withColumn("model", model_id.cast("int")),
        anchor_features(dictionary),
    )


def collect_known_terms(events: DataFrame, known_features: DataFrame) -> DataFrame:
    """Collect each patient's distinct ``terms`` in ``known_features``, plus one null if they have unknown terms.

    Array size is bounded by the number of known features, regardless of record count. Supports streaming input.
    """
    term_lookup = known_features.withColumn("term", F.col("feature"))
    joined = lookup_join(
        events.select("patient_id", "feature"), term_lookup, "feature", "left"
    )
    terms = F.expr(
        "collect_set(term) || IF(bool_or(term IS NULL), array(NULL), array()) AS terms"
    )
    return joined.groupBy("patient_id").agg(terms)


def build_scoring_features(
    events: DataFrame, people: DataFrame, model_set: ModelSet
) -> DataFrame:
    """Build a feature table that yields the same scores for these models as the full feature table.

    For small models this takes one shuffle of narrow rows, and the result stays partitioned by patient for aggregation.
    """
    known_features = model_set.known_features()
    if is_broadcastable(known_features):
        terms = collect_known_terms(events, known_features).selectExpr(
            "patient_id", "explode(terms) AS feature", "1D AS value"
        )
    else:
        terms = build_term_features(events)
    return terms.unionByName(build_demographic_features(people))


def score(features: DataFrame, model_set: ModelSet) -> DataFrame:
    """Compute the ``margin`` for every model and patient, given one input row per patient and feature.

    ``anchored`` is true if the patient has a feature that is hidden from the model, and ``is_example``
    if they have one that is not. Each feature row joins to one row of pivoted weights, so the shuffled row
    count does not grow with the number of models in a batch; rows are exploded only after aggregation.
    """
    batches = batched(enumerate(model_set.models), MODELS_PER_PASS)
    batch_scores = [
        _score_model_batch(features, model_set, dict(batch)) for batch in batches
    ]
    return (
        reduce(DataFrame.union, batch_scores)
        if batch_scores
        else create_local_dataframe(features.sparkSession, [], _SCORE_SCHEMA)
    )


def _score_model_batch(
    features: DataFrame, model_set: ModelSet, batch: dict[int, ModelMetadata]
) -> DataFrame:
    """Score consecutive models in one pass. Bitmasks use one bit per phenotype, shared by all of its models."""
    phenotypes = [model.phenotype for model in batch.values()]
    bit_index = (F.array_position(F.lit(phenotypes), F.col("phenotype")) - 1).cast(
        "int"
    )
    sum_exprs = [
        f"sum(IF(getbit(hidden_from, {phenotypes.index(model.phenotype)}) = 1, 0, weight{model_id} * value))"
        for model_id, model in batch.items()
    ]
    patient_totals = (
        lookup_join(
            features,
            materialize_for_size_estimate(
                _pivot_weights_by_feature(model_set, list(batch), bit_index)
            ),
            "feature",
            "left",
        )
        .fillna(0, subset="hidden_from")
        .groupBy("patient_id")
        .agg(
            F.expr("bit_or(hidden_from) AS some_hidden"),
            F.expr("bit_and(hidden_from) AS all_hidden"),
            F.expr(f"array({', '.join(sum_exprs)}) AS totals"),
        )
    )
    intercept = F.get(F.lit([model.intercept for model in batch.values()]), "slot")
    return (
        patient_totals.selectExpr("*", "posexplode(totals) AS (slot, total)")
        .withColumn("phenotype", F.get(F.lit(phenotypes), "slot"))
        .withColumns(
            {
                "bit": bit_index,
                "margin": round_margin(F.zeroifnull("total") + intercept),
            }
        )
        .selectExpr(
            "patient_id",
            f"slot + {min(batch)} AS model",
            "phenotype",
            "margin",
            "getbit(some_hidden, bit) = 1 AS anchored",
            "getbit(all_hidden, bit) = 0 AS is_example",
        )
    )


def _pivot_weights_by_feature(
    model_set: ModelSet, model_ids: list[int], bit_index: Column
) -> DataFrame:
    """Pivot to one row per feature, with a weight column per model and a ``hidden_from`` phenotype bitmask."""
    hidden = model_set.hidden.select("feature", bit_index.alias("bit")).filter(
        "bit >= 0"
    )
    return (
        model_set.weights.filter(F.col("model").isin(model_ids))
        .select("feature", "model", "weight")
        .unionByName(hidden, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.expr("bit_or(shiftleft(1L, bit)) AS hidden_from"),
            *(
                F.expr(
                    f"sum(weight) FILTER (WHERE model = {model_id}) AS weight{model_id}"
                )
                for model_id in model_ids
            ),
        )
    )


def score_with_labels(features: DataFrame, model_set: ModelSet) -> DataFrame:
    """Run :func:`score` and add a ``label`` that is 1 for patients with any of the phenotype's anchors."""
    return score(features, model_set).withColumn("label", indicator(F.col("anchored")))


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add the ``probability`` of label 1 and the ``prediction`` at a 0.5 probability threshold."""
    return scores.withColumns(
        {
            "probability": probability("margin"),
            "prediction": indicator(F.col("margin") > 0),
        }
    )


def find_likely_missed_cases(scores: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` highest-scoring patients with label 0 for each phenotype."""
    top_negatives = top_k(
        scores.filter("label = 0"), ["phenotype"], [F.desc("margin"), "patient_id"], k
    )
    return top_negatives.select("phenotype", "rank", "patient_id", "margin")


def explain_positives(
    features: DataFrame, model_set: ModelSet, k: int = 3
) -> DataFrame:
    """Return the ``k`` features with the largest positive ``contribution`` to each positive prediction."""
    features = materialize(features)
    predicted_positives = (
        score(features, model_set)
        .filter("margin > 0")
        .select("patient_id", "model", "margin")
    )
    weights = (
        model_set.visible_weights()
        .groupBy("model", "phenotype", "feature")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_value = F.col("weight") * F.col("value")
    patient_features = lookup_join(
        features, materialize(predicted_positives), "patient_id"
    )
    contributions = (
        lookup_join(patient_features, weights, ["model", "feature"])
        .filter(weighted_value > 0)
        .withColumn("contribution", round_margin(weighted_value))
    )
    top_contributions = top_k(
        contributions, ["patient_id", "model"], [F.desc("contribution"), "feature"], k
    )
    return top_contributions.filter("contribution > 0").select(
        "phenotype", "patient_id", "rank", "feature", "contribution", "margin"
    )
