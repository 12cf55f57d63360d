"""Expand cohorts by self-training, adding the patients that each cohort's model predicts as positive."""

from collections import Counter
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.learning.examples import TrainingData
from phenoloom.learning.fitting import fit_models
from phenoloom.learning.specs import PENALIZED, FitSpec
from phenoloom.operators.cohorts import build_cohorts
from phenoloom.operators.scoring import with_predictions
from phenoloom.sources.scratch import IterationState, materialize


def self_train(
    data: TrainingData,
    confidence: float = 0.5,
    settled_growth: float = 0.01,
    each_class: int = 1,
) -> DataFrame:
    """Expand cohorts by repeatedly fitting models and adding negatives with probability at least ``confidence``.

    A cohort converges (``settled``) and is no longer refitted once a pass grows it by at most ``settled_growth``
    times its size. Anchored patients have ``added_in_pass`` 0 and a null ``probability``. Patients are never
    removed, so every fitted cohort converges. Anchor features are excluded from every fit. ``settled`` is false
    only for cohorts that were never fitted because either class had fewer than ``each_class`` examples.
    """
    anchor_cohorts = build_cohorts(data.features, data.dictionary)
    members = anchor_cohorts.withColumns(
        {"added_in_pass": F.lit(0), "probability": F.lit(None).cast("double")}
    )
    active, converged, checkpoint = data.trainable(each_class), [], IterationState()
    num_prior_fits = 0
    for pass_number in count(1):
        new_members = _confident_negatives(data, active, confidence, num_prior_fits)
        num_prior_fits += len(active)
        members, _ = checkpoint.advance(
            members.unionByName(
                new_members.withColumn("added_in_pass", F.lit(pass_number))
            )
        )
        added_counts = Counter(dict(new_members.groupBy("phenotype").count().collect()))
        converged += [
            name
            for name in active
            if added_counts[name] <= settled_growth * data.counts[name].positives
        ]
        active = [name for name in active if name not in converged]
        if not active:
            break
        data = data.relabelled(members)
    return members.withColumn("settled", F.col("phenotype").isin(converged))


def _confident_negatives(
    data: TrainingData, phenotypes: list[str], confidence: float, num_prior_fits: int
) -> DataFrame:
    scores = data.scores(
        fit_models(
            data, [FitSpec(name, PENALIZED) for name in phenotypes], num_prior_fits
        )
    )
    negatives = with_predictions(scores.filter("label = 0")).select(
        "phenotype", "patient_id", "probability"
    )
    return materialize(negatives.filter(F.col("probability") >= confidence))
