"""Validate penalized models on held-out patients, sites or anchors."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.numeric import indicator, probability
from phenoloom.functions.sampling import DEFAULT_SPLIT, Split
from phenoloom.learning.examples import TrainingData
from phenoloom.learning.fitting import fit_models
from phenoloom.learning.specs import MIN_CLASS_SIZE, PENALIZED, FitSpec
from phenoloom.operators.cohorts import join_anchors, build_cohorts
from phenoloom.operators.joins import broadcast_if_small, lookup_join
from phenoloom.operators.metrics import compute_roc_auc
from phenoloom.operators.ordering import top_k
from phenoloom.operators.scoring import score_with_labels
from phenoloom.sources.scratch import materialize
from phenoloom.sources.tables import create_local_dataframe


def predict_out_of_fold(
    data: TrainingData,
    split: Split = DEFAULT_SPLIT,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Predict each example's ``probability`` with a model fitted on the other folds."""
    fold_col = split.fold()
    phenotype_folds = product(data.trainable(min_class_size), range(split.folds))
    models = fit_models(
        data,
        [FitSpec(name, PENALIZED, fold_col != fold) for name, fold in phenotype_folds],
    )
    held_out_scores = data.scores(models, by_fold=split)
    return held_out_scores.select(
        "phenotype",
        "patient_id",
        "label",
        "fold",
        probability("margin").alias("probability"),
    )


def validate_externally(
    data: TrainingData,
    external_features: DataFrame,
    min_class_size: int = MIN_CLASS_SIZE,
) -> DataFrame:
    """Fit on all local examples and compute ROC AUC on another site's feature table."""
    phenotypes = data.trainable(min_class_size)
    models = fit_models(data, [FitSpec(name, PENALIZED) for name in phenotypes])
    metrics = compute_roc_auc(
        score_with_labels(external_features, models).filter("is_example")
    )
    return (
        create_local_dataframe(
            data.spark, [(name,) for name in phenotypes], "phenotype string"
        )
        .join(metrics, "phenotype", "left")
        .select(
            "phenotype",
            F.zeroifnull(F.col("positives") + F.col("negatives")).alias(
                "external_examples"
            ),
            F.zeroifnull("positives").alias("external_positives"),
            "auc",
        )
    )


def validate_on_new_patients(
    data: TrainingData, later_features: DataFrame, min_class_size: int = 1
) -> DataFrame:
    """Fit on all examples and compute ROC AUC on the new patients in a later feature table."""
    new_patient_features = lookup_join(
        materialize(later_features),
        data.patients.select("patient_id"),
        "patient_id",
        "left_anti",
    )
    column_renames = {
        "external_examples": "later_examples",
        "external_positives": "later_positives",
    }
    return validate_externally(
        data, new_patient_features, min_class_size
    ).withColumnsRenamed(column_renames)


def validate_withheld_anchor(
    data: TrainingData, min_positives: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Relabel without each phenotype's most frequent anchor and check whether its patients still score high.

    The ``hidden`` examples have only the withheld anchor. They are labelled negative for training, and ``auc``
    measures how well the model ranks them above patients with no anchor.
    """
    anchor_matches = join_anchors(data.features, data.dictionary)
    anchor_counts = anchor_matches.groupBy(
        "phenotype", F.col("feature").alias("anchor")
    ).count()
    top_anchors = top_k(anchor_counts, ["phenotype"], [F.desc("count"), "anchor"], 1)
    withheld_anchors = materialize(top_anchors.select("phenotype", "anchor"))
    remaining_anchors = data.dictionary.join(
        broadcast_if_small(withheld_anchors), ["phenotype", "anchor"], "left_anti"
    )
    data = data.relabelled(build_cohorts(data.features, remaining_anchors))
    positive_counts = {
        name: data.counts[name].positive_examples for name in data.trainable()
    }
    eligible_counts = {
        name: count for name, count in positive_counts.items() if count >= min_positives
    }
    negative_scores = data.scores(
        fit_models(data, [FitSpec(name, PENALIZED) for name in eligible_counts])
    ).filter("label = 0")
    metrics = compute_roc_auc(
        negative_scores.withColumn("label", indicator(F.col("anchored")))
    )
    return (
        withheld_anchors.withColumnRenamed("anchor", "withheld")
        .join(
            create_local_dataframe(
                data.spark,
                eligible_counts.items(),
                "phenotype string, positives bigint",
            ),
            "phenotype",
        )
        .join(
            metrics.select("phenotype", F.col("positives").alias("hidden"), "auc"),
            "phenotype",
        )
        .filter("hidden > 0")
    )
