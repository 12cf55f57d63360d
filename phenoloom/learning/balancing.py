"""Models with balanced class weights, so that rare phenotypes are not always predicted negative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.sampling import DEFAULT_SPLIT, Split
from phenoloom.learning.examples import TrainingData
from phenoloom.learning.fitting import fit_models
from phenoloom.learning.specs import PENALIZED, FitSpec
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.metrics import compute_hard_auc
from phenoloom.operators.splitting import random_sort_key, compute_stratified_cutoffs
from phenoloom.sources.scratch import materialize
from phenoloom.sources.tables import create_local_dataframe


def evaluate_balanced_models(
    data: TrainingData, split: Split = DEFAULT_SPLIT, min_per_class: int = 10
) -> DataFrame:
    """Return class sizes and test confusion counts for phenotypes with at least ``min_per_class`` examples per class.

    The split is stratified by label, so even a small cohort is evaluated.
    """
    phenotypes = data.trainable(min_per_class)
    cutoffs_df = materialize(compute_stratified_cutoffs(data.labels(phenotypes), split))
    cutoffs = {(row.phenotype, row.label): row.last for row in cutoffs_df.collect()}
    model_set = fit_models(
        data, [_build_balanced_fit(data, name, split, cutoffs) for name in phenotypes]
    )

    scores_df = lookup_join(data.scores(model_set), cutoffs_df, ["phenotype", "label"])
    metrics_df = compute_hard_auc(
        scores_df.filter(random_sort_key(split) <= F.col("last"))
    )
    class_sizes_df = create_local_dataframe(
        data.spark,
        [
            (
                name,
                data.counts[name].positive_examples,
                data.counts[name].negative_examples,
            )
            for name in phenotypes
        ],
        "phenotype string, positives bigint, negatives bigint",
    )
    return class_sizes_df.join(metrics_df, "phenotype", "left")


def _build_balanced_fit(
    data: TrainingData, name: str, split: Split, cutoffs: dict[tuple[str, int], str]
) -> FitSpec:
    counts = data.counts[name]
    class_sizes = [counts.negative_examples, counts.positive_examples]
    train_sizes = [size - size * split.test_percent // 100 for size in class_sizes]
    class_weight = F.get(
        F.lit([sum(train_sizes) / 2 / size for size in train_sizes]), "label"
    )
    test_cutoff = F.get(
        F.lit([cutoffs.get((name, label), "") for label in (0, 1)]), "label"
    )
    return FitSpec(
        name,
        PENALIZED,
        trains_on=random_sort_key(split) > test_cutoff,
        row_weight=class_weight,
    )
