"""Assign patients to train and test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.sampling import Split
from phenoloom.operators.ordering import add_running_totals


def assign_splits(patients: DataFrame, split: Split) -> DataFrame:
    """Add each distinct patient's ``split``, training ``fold``, and zero-based ``row_id`` within the split."""
    assignments = patients.withColumns(
        {
            "split": F.when(split.held_out(), "test").otherwise("train"),
            "fold": F.when(~split.held_out(), split.fold()),
        }
    )
    ranked = add_running_totals(
        assignments, ["split"], split.bucket(), ["patient_id"], {"position": F.lit(1)}
    )
    return ranked.select(*assignments.columns, (F.col("position") - 1).alias("row_id"))


def random_sort_key(split: Split) -> Column:
    """Return a unique sort key that puts patients in a deterministic pseudorandom order."""
    return F.format_string("%010d:%s", split.draw(), "patient_id")


def compute_stratified_cutoffs(examples: DataFrame, split: Split) -> DataFrame:
    """Return the :func:`random_sort_key` of the ``last`` holdout example for each phenotype and label.

    Holding out all examples up to and including the cutoff selects ``test_percent`` of the class, rounded down.
    Classes too small to contribute a holdout example are omitted.
    """
    sort_key = random_sort_key(split)
    ranked = add_running_totals(
        examples,
        ["phenotype", "label"],
        split.bucket(),
        [sort_key],
        {"position": F.lit(1)},
    )
    cutoff_rows = ranked.filter(
        f"position = position_total * {split.test_percent} div 100"
    )
    return cutoff_rows.select("phenotype", "label", sort_key.alias("last"))
