"""Feature quality checks: summary statistics, spelling variants and drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.codes import remove_dots_and_spaces
from phenoloom.operators.features import compute_feature_support, count_patients
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize


def compute_feature_statistics(
    features: DataFrame, population_size: Column
) -> DataFrame:
    """Compute each feature's support, mean, stddev and range over the population, treating missing values as 0."""
    return _compute_population_statistics(
        _aggregate_present_values(features), population_size
    )


def compute_occurrence_statistics(occurrences: DataFrame) -> DataFrame:
    """Compute the statistics of :func:`compute_feature_statistics` in one scan, over all patients with a feature.

    Rows are deduplicated by patient and feature, keeping the maximum value.
    """
    # Add a null sentinel feature for every patient, so that its support equals the population size.
    with_sentinel = occurrences.withColumn(
        "feature", F.explode(F.array("feature", F.lit(None)))
    )
    features = with_sentinel.groupBy("patient_id", "feature").agg(
        F.max("value").alias("value")
    )
    aggregates = materialize(_aggregate_present_values(features))
    population_size = (
        aggregates.filter("feature IS NULL").agg(F.max("patients")).scalar()
    )
    return _compute_population_statistics(
        aggregates.filter("feature IS NOT NULL"), population_size
    )


def _aggregate_present_values(features: DataFrame) -> DataFrame:
    return features.groupBy("feature").agg(
        F.count("*").alias("patients"),
        F.sum("value").alias("total"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )


def _compute_population_statistics(
    aggregates: DataFrame, population_size: Column
) -> DataFrame:
    num_present = F.col("patients")
    total = F.col("total")
    num_patients = F.col("everyone")
    num_absent = num_patients - num_present
    # Sum of squares: the within-group term for patients with the feature, plus the between-group term
    # for their mean against the implicit zeros of all other patients.
    sum_of_squares = (
        num_present * F.col("variance")
        + total * total / num_present * num_absent / num_patients
    )
    implicit_zero = F.when(num_absent > 0, 0.0)
    return aggregates.withColumn("everyone", population_size).select(
        "feature",
        "patients",
        (total / num_patients).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, num_patients - 1)).alias("stddev"),
        F.least("least", implicit_zero).alias("min_value"),
        F.greatest("greatest", implicit_zero).alias("max_value"),
    )


def find_spelling_variants(terms: DataFrame) -> DataFrame:
    """Find terms that differ only in dots and spaces, with each group's most frequent spelling as ``usual``."""
    normalized = materialize(terms).withColumn(
        "letters", remove_dots_and_spaces("feature")
    )
    spellings = compute_feature_support(normalized).withColumn(
        "letters", remove_dots_and_spaces("feature")
    )
    most_frequent = F.min_by("feature", F.struct(F.negative("patients"), "feature"))
    groups = (
        spellings.groupBy("letters")
        .agg(most_frequent.alias("usual"), F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    group_support = normalized.groupBy("letters").agg(
        F.count_distinct("patient_id").alias("group_patients")
    )
    variants = lookup_join(
        spellings, materialize(groups.join(group_support, "letters")), "letters"
    )
    return variants.select("feature", "patients", "usual", "group_patients")


def compute_drift(reference_terms: DataFrame, comparison_terms: DataFrame) -> DataFrame:
    """Compute each term's patient count and prevalence at two sites, and the comparison-to-reference prevalence ratio."""
    reference = reference_terms.select(
        "patient_id", "feature", F.lit(True).alias("here")
    )
    comparison = comparison_terms.select(
        "patient_id", "feature", F.lit(False).alias("here")
    )
    combined = materialize(reference.union(comparison).distinct())
    return (
        combined.groupBy("feature")
        .agg(
            F.count_if("here").alias("patients_here"),
            F.count_if(~F.col("here")).alias("patients_there"),
        )
        .withColumn(
            "share_here",
            F.try_divide("patients_here", count_patients(combined.filter("here"))),
        )
        .withColumn(
            "share_there",
            F.try_divide("patients_there", count_patients(combined.filter("NOT here"))),
        )
        .withColumn("ratio", F.try_divide("share_there", "share_here"))
    )
