"""Weak labels: a phenotype's *cohort* is the set of patients with at least one of its anchors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.numeric import indicator
from phenoloom.operators.dictionary import (
    anchor_features,
    explode_phenotypes,
    group_phenotypes_by_anchor,
)
from phenoloom.operators.joins import lookup_join


def join_anchors(df: DataFrame, dictionary: DataFrame, how: str = "inner") -> DataFrame:
    """Join to the anchors on ``feature``. By default, each row appears once per matching ``phenotype``."""
    return lookup_join(df, anchor_features(dictionary), "feature", how)


def remove_anchor_features(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Remove the dictionary's anchors from the features to prevent label leakage."""
    return join_anchors(features, dictionary, "left_anti").select(*features.columns)


def build_cohorts(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the distinct ``(phenotype, patient_id)`` pairs for all cohorts in a single pass."""
    return join_anchors(df, dictionary).select("phenotype", "patient_id").distinct()


def collect_matched_anchors(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Collect each cohort member's anchors into a sorted ``matched`` array, bounded by the dictionary size."""
    matched = F.sort_array(F.collect_set("feature")).alias("matched")
    return join_anchors(df, dictionary).groupBy("phenotype", "patient_id").agg(matched)


def anchor_counts(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each cohort member's ``anchors``, a map from phenotype to matched anchor count."""
    match_counts = (
        join_anchors(features, dictionary).groupBy("patient_id", "phenotype").count()
    )
    counts_map = F.map_from_entries(F.collect_list(F.struct("phenotype", "count")))
    return match_counts.groupBy("patient_id").agg(counts_map.alias("anchors"))


def phenotypes_by_patient(members: DataFrame) -> DataFrame:
    """Collect each cohort member's ``phenotypes`` into a sorted array."""
    return members.groupBy("patient_id").agg(
        F.sort_array(F.collect_set("phenotype")).alias("phenotypes")
    )


def phenotypes_for_all_patients(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return a sorted, possibly empty ``phenotypes`` array for every patient in ``df``, using a single scan."""
    patient_phenotypes = join_anchors(df, dictionary, "left").select(
        "patient_id", "phenotype"
    )
    # Array aggregation is slow, so first deduplicate to roughly one row per patient.
    return phenotypes_by_patient(patient_phenotypes.distinct())


def with_phenotypes(patients: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``phenotypes`` to a table with few rows per patient. It is null for patients in no cohort."""
    return patients.join(phenotypes_by_patient(members), "patient_id", "left")


def labels(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Expand each row to one per dictionary ``phenotype``, replacing ``phenotypes`` with a 0/1 ``label``."""
    label = indicator(F.array_contains("phenotypes", F.col("phenotype")))
    return (
        df.select(explode_phenotypes(dictionary), "*")
        .withColumn("label", label)
        .drop("phenotypes")
    )


def positive_counts(members: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(phenotype, positives)`` for every phenotype in the dictionary, including empty cohorts."""
    padded_members = members.unionByName(
        dictionary.select("phenotype"), allowMissingColumns=True
    )
    return padded_members.groupBy("phenotype").agg(
        F.count("patient_id").alias("positives")
    )


def compute_prevalence(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute each cohort's size and its prevalence among the patients in ``df``."""
    combination_counts = (
        phenotypes_for_all_patients(df, dictionary).groupBy("phenotypes").count()
    )
    return (
        labels(combination_counts, dictionary)
        .unionByName(dictionary.select("phenotype"), allowMissingColumns=True)
        .groupBy("phenotype")
        .agg(
            F.expr("sum(label * count) AS positives"),
            F.sum("count").alias("population"),
        )
        .fillna(0)
        .withColumns(
            {
                "prevalence": F.try_divide("positives", "population"),
                "is_empty": F.col("positives") == 0,
            }
        )
    )


def compute_prevalence_by_group(
    members: DataFrame, dictionary: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute each phenotype's prevalence for every observed combination of ``sex`` and ``age``."""
    group_counts = (
        with_phenotypes(demographics, members)
        .groupBy("sex", "age", "phenotypes")
        .count()
    )
    return (
        labels(group_counts, dictionary)
        .groupBy("phenotype", "sex", "age")
        .agg(
            F.sum("count").alias("patients"), F.expr("sum(label * count) AS positives")
        )
        .withColumn("prevalence", F.try_divide("positives", "patients"))
    )


def compute_overlap(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the shared patient count, Jaccard index and lift for each pair of non-empty cohorts.

    Patients are pre-aggregated by phenotype combination, so pairs are generated over dictionary entries
    rather than individual patients.
    """
    combination_counts = (
        phenotypes_for_all_patients(events, dictionary).groupBy("phenotypes").count()
    )
    # A null phenotype is a sentinel for the whole population, whose overlap with a cohort is the cohort's size.
    phenotype_or_all = F.explode(F.expr("array_append(phenotypes, string(NULL))"))
    phenotype_b_window = Window.partitionBy("phenotype_b")
    return (
        labels(
            combination_counts.withColumn("phenotype_a", phenotype_or_all), dictionary
        )
        .groupBy("phenotype_a", F.col("phenotype").alias("phenotype_b"))
        .agg(F.expr("sum(count) AS size_a"), F.expr("sum(label * count) AS shared"))
        .withColumns(
            {
                "size_b": F.max("shared").over(phenotype_b_window),
                "everybody": F.max("size_a").over(phenotype_b_window),
            }
        )
        .filter("phenotype_a < phenotype_b AND size_b > 0")
        .selectExpr(
            "phenotype_a",
            "phenotype_b",
            "size_a",
            "size_b",
            "shared",
            "shared / (size_a + size_b - shared) AS jaccard",
            "double(shared) * everybody / (double(size_a) * size_b) AS lift",
        )
    )


def diff_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the members who ``entered`` or ``left`` a cohort between two snapshots."""
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    movement = F.when(F.bool_and("is_new"), "entered").when(
        ~F.bool_or("is_new"), "left"
    )
    return (
        combined.groupBy("phenotype", "patient_id")
        .agg(movement.alias("movement"))
        .dropna(subset="movement")
    )


def label_stays(
    admissions: DataFrame, events: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Label each hospital stay with its count of distinct ``terms`` and the ``phenotypes`` they are anchors for."""
    stay_terms = (
        events.select("hadm_id", "feature").filter(F.isnotnull("hadm_id")).distinct()
    )
    matched_phenotypes = F.array_distinct(F.flatten(F.collect_set("anchor_of")))
    summaries = (
        lookup_join(
            stay_terms, group_phenotypes_by_anchor(dictionary), "feature", "left"
        )
        .groupBy("hadm_id", "anchor_of")
        .count()
        .groupBy("hadm_id")
        .agg(F.sum("count").alias("terms"), matched_phenotypes.alias("found"))
    )
    return (
        admissions.select("hadm_id", F.col("subject_id").alias("patient_id"))
        .distinct()
        .join(summaries, "hadm_id", "left")
        .select(
            "hadm_id",
            "patient_id",
            F.zeroifnull("terms").alias("terms"),
            F.sort_array(F.coalesce("found", F.array())).alias("phenotypes"),
        )
    )
