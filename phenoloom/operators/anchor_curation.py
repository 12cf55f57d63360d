"""Metrics for curating the dictionary: coverage of existing anchors and candidate terms to add."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.operators.cohorts import build_cohorts, collect_matched_anchors
from phenoloom.operators.features import compute_feature_support, count_patients
from phenoloom.operators.joins import (
    broadcast_if_small,
    lookup_join,
    materialize_for_size_estimate,
)
from phenoloom.operators.ordering import top_k
from phenoloom.sources.scratch import materialize, materialize_with_count


def coverage(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute each anchor's ``patients``, ``sole_patients`` (those with no other anchor) and ``cohort_share``."""
    anchor_stats = (
        collect_matched_anchors(events, dictionary)
        .select(
            "phenotype",
            F.size("matched").alias("held"),
            F.posexplode("matched").alias("at", "anchor"),
        )
        .unionByName(dictionary, allowMissingColumns=True)
        .groupBy("phenotype", "anchor")
        .agg(
            F.count("held").alias("patients"),
            F.count_if(F.col("held") == 1).alias("sole_patients"),
            F.count_if(F.col("at") == 0).alias("listed_first"),
        )
    )
    cohort_size = F.sum("listed_first").over(Window.partitionBy("phenotype"))
    return anchor_stats.withColumn(
        "cohort_share", F.try_divide("patients", cohort_size)
    ).drop("listed_first")


def _cohort_term_counts(
    terms: DataFrame, support: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the ``in_cohort`` patient count, overall ``patients`` count and ``cohort_size`` per phenotype and term."""
    members = materialize(build_cohorts(terms, dictionary))
    cohort_sizes = members.groupBy("phenotype").agg(F.count("*").alias("cohort_size"))
    return (
        lookup_join(terms, members, "patient_id")
        .groupBy("phenotype", "feature")
        .agg(F.count("*").alias("in_cohort"))
        .join(
            broadcast_if_small(materialize_for_size_estimate(cohort_sizes)), "phenotype"
        )
        .join(support, "feature")
    )


def candidates(
    terms: DataFrame, dictionary: DataFrame, k: int = 20, min_patients: int = 5
) -> DataFrame:
    """Return each phenotype's top ``k`` non-anchor terms by smoothed odds ratio of cohort membership."""
    terms = materialize(terms)
    in_cohort = F.col("in_cohort")
    outside_cohort = F.col("outside")
    cohort_size = F.col("cohort_size")
    cohort_without_term = cohort_size - in_cohort
    outside_without_term = count_patients(terms) - cohort_size - outside_cohort
    odds_ratio = ((in_cohort + 0.5) * (outside_without_term + 0.5)) / (
        (outside_cohort + 0.5) * (cohort_without_term + 0.5)
    )
    anchors = broadcast_if_small(dictionary.withColumnRenamed("anchor", "feature"))
    scored = (
        _cohort_term_counts(terms, compute_feature_support(terms), dictionary)
        .filter(in_cohort >= min_patients)
        .join(anchors, ["phenotype", "feature"], "left_anti")
        .withColumn("outside", F.col("patients") - in_cohort)
        .withColumn("odds_ratio", odds_ratio)
    )
    top_candidates = top_k(scored, ["phenotype"], [F.desc("odds_ratio"), "feature"], k)
    return top_candidates.select(
        "phenotype", "rank", "feature", "in_cohort", "outside", "odds_ratio"
    )


def expand_anchors(
    terms: DataFrame, dictionary: DataFrame, steps: int = 5, one_in: int = 20
) -> DataFrame:
    """Add each phenotype's highest-purity candidate as an anchor and relabel, for up to ``steps`` iterations.

    A candidate must occur in at least ``1 / one_in`` of the cohort and in at least one patient outside it. Its
    ``purity`` is the fraction of its patients who are in the cohort. Each step processes all phenotypes in one pass.
    """
    terms = materialize(terms)
    support = materialize(compute_feature_support(terms))
    anchors = dictionary.select("phenotype", "anchor")
    additions = []
    for step in range(1, steps + 1):
        eligible = (
            _cohort_term_counts(terms, support, anchors)
            .filter(f"in_cohort * {one_in} >= cohort_size AND patients > in_cohort")
            .selectExpr(
                "phenotype",
                f"{step} AS round_no",
                "feature",
                "in_cohort / patients AS purity",
                "patients - in_cohort AS added",
                "cohort_size + patients - in_cohort AS cohort_size",
            )
        )
        new_anchors, num_added = materialize_with_count(
            top_k(eligible, ["phenotype"], [F.desc("purity"), "feature"], 1)
        )
        additions.append(new_anchors.drop("rank"))
        if not num_added:
            break
        anchors = anchors.union(new_anchors.select("phenotype", "feature"))
    return reduce(DataFrame.union, additions)
