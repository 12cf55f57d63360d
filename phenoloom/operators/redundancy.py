"""Detect redundant terms: those with identical or nearly identical patient sets.

The functions scan their input several times and expect a materialized table of distinct ``(patient_id, feature)``.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.operators.components import connected_components
from phenoloom.operators.cooccurrence import (
    WIDE_RECORD_THRESHOLD,
    PairRule,
    find_frequent_pairs,
)
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize, materialize_with_aggregates


def find_identical_terms(
    terms: DataFrame,
    min_patients: int = 1,
    patient_hash: Callable[[str], Column] = F.xxhash64,
) -> DataFrame:
    """Group terms with identical patient sets, using the lexicographically smallest term as the representative.

    Patient sets are never collected. Terms are grouped by patient count and an order-independent fingerprint, then
    verified against their group's representative with a join. Terms grouped by a hash collision are regrouped.
    """
    patient_count = F.count("*")
    fingerprint = F.concat_ws(
        ":", patient_count, F.bit_xor(patient_hash("patient_id"))
    ).alias("fingerprint")
    fingerprints = terms.groupBy("feature").agg(
        patient_count.alias("patients"), fingerprint
    )
    unresolved = materialize(fingerprints.filter(F.col("patients") >= min_patients))
    confirmed = []
    while True:
        compared, aggregates = materialize_with_aggregates(
            _compare_patient_sets(terms, unresolved),
            collided=F.count_if(~F.col("same")),
        )
        confirmed.append(compared.filter("same"))
        if not aggregates["collided"]:
            break
        unresolved = compared.filter("NOT same").select(*unresolved.columns)
    members = _with_group_size(reduce(DataFrame.union, confirmed))
    return members.filter("group_size > 1").select(
        "feature", "representative", "group_size", "patients"
    )


def _compare_patient_sets(terms: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """For terms that share a fingerprint, flag in ``same`` whether their patient set equals the representative's."""
    groups = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("feature").alias("representative"), F.count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    candidates = materialize(lookup_join(fingerprints, groups, "fingerprint"))
    candidate_patients = materialize(lookup_join(terms, candidates, "feature"))
    representative_patients = candidate_patients.filter(
        "feature = representative"
    ).selectExpr("representative", "patient_id", "1 AS both")
    return (
        lookup_join(
            candidate_patients,
            representative_patients,
            ["representative", "patient_id"],
            "left",
        )
        .groupBy(*candidates.columns)
        .agg((F.count("both") == F.count("*")).alias("same"))
    )


def _with_group_size(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("representative").agg(F.count("*").alias("group_size"))
    return lookup_join(members, sizes, "representative")


def find_correlated_groups(
    terms: DataFrame,
    min_similarity: Fraction = Fraction(3, 5),
    min_patients: int = 5,
    wide_record: int = WIDE_RECORD_THRESHOLD,
) -> DataFrame:
    """Find connected components of terms, where an edge means a Jaccard index of at least ``min_similarity``.

    Identical terms are adjacent to each other and share the same neighbors. They are collapsed into one *node*
    for the similarity join, so their edges are counted without being enumerated.
    """
    identical = find_identical_terms(terms, min_patients).selectExpr(
        "feature", "representative AS node"
    )
    duplicates = materialize(identical.filter("feature != node"))
    deduplicated = lookup_join(
        terms, duplicates.select("feature"), "feature", "left_anti"
    ).withColumn("side", F.lit(True))
    pairs = find_frequent_pairs(
        deduplicated, _build_jaccard_rule(min_similarity, min_patients), wide_record
    )
    edges = materialize(pairs.selectExpr("a.feature AS a", "b.feature AS b"))

    nodes = materialize(
        _count_links(edges, duplicates)
        .join(connected_components(edges), "node", "left")
        .selectExpr("node", "coalesce(root, node) AS representative", "links")
    )
    members = nodes.withColumn("feature", F.col("node")).unionByName(
        lookup_join(duplicates, nodes, "node")
    )
    return _with_group_size(materialize(members)).select(
        "feature", "representative", "group_size", "links"
    )


def _build_jaccard_rule(min_similarity: Fraction, min_patients: int) -> PairRule:
    numerator, denominator = min_similarity.as_integer_ratio()
    size_filter = f"least(a.patients, b.patients) * {denominator} >= greatest(a.patients, b.patients) * {numerator}"
    return PairRule(
        min_patients,
        least_shared=F.expr(f"ceil(patients * {numerator} / {denominator})"),
        comparable=F.expr(f"a.id < b.id AND {size_filter}"),
        needed=F.expr(
            f"ceil((a.patients + b.patients) * {numerator} / {numerator + denominator})"
        ),
        proportional=True,
    )


def _count_links(edges: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Compute each node's per-term degree as ``links``, counting its other terms and all terms of its neighbors."""
    duplicate_counts = duplicates.groupBy("node").agg(F.count("*").alias("links"))
    neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (origin, node)")
    neighbor_sizes = lookup_join(
        neighbors, duplicate_counts, "node", "left"
    ).selectExpr("origin", "1 + zeroifnull(links)")
    return (
        duplicate_counts.union(neighbor_sizes)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
