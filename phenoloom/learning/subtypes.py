"""Dividing a cohort into subtypes by k-means on unit-length term vectors.

MLlib proposes the groups from hashed terms, which bounds the size of the centres that it broadcasts. Lloyd
steps over the whole vocabulary, done by joins, then settle the groups and give the exact distances.
"""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.concurrency import run_concurrently
from phenoloom.functions.sparse import sparse_vector, with_vector_type
from phenoloom.learning.sizing import num_fixed_partitions
from phenoloom.operators.cohorts import remove_anchor_features, build_cohorts
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.vectors import collect_sorted_entries
from phenoloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_aggregates,
)

_PROPOSAL_DIMENSIONS = 1 << 15
_KMEANS_RUNS = 4
_DISTANCE_TOLERANCE = 1e-9


def build_cohort_vectors(terms: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(patient_id, feature, terms, value)`` for the cohort's non-anchor terms; each patient has length 1."""
    terms = materialize(terms)
    members = build_cohorts(terms, dictionary).select("patient_id")
    visible = remove_anchor_features(terms, dictionary)
    sizes = (
        visible.groupBy("patient_id")
        .agg(F.count("*").alias("terms"))
        .join(members, "patient_id", "left_semi")
    )
    return lookup_join(visible, materialize(sizes), "patient_id").withColumn(
        "value", 1 / F.sqrt("terms")
    )


def find_subtypes(
    vectors: DataFrame, k: int = 3, misplaced_share: float = 0.02, seed: int = 42
) -> DataFrame:
    """Each patient's ``subtype`` and squared ``distance`` to its mean.

    At most ``misplaced_share`` of the patients end up nearer to another mean, and all ``k`` subtypes are
    used if there are that many different vectors.
    """
    vectors, entries = materialize_with_count(vectors)
    groups = _initialize_subtypes(vectors, entries, k, seed)
    while True:
        measured, sizes, misplaced = _evaluate_assignments(vectors, groups, k)
        outlier = _find_farthest_patient(measured) if 0 in sizes else None
        if outlier is not None:
            subtype = F.when(F.col("patient_id") == outlier, sizes.index(0)).otherwise(
                F.col("subtype")
            )
        elif misplaced > misplaced_share * sum(sizes):
            subtype = F.col("nearest")
        else:
            return measured.select("patient_id", "terms", "subtype", "distance")
        # Either move lowers the total distance, so the loop ends.
        groups = measured.select("patient_id", subtype.alias("subtype"))


def _initialize_subtypes(
    vectors: DataFrame, entries: int, k: int, seed: int
) -> DataFrame:
    """A first ``subtype`` for each patient: the best of several k-means runs on hashed terms."""
    vector = sparse_vector(
        F.lit(_PROPOSAL_DIMENSIONS), F.col("entries.idx"), F.col("entries.value")
    )
    folded = (
        vectors.groupBy(
            "patient_id", F.pmod(F.hash("feature"), _PROPOSAL_DIMENSIONS).alias("idx")
        )
        .agg(F.sum("value").alias("value"))
        .groupBy("patient_id")
        .agg(collect_sorted_entries().alias("entries"))
        .select("patient_id", vector.alias("features"))
    )
    stored = materialize(folded, with_vector_type(folded.schema))
    # The seeded choice of first centres follows the partitions, and how files are split follows the cluster's size.
    points = stored.repartition(
        num_fixed_partitions(entries), "patient_id"
    ).sortWithinPartitions("patient_id")
    if stored.select(F.hash("features")).distinct().limit(k + 1).count() <= k:
        # MLlib fails if it finds fewer than k different centres.
        return points.select("patient_id", F.lit(0).alias("subtype"))
    attempts = [
        KMeans(k=k, seed=seed + run, initSteps=3, predictionCol="subtype")
        for run in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(
        vectors.sparkSession, lambda attempt: attempt.fit(points), attempts
    )
    best = min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
    return best.transform(points).select("patient_id", "subtype")


def _evaluate_assignments(
    vectors: DataFrame, groups: DataFrame, k: int
) -> tuple[DataFrame, list[int], int]:
    """Each patient's ``distance`` and ``nearest`` subtype; the subtypes' sizes; and how many are misplaced."""
    members = [F.count_if(F.col("subtype") == subtype) for subtype in range(k)]
    groups, counted = materialize_with_aggregates(groups, sizes=F.array(*members))
    sizes = list(counted["sizes"])
    least = F.array_min("distances")
    nearer = F.when(
        least < F.col("distance") - _DISTANCE_TOLERANCE,
        F.array_position("distances", least) - 1,
    )
    measured, outcome = materialize_with_aggregates(
        _distances_to_centroids(vectors, groups, sizes)
        .join(groups, "patient_id")
        .withColumn("distance", F.get("distances", "subtype"))
        .withColumn("nearest", F.coalesce(nearer.cast("int"), "subtype")),
        misplaced=F.expr("count_if(nearest != subtype)"),
    )
    return measured, sizes, outcome["misplaced"]


def _distances_to_centroids(
    vectors: DataFrame, groups: DataFrame, sizes: list[int]
) -> DataFrame:
    """Each patient's squared ``distances`` to the subtypes' means; null for a subtype without members."""
    coordinates = {
        f"mean{subtype}": F.expr(
            f"try_divide(sum(IF(subtype = {subtype}, value, 0)), {size})"
        )
        for subtype, size in enumerate(sizes)
    }
    means, squared_norms = materialize_with_aggregates(
        lookup_join(vectors, groups, "patient_id")
        .groupBy("feature")
        .agg(*(coordinate.alias(mean) for mean, coordinate in coordinates.items())),
        **{mean: F.expr(f"sum({mean} * {mean})") for mean in coordinates},
    )
    # For a vector of length 1, the squared distance to a mean is 1 - 2 * (vector . mean) + (mean . mean).
    distances = [
        F.abs(F.expr(f"1 - 2 * sum(value * {mean})") + F.lit(squared_norms[mean]))
        for mean in coordinates
    ]
    by_patient = lookup_join(vectors, means, "feature").groupBy("patient_id")
    return by_patient.agg(
        F.count("*").alias("terms"), F.array(*distances).alias("distances")
    )


def _find_farthest_patient(measured: DataFrame) -> str | None:
    """The patient farthest from their mean, who can found an unused subtype; ``None`` if all lie on theirs."""
    apart = measured.filter(F.col("distance") > _DISTANCE_TOLERANCE)
    farthest = apart.orderBy(
        F.desc(F.rint(F.col("distance") / _DISTANCE_TOLERANCE)), "patient_id"
    ).first()
    return None if farthest is None else farthest.patient_id
