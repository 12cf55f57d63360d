"""Association mining: co-occurring code-drug pairs and frequent itemsets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.operators.cooccurrence import (
    WIDE_RECORD_THRESHOLD,
    PairRule,
    find_frequent_pairs,
)
from phenoloom.operators.features import compute_feature_support, count_patients
from phenoloom.operators.joins import lookup_join, get_shuffle_partitions
from phenoloom.operators.ordering import number_rows
from phenoloom.sources.scratch import materialize, materialize_with_count


def find_code_drug_pairs(
    events: DataFrame, min_shared: int = 5, wide_record: int = WIDE_RECORD_THRESHOLD
) -> DataFrame:
    """Return code-drug pairs that co-occur in at least ``min_shared`` patients, with confidence and lift."""
    terms = materialize(
        events.select(
            "patient_id", "feature", F.col("is_code").alias("side")
        ).distinct()
    )
    min_support = F.lit(min_shared)
    rule = PairRule(
        min_shared,
        least_shared=min_support,
        comparable=F.expr("a.side AND NOT b.side"),
        needed=min_support,
    )
    shared = F.col("shared").cast("double")
    return find_frequent_pairs(terms, rule, wide_record).select(
        F.col("a.feature").alias("code"),
        F.col("b.feature").alias("drug"),
        "shared",
        F.col("a.patients").alias("code_patients"),
        F.col("b.patients").alias("drug_patients"),
        (shared / F.col("b.patients")).alias("confidence"),
        (
            shared * count_patients(terms) / F.expr("double(a.patients) * b.patients")
        ).alias("lift"),
    )


def find_frequent_itemsets(
    terms: DataFrame, min_patients: int = 5, one_in: int = 200
) -> DataFrame:
    """Find itemsets of two or more terms with at least ``min_patients`` patients and ``1 / one_in`` support.

    Itemsets grow one term at a time. A *projection* pairs a frequent itemset with one patient's suffix: the
    later terms that can still extend it. The number of frequent terms is at most ``one_in`` times the mean
    record size, which bounds every array here regardless of the largest record. MLlib's FP-growth is not used
    because it shuffles all the records for a term to a single task.
    """
    terms = materialize(terms)
    total_patients = terms.agg(F.count_distinct("patient_id")).first()[0]
    is_frequent = (F.col("patients") >= min_patients) & (
        F.col("patients") * one_in >= total_patients
    )
    frequent_items, _ = number_rows(
        compute_feature_support(terms).filter(is_frequent).select("feature"),
        "feature",
        "item",
    )
    projections = _extend(
        lookup_join(terms, frequent_items, "feature")
        # Baskets are exploded next, so partitions must not be coalesced based on their current size.
        .repartition(get_shuffle_partitions(terms), "patient_id")
        .groupBy("patient_id")
        .agg(F.expr("sort_array(collect_list(int(item))) AS later"))
        .select(F.array().cast("array<int>").alias("items"), "later")
    )
    levels = []
    while True:
        candidates = projections.select("items", F.explode_outer("later").alias("item"))
        candidate_counts = candidates.groupBy("items", "item").agg(
            F.count("*").alias("patients")
        )
        level, num_itemsets = materialize_with_count(
            candidate_counts.filter(is_frequent)
        )
        levels.append(level)
        # Apriori property: a frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if num_itemsets <= len(levels) + 1:
            break
        extensions = level.groupBy("items").agg(
            F.sort_array(F.collect_list("item")).alias("viable")
        )
        pruned = lookup_join(
            projections, extensions.filter("size(viable) > 1"), "items"
        )
        projections = materialize(
            _extend(pruned.withColumn("later", F.array_intersect("viable", "later")))
        )
    feature_names = frequent_items.agg(F.sort_array(F.collect_list("feature"))).scalar()
    return (
        reduce(DataFrame.union, levels)
        .withColumns(
            {"items": F.array_append("items", F.col("item")), "names": feature_names}
        )
        .select(
            F.transform("items", lambda item: F.get("names", item)).alias("codes"),
            F.size("items").alias("set_size"),
            "patients",
            F.try_divide("patients", F.lit(total_patients)).alias("support"),
        )
    )


def _extend(projections: DataFrame) -> DataFrame:
    """Extend each itemset by each term in its suffix, keeping only projections with a non-empty remaining suffix."""
    return (
        projections.select(
            "items", "later", F.posexplode_outer("later").alias("position", "item")
        )
        .filter("position + 1 < size(later)")
        .selectExpr(
            "array_append(items, item) AS items",
            "slice(later, position + 2, size(later)) AS later",
        )
    )
