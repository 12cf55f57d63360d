"""Build the feature index and labelled sparse vectors."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.numeric import indicator
from phenoloom.functions.sparse import sparse_vector
from phenoloom.operators.cohorts import join_anchors
from phenoloom.operators.features import compute_feature_support
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.ordering import number_rows
from phenoloom.sources.scratch import materialize

POSITIONS_PER_BLOCK = 1024
# Writing vectors partitioned by phenotype sorts each task's rows first. Sorting this many entries takes about 150 MB.
_VECTOR_ENTRIES_PER_TASK = 6_000_000


class Vocabulary(NamedTuple):
    """A materialized ``table`` of ``(feature, patients, idx)``, indexed from 0 in code point order."""

    table: DataFrame
    size: int


def build_vocabulary(features: DataFrame) -> Vocabulary:
    """Assign an index to each feature name, given one input row per patient and feature."""
    return Vocabulary(*number_rows(compute_feature_support(features), "feature", "idx"))


def indexed(features: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace each feature name with its vocabulary ``idx``."""
    return lookup_join(
        features, vocabulary.table.select("feature", "idx"), "feature"
    ).drop("feature")


def collect_sorted_entries() -> Column:
    """Aggregate a patient's ``(idx, value)`` entries into an ascending array, bounded by the vocabulary size."""
    return F.sort_array(
        F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"), "value"))
    )


def _explode_trainable_phenotypes(
    vocabulary: Vocabulary, dictionary: DataFrame
) -> Column:
    """Generate one row per ``phenotype`` with a recorded anchor, listing its anchor indices in ``gaps``."""
    grouped_anchors = join_anchors(vocabulary.table, dictionary).groupBy("phenotype")
    anchor_indices = grouped_anchors.agg(
        F.collect_list(F.col("idx").cast("int")).alias("gaps")
    )
    return F.inline(
        anchor_indices.agg(F.collect_list(F.struct("phenotype", "gaps"))).scalar()
    )


def _compact_index(idx: Column) -> Column:
    return idx - F.size(F.filter("gaps", lambda anchor_idx: anchor_idx < idx))


def build_phenotype_indexes(vocabulary: Vocabulary, dictionary: DataFrame) -> DataFrame:
    """Build a contiguous ``idx`` over the vocabulary for each trainable phenotype, excluding its own anchors.

    Feature names are sorted once. Each phenotype's index is derived by removing its anchors and compacting the rest.
    """
    return (
        vocabulary.table.select(
            "*", _explode_trainable_phenotypes(vocabulary, dictionary)
        )
        .filter(~F.array_contains("gaps", F.col("idx")))
        .select(
            "phenotype",
            "feature",
            _compact_index(F.col("idx")).cast("int").alias("idx"),
            "patients",
        )
    )


def collect_patient_entries(
    features: DataFrame, vocabulary: Vocabulary, partitions: int | None = None
) -> DataFrame:
    """Return one row per patient, with their ``(idx, value)`` pairs sorted by index in ``entries``."""
    indexed_features = indexed(features, vocabulary)
    partitioned = (
        indexed_features.repartition(partitions, "patient_id")
        if partitions
        else indexed_features
    )
    return partitioned.groupBy("patient_id").agg(
        collect_sorted_entries().alias("entries")
    )


def _estimate_vector_partitions(vocabulary: Vocabulary, dictionary: DataFrame) -> int:
    """Estimate the partition count for all phenotypes' vectors. Spark would use the pre-explode shuffle size."""
    num_phenotypes = (
        join_anchors(vocabulary.table, dictionary)
        .agg(F.count_distinct("phenotype"))
        .scalar()
    )
    (num_entries,) = vocabulary.table.agg(
        F.zeroifnull(F.sum("patients")) * num_phenotypes
    ).first()
    default_parallelism = vocabulary.table.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, math.ceil(num_entries / _VECTOR_ENTRIES_PER_TASK))


def build_entry_blocks(
    features: DataFrame, vocabulary: Vocabulary, width: int = POSITIONS_PER_BLOCK
) -> DataFrame:
    """Group each patient's ``entries`` by ``block`` of ``width`` indices to keep row size bounded."""
    block = F.expr(f"int(idx div {width}) AS block")
    return (
        indexed(features, vocabulary)
        .groupBy("patient_id", block)
        .agg(collect_sorted_entries().alias("entries"))
    )


def build_single_phenotype_vectors(
    features: DataFrame, vocabulary: Vocabulary, anchors: DataFrame
) -> DataFrame:
    """Like :func:`build_labelled_vectors` for one phenotype, but join its final index first to avoid reindexing."""
    vocabulary_with_gaps = vocabulary.table.select(
        "*", _explode_trainable_phenotypes(vocabulary, anchors)
    )
    compacted_idx = F.when(
        ~F.array_contains("gaps", F.col("idx")), _compact_index(F.col("idx"))
    )
    vector_size = vocabulary.size - F.size("gaps")
    feature_index = materialize(
        vocabulary_with_gaps.select(
            "feature",
            "phenotype",
            vector_size.alias("size"),
            compacted_idx.alias("idx"),
        )
    )
    entry = F.when(
        F.isnotnull("idx"), F.struct(F.col("idx").cast("int").alias("idx"), "value")
    )
    vector = sparse_vector(F.col("size"), F.col("entries.idx"), F.col("entries.value"))
    return (
        lookup_join(features, feature_index, "feature")
        .groupBy("phenotype", "size", "patient_id")
        .agg(
            F.max(indicator(F.isnull("idx"))).alias("label"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .filter(F.size("entries") > 0)
        .select("phenotype", "patient_id", "label", vector.alias("features"))
    )


def build_labelled_vectors(
    features: DataFrame, vocabulary: Vocabulary, dictionary: DataFrame
) -> DataFrame:
    """Build ``(phenotype, patient_id, label, features)`` examples per trainable phenotype, with its anchors removed.

    Indices match :func:`build_phenotype_indexes`. Patients who have only anchor features are dropped. The
    features are shuffled once, regardless of the number of phenotypes.
    """
    non_anchor_entries = F.filter(
        "entries", lambda entry: ~F.array_contains("gaps", entry.idx)
    )
    vector = sparse_vector(
        vocabulary.size - F.size("gaps"),
        F.transform("kept.idx", _compact_index),
        F.col("kept.value"),
    )
    return (
        collect_patient_entries(
            features, vocabulary, _estimate_vector_partitions(vocabulary, dictionary)
        )
        .select("*", _explode_trainable_phenotypes(vocabulary, dictionary))
        .withColumn("label", indicator(F.arrays_overlap("entries.idx", "gaps")))
        .withColumn(
            "kept",
            F.when(F.col("label") == 1, non_anchor_entries).otherwise(F.col("entries")),
        )
        .filter((F.size("entries") > F.size("gaps")) | (F.size("kept") > 0))
        .select("phenotype", "patient_id", "label", vector.alias("features"))
    )


def summarize_training_sets(
    examples: DataFrame, trainable: DataFrame, patients: Column
) -> DataFrame:
    """Summarize size and class balance per ``trainable`` phenotype. ``patients`` is the total patient count."""
    example_stats = examples.select(
        "phenotype",
        "label",
        F.col("features.size").alias("size"),
        F.size("features.indices").alias("length"),
        F.aggregate(
            "features.values", F.lit(0.0), lambda acc, value: acc + value
        ).alias("total"),
    )
    return (
        example_stats.unionByName(
            trainable.select("phenotype"), allowMissingColumns=True
        )
        .groupBy("phenotype")
        .agg(
            F.count("label").alias("examples"),
            F.sum("label").alias("positive_examples"),
            (patients - F.count("label")).alias("dropped"),
            F.max("size").cast("long").alias("vector_size"),
            F.sum("length").alias("entries"),
            F.sum("total").alias("value_sum"),
            F.max("length").cast("long").alias("longest"),
        )
        .fillna(0)
    )
