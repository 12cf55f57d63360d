"""Hierarchical anchor matching: a code covers its children and a range covers its members, ignoring dots and spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.codes import (
    CODE_RANGE,
    PLAIN_CODE,
    common_prefix,
    remove_dots_and_spaces,
)
from phenoloom.operators.cohorts import build_cohorts
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize


def parse_code_ranges(dictionary: DataFrame) -> DataFrame:
    """Parse code anchors into prefix ranges from ``low`` to ``high``, with their common prefix as ``stem``."""
    normalized = remove_dots_and_spaces(F.lower("anchor"))
    return (
        dictionary.filter(normalized.rlike(PLAIN_CODE) | normalized.rlike(CODE_RANGE))
        .withColumns(
            {
                "low": F.substring_index(normalized, "-", 1),
                "high": F.substring_index(normalized, "-", -1),
            }
        )
        .filter(F.length("low") == F.length("high"))
        .withColumn("stem", common_prefix(F.col("low"), F.col("high")))
    )


def find_covered_codes(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Materialize the recorded codes covered by each phenotype, with the first matching ``anchor`` in sort order.

    Joining each distinct code's prefixes to the range stems turns a range join into an equi-join.
    """
    code_ranges = parse_code_ranges(dictionary)
    stem_lengths = code_ranges.agg(F.collect_set(F.length("stem"))).scalar()
    prefixes = (
        events.filter("is_code")
        .select("feature")
        .distinct()
        .select(
            "feature",
            remove_dots_and_spaces("feature").alias("code"),
            F.explode(stem_lengths).alias("length"),
        )
        .withColumn("stem", F.left("code", "length"))
    )
    prefix = F.left("code", F.length("low"))
    return materialize(
        lookup_join(prefixes, code_ranges, "stem")
        .filter(
            (F.length("code") >= F.length("low"))
            & prefix.between(F.col("low"), F.col("high"))
        )
        .groupBy("phenotype", "feature")
        .agg(F.min("anchor").alias("anchor"))
    )


def expand_dictionary(dictionary: DataFrame, covered_codes: DataFrame) -> DataFrame:
    """Add every covered code to the dictionary as an anchor."""
    return (
        dictionary.select("phenotype", "anchor")
        .union(covered_codes.select("phenotype", "feature"))
        .distinct()
    )


def expand_cohorts(
    events: DataFrame, covered_codes: DataFrame, exact_matches: DataFrame
) -> DataFrame:
    """Return patients with a covered code or an exact anchor match, flagging the latter with ``exact_match``.

    Only diagnoses count as covered, even if a drug has the same name as a covered code.
    """
    codes = events.filter("is_code").select("patient_id", "feature")
    return (
        lookup_join(codes, covered_codes.select("phenotype", "feature"), "feature")
        .selectExpr("phenotype", "patient_id", "false AS exact")
        .union(exact_matches.selectExpr("phenotype", "patient_id", "true"))
        .groupBy("phenotype", "patient_id")
        .agg(F.bool_or("exact").alias("exact_match"))
    )


def find_leaking_codes(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find label leakage: covered codes left in the features by exact matching, with patient and positive counts."""
    exact_anchors = dictionary.withColumnRenamed("anchor", "feature")
    leaking_codes = find_covered_codes(events, dictionary).join(
        exact_anchors, ["phenotype", "feature"], "left_anti"
    )
    patient_codes = lookup_join(
        events.select("patient_id", "feature"), leaking_codes, "feature"
    ).distinct()
    positives = build_cohorts(events, dictionary).withColumn("positive", F.lit(True))
    return (
        patient_codes.join(positives, ["phenotype", "patient_id"], "left")
        .groupBy("phenotype", "feature", "anchor")
        .agg(F.count("*").alias("patients"), F.count("positive").alias("positives"))
    )
