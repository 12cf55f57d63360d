"""Compute phenotype onsets, pre-onset patient history, and cohort counts over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.dates import month_start
from phenoloom.operators.cohorts import join_anchors
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize

# 2**14 registers give a sketch of about 8 KB with a standard error of 0.8%.
SKETCH_PRECISION = 14


def compute_onsets(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute each cohort member's ``onset``: the earliest chart time of any of their anchors."""
    anchor_events = join_anchors(events.filter(F.isnotnull("charttime")), dictionary)
    return anchor_events.groupBy("phenotype", "patient_id").agg(
        F.min("charttime").alias("onset")
    )


def compute_monthly_incidence(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count new and cumulative patients for every month from a phenotype's first onset to its last."""
    month_window = Window.partitionBy("phenotype").orderBy("month")
    gap_months = (
        F.months_between(F.lead("month").over(month_window), "month").cast("int") - 1
    )
    return (
        compute_onsets(events, dictionary)
        .groupBy("phenotype", month_start(F.col("onset")).alias("month"))
        .count()
        .withColumns(
            {"total_patients": F.sum("count").over(month_window), "gap": gap_months}
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.zeroifnull("gap"))))
        .select(
            "phenotype",
            F.add_months("month", F.col("step")).alias("month_start"),
            F.when(F.col("step") == 0, F.col("count"))
            .otherwise(0)
            .alias("new_patients"),
            "total_patients",
        )
    )


def get_terms_before_onset(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each cohort member's terms charted strictly before onset, with their ``last_seen`` timestamps."""
    dated_events = events.filter(F.isnotnull("charttime")).select(
        "patient_id", "feature", "charttime"
    )
    return (
        lookup_join(
            dated_events,
            materialize(compute_onsets(dated_events, dictionary)),
            "patient_id",
        )
        .filter("charttime < onset")
        .groupBy("phenotype", "patient_id", "feature", "onset")
        .agg(F.max("charttime").alias("last_seen"))
    )


def build_yearly_sketches(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the patients with an anchor for each phenotype and ``period``."""
    period = F.coalesce(F.year("charttime").cast("string"), F.lit("undated"))
    # Hash the ID first because sketches ignore the empty string, which is a valid ID.
    sketch = F.hll_sketch_agg(F.xxhash64("patient_id"), SKETCH_PRECISION)
    anchor_events = join_anchors(events, dictionary)
    return anchor_events.groupBy("phenotype", period.alias("period")).agg(
        sketch.alias("sketch")
    )


def estimate_counts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``patients`` for each sketch, and for each phenotype's merged sketches as period ``all``."""
    overall = sketches.groupBy("phenotype").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    all_sketches = sketches.unionByName(overall.withColumn("period", F.lit("all")))
    return all_sketches.select(
        "phenotype", "period", F.hll_sketch_estimate("sketch").alias("patients")
    )
