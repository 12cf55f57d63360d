"""Streaming jobs, backfilled from stored tables in arrival order.

Rerunning a job with the same ``output_dir`` resumes it where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from phenoloom.plans.inputs import Inputs
from phenoloom.sources.scratch import new_scratch_folder
from phenoloom.streaming.admissions import AnchorsOnAdmission
from phenoloom.streaming.cohorts import CohortRegistry, WeeklyAnchorCounts
from phenoloom.streaming.features import DemographicFeatures, TermFeatures
from phenoloom.streaming.scores import FlaggedPatients


def stream_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update code and drug features from the diagnosis and prescription streams."""
    return TermFeatures(spark, output_dir or new_scratch_folder(spark)).backfill(
        data_dir
    )


def stream_demographic_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each patient's age and sex from the admission stream."""
    patients = Inputs(spark, data_dir).table("patients")
    return DemographicFeatures(
        spark, output_dir or new_scratch_folder(spark), patients
    ).backfill(data_dir)


def stream_cohort_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a registry of cohort members, with the earliest charted anchor for each."""
    dictionary = Inputs(spark, data_dir).dictionary
    return CohortRegistry(
        spark, output_dir or new_scratch_folder(spark), dictionary
    ).backfill(data_dir)


def stream_weekly_anchor_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count patients with an anchor per phenotype and week, excluding rows that arrive more than a week late."""
    dictionary = Inputs(spark, data_dir).dictionary
    return WeeklyAnchorCounts(
        spark, output_dir or new_scratch_folder(spark), dictionary
    ).backfill(data_dir)


def stream_anchors_on_admission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the diagnosis and admission streams to flag phenotypes present on admission."""
    dictionary = Inputs(spark, data_dir).dictionary
    return AnchorsOnAdmission(
        spark, output_dir or new_scratch_folder(spark), dictionary
    ).backfill(data_dir)


def stream_patient_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the table of patients flagged by the saved models, rescoring them as codes and drugs arrive."""
    inputs = Inputs(spark, data_dir)
    job = FlaggedPatients(
        spark,
        output_dir or new_scratch_folder(spark),
        inputs.saved_models,
        inputs.people,
    )
    return job.backfill(data_dir)
