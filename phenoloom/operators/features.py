"""The long-format feature table: ``(patient_id, feature, value)``.

A term has value 1 regardless of how often it was recorded. Patients with both a registration and an admission
also have ``Age`` and ``Sex`` features, whose names cannot collide with terms because terms are lowercase.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.dates import decades, readable_date
from phenoloom.functions.numeric import indicator
from phenoloom.operators.records import to_term_events
from phenoloom.sources.tables import ClinicalTables

AGE = "Age"
SEX = "Sex"


def encode_sex(gender_col: str) -> Column:
    """Encode exactly ``M`` as 1 and anything else, including null, as 0."""
    return indicator(F.col(gender_col) == "M")


def get_patient_terms(events: DataFrame) -> DataFrame:
    """Return distinct ``(patient_id, feature)`` pairs. Shuffling on both avoids skew from hot patients or terms."""
    return events.select("patient_id", "feature").distinct()


def build_term_features(events: DataFrame) -> DataFrame:
    """Build one feature row with value 1 for each patient and distinct term."""
    return get_patient_terms(events).withColumn("value", F.lit(1.0))


def aggregate_demographics(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Compute each admitted patient's maximum ``age`` in decades, maximum ``sex`` and minimum sex (``lowest_sex``).

    The maximum age over all registrations and admissions is the interval from the earliest birth date to the
    latest admission, so the two tables can be unioned and aggregated without a join.
    """
    births = patients.select(
        "subject_id",
        readable_date("dob").alias("born"),
        encode_sex("gender").alias("sex"),
    )
    admission_dates = admissions.select(
        "subject_id", readable_date("admittime").alias("admitted")
    )
    # A pair with an unparseable date counts as age 0, which becomes the maximum if all other ages are negative.
    fallback_age = F.expr("max(IF(born IS NULL AND admitted IS NULL, 0, NULL))")
    age = F.greatest(
        decades(F.datediff(F.max("admitted"), F.min("born"))), fallback_age
    )
    return (
        births.unionByName(admission_dates, allowMissingColumns=True)
        .withColumnRenamed("subject_id", "patient_id")
        .groupBy("patient_id")
        .agg(
            age.alias("age"),
            F.max("sex").alias("sex"),
            F.min("sex").alias("lowest_sex"),
            F.bool_or(F.isnull("sex")).alias("has_stay"),
        )
        .filter("sex IS NOT NULL AND has_stay")
        .drop("has_stay")
    )


def build_demographic_features(
    demographics: DataFrame, every_sex: bool = False
) -> DataFrame:
    """Unpivot the output of :func:`aggregate_demographics` into ``Age`` and ``Sex`` feature rows.

    If ``every_sex`` is set, emit one ``Sex`` row for each of a patient's distinct values.
    """
    other_sex_expr = "nullif(lowest_sex, sex)" if every_sex else "NULL"
    stack_args = (
        f"'{AGE}', double(age), '{SEX}', double(sex), '{SEX}', double({other_sex_expr})"
    )
    return demographics.selectExpr(
        "patient_id", f"stack(3, {stack_args}) AS (feature, value)"
    ).filter("value IS NOT NULL")


def build_feature_table(tables: ClinicalTables) -> DataFrame:
    """Build the full feature table, with one row per patient and feature."""
    terms = build_term_features(to_term_events(tables.diagnoses, tables.prescriptions))
    return terms.unionByName(
        build_demographic_features(
            aggregate_demographics(tables.patients, tables.admissions)
        )
    )


def build_features_by_source(tables: ClinicalTables) -> DataFrame:
    """Build all features in the format used by the store.

    Unlike :func:`build_feature_table`, this emits two rows for a term that is both a code and a drug, and two
    ``Sex`` rows for a patient with conflicting registrations.
    """
    events = to_term_events(tables.diagnoses, tables.prescriptions)
    terms = events.select("patient_id", "feature", "is_code").distinct().drop("is_code")
    demographics = aggregate_demographics(tables.patients, tables.admissions)
    return terms.withColumn("value", F.lit(1.0)).unionByName(
        build_demographic_features(demographics, every_sex=True)
    )


def get_population(tables: ClinicalTables) -> DataFrame:
    """Return the ``patient_id`` of every patient with a feature, without building the feature table."""
    events = to_term_events(tables.diagnoses, tables.prescriptions)
    # A single term qualifies a patient, so term events set both the registered and admitted flags.
    patient_flags = (
        events.selectExpr("patient_id", "true AS registered", "true AS admitted")
        .union(tables.patients.selectExpr("subject_id", "true", "false"))
        .union(tables.admissions.selectExpr("subject_id", "false", "true"))
    )
    eligibility = patient_flags.groupBy("patient_id").agg(
        F.expr("bool_or(registered) AND bool_or(admitted) AS counts")
    )
    return eligibility.filter("counts").select("patient_id")


def count_patients(df: DataFrame) -> Column:
    """Return the distinct patient count as a scalar subquery."""
    return df.agg(F.count_distinct("patient_id")).scalar()


def compute_feature_support(features: DataFrame) -> DataFrame:
    """Count the ``patients`` with each ``feature``. The input must have one row per patient and feature."""
    return features.groupBy("feature").agg(F.count("*").alias("patients"))
