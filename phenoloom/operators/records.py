"""Extract typed records from the four raw tables.

Codes and drugs, collectively called *terms*, are lowercased but never trimmed. The empty string is a valid
term; nulls are dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.functions.dates import age_in_days, decades
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.tables import ClinicalTables


def get_medications(prescriptions: DataFrame) -> DataFrame:
    """Return ``(patient_id, medicine)`` for each drug order."""
    return _normalize_terms(prescriptions, "drug", "medicine").select(
        "patient_id", "medicine"
    )


def get_diagnosis_codes(diagnoses: DataFrame) -> DataFrame:
    """Return ``(patient_id, code)`` for each recorded diagnosis."""
    return _normalize_terms(diagnoses, "icd9_code", "code").select("patient_id", "code")


def to_code_events(diagnoses: DataFrame) -> DataFrame:
    """Convert batch or streaming diagnoses to events with ``patient_id`` and the term as ``feature``.

    Other columns are preserved.
    """
    return _normalize_terms(diagnoses, "icd9_code", "feature").withColumn(
        "is_code", F.lit(True)
    )


def to_drug_events(prescriptions: DataFrame) -> DataFrame:
    """Convert prescriptions to the event format of :func:`to_code_events`."""
    return _normalize_terms(prescriptions, "drug", "feature").withColumn(
        "is_code", F.lit(False)
    )


def to_term_events(diagnoses: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Union diagnoses and prescriptions in the format of :func:`to_code_events`, distinguished by ``is_code``."""
    return to_code_events(diagnoses).unionByName(
        to_drug_events(prescriptions), allowMissingColumns=True
    )


def _normalize_terms(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    renamed = df.filter(F.isnotnull(input_col)).withColumnsRenamed(
        {"subject_id": "patient_id", input_col: output_col}
    )
    # The coalesce only marks the column as non-nullable. Without it, joins would lowercase each term twice.
    return renamed.withColumn(output_col, F.coalesce(F.lower(output_col), F.lit("")))


def join_patient_admissions(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Join registrations to admissions on ``subject_id``, returning ``(patient_id, gender, dob, admittime)``."""
    admission_times = admissions.select("subject_id", "admittime")
    joined = lookup_join(
        admission_times, patients.select("subject_id", "gender", "dob"), "subject_id"
    )
    return joined.select(
        F.col("subject_id").alias("patient_id"), "gender", "dob", "admittime"
    )


def get_admission_demographics(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return ``(patient_id, gender, age)`` at each admission, with the age in decades."""
    age = decades(age_in_days("dob", "admittime"))
    return join_patient_admissions(patients, admissions).select(
        "patient_id", "gender", age.alias("age")
    )


def build_clinical_records(tables: ClinicalTables) -> DataFrame:
    """Union medications, diagnoses and demographics into one ``(record_type, patient_id, name, age)`` table."""

    def tag_records(records: DataFrame, record_type: str, name_col: str) -> DataFrame:
        return records.withColumnRenamed(name_col, "name").select(
            F.lit(record_type).alias("record_type"), "*"
        )

    demographics = get_admission_demographics(tables.patients, tables.admissions)
    return (
        tag_records(get_medications(tables.prescriptions), "medication", "medicine")
        .unionByName(
            tag_records(get_diagnosis_codes(tables.diagnoses), "diagnosis", "code")
        )
        .unionByName(
            tag_records(demographics, "demographics", "gender"),
            allowMissingColumns=True,
        )
    )
