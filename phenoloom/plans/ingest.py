"""Jobs that ingest and validate raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.dates import age_in_days
from phenoloom.operators import input_quality, records
from phenoloom.plans.inputs import Inputs
from phenoloom.sources import csv_files, extracts
from phenoloom.sources.scratch import new_scratch_folder


def load_clinical_tables(
    spark: SparkSession, data_dir: str, view_prefix: str = "raw_"
) -> DataFrame:
    """Round-trip the four clinical tables through CSV and return them as typed records.

    Each file stays registered as a SQL view under its name, prefixed with ``view_prefix``.
    """
    csv_dir = new_scratch_folder(spark)
    options = csv_files.write_clinical_csv(Inputs(spark, data_dir).clinical, csv_dir)
    view_names = {name: view_prefix + name for name in csv_files.CLINICAL_FILES}
    return records.build_clinical_records(
        csv_files.read_clinical_csv(spark, csv_dir, view_names, options)
    )


def drug_orders_by_sql(
    spark: SparkSession, data_dir: str, view: str = "drug_orders"
) -> DataFrame:
    """Count orders and patients per raw drug name, using SQL on a CSV file registered as ``view``."""
    path = f"{new_scratch_folder(spark)}/prescriptions.csv"
    orders_df = (
        Inputs(spark, data_dir).table("prescriptions").select("subject_id", "drug")
    )
    options = csv_files.write_csv(orders_df.dropna(subset="drug"), path)
    count_exprs = "count(*) AS orders, count(DISTINCT subject_id) AS patients"
    query_params = {
        "view": csv_files.quoted(csv_files.register_csv(spark, path, view, options))
    }
    return spark.sql(
        f"SELECT drug, {count_exprs} FROM IDENTIFIER(:view) GROUP BY drug", query_params
    )


def recorded_codes_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per raw diagnosis code, using SQL on a CSV view whose name is derived from the file path."""
    path = f"{new_scratch_folder(spark)}/diagnostics.csv"
    codes_df = (
        Inputs(spark, data_dir).table("diagnoses").select("subject_id", "icd9_code")
    )
    options = csv_files.write_csv(codes_df.dropna(subset="icd9_code"), path)
    query = "SELECT :view AS table_name, icd9_code, count(*) AS records FROM IDENTIFIER(:view) GROUP BY icd9_code"
    return spark.sql(
        query, {"view": csv_files.register_csv(spark, path, options=options)}
    )


def medication_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient ID and lowercased drug name for every drug order."""
    return records.get_medications(Inputs(spark, data_dir).table("prescriptions"))


def diagnosis_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient ID and lowercased code for every recorded diagnosis."""
    return records.get_diagnosis_codes(Inputs(spark, data_dir).table("diagnoses"))


def patient_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join patient registrations to admissions and add the age in days, for debugging anomalous ages."""
    inputs = Inputs(spark, data_dir)
    stays_df = records.join_patient_admissions(
        inputs.table("patients"), inputs.table("admissions")
    )
    return stays_df.withColumn("age_days", age_in_days("dob", "admittime"))


def demographic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's gender and age in decades at every admission."""
    inputs = Inputs(spark, data_dir)
    return records.get_admission_demographics(
        inputs.table("patients"), inputs.table("admissions")
    )


def extract_catalog(
    spark: SparkSession, data_dir: str, inspect: str | None = None
) -> DataFrame:
    """List each extract file with its table name (derived from the path), header and data line count.

    The file at the path ``inspect`` (by default, the first path) is registered as a SQL view under its table name.
    """
    extracts_df = Inputs(spark, data_dir).table("extract_files")
    inspect_path = inspect or extracts_df.agg(F.min("file_path")).first()[0]
    if inspect_path:
        extracts.register_extract(extracts_df, inspect_path)
    return extracts.build_catalog(extracts_df)


def extract_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new extract files into the raw and quarantine tables, and return each line's ingestion status."""
    tables = extracts.ExtractTables(spark, output_dir or new_scratch_folder(spark))
    tables.load(Inputs(spark, data_dir).table("extract_files"))
    return tables.outcomes()


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw table for duplicates, missing values, unparseable dates, unmatched subjects and skew."""
    return input_quality.profile_tables(Inputs(spark, data_dir).clinical)
