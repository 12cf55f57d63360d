"""Data quality profiling of the four raw tables, for review before a long run."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.dates import readable_date
from phenoloom.sources.tables import ClinicalTables, create_local_dataframe

# The source column for each table's features.
CHECKED_COLUMNS = {
    "patients": "dob",
    "admissions": "admittime",
    "diagnoses": "icd9_code",
    "prescriptions": "drug",
}


def profile_tables(tables: ClinicalTables) -> DataFrame:
    """Profile duplicates, skew, unmatched subjects and invalid values, returning one row per table.

    The tables are scanned once and aggregated together, first by distinct row and then by subject.
    """
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            table.withColumnRenamed(CHECKED_COLUMNS[name], "checked").withColumn(
                "table_name", F.lit(name)
            )
            for name, table in tables._asdict().items()
        ),
    )
    table_name = F.col("table_name")
    value = F.col("checked")
    is_date_column = table_name.isin("patients", "admissions")
    quality_checks = {
        "null_values": value.isNull(),
        "empty_values": value == "",
        "unreadable_dates": is_date_column
        & (value != "")
        & readable_date(value).isNull(),
    }
    subject_counts = (
        combined.groupBy(*combined.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("table_name", "subject_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count("*").alias("distinct_rows"),
            *(
                F.sum(F.when(condition, F.col("copies"))).alias(metric)
                for metric, condition in quality_checks.items()
            ),
        )
    )
    subject_tables = F.collect_list("table_name").over(Window.partitionBy("subject_id"))
    reference_table = F.when(table_name == "patients", "admissions").otherwise(
        "patients"
    )
    table_names = create_local_dataframe(
        combined.sparkSession,
        [(name,) for name in CHECKED_COLUMNS],
        "table_name string",
    )
    return (
        subject_counts.withColumn(
            "matched", F.array_contains(subject_tables, reference_table)
        )
        .unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeats"),
            F.count("subject_id").alias("subjects"),
            F.max("rows").alias("top_subject_rows"),
            F.sum(F.when(~F.col("matched"), F.col("rows"))).alias("unmatched_rows"),
            *(F.sum(metric).alias(metric) for metric in quality_checks),
        )
        .fillna(0)
    )
