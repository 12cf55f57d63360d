"""Jobs that build, store, export and import the feature table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators.features import (
    AGE,
    SEX,
    build_demographic_features,
    build_feature_table,
    build_features_by_source,
    build_term_features,
)
from phenoloom.operators.records import to_code_events, to_drug_events
from phenoloom.plans.inputs import Inputs
from phenoloom.sources import feature_text
from phenoloom.sources.feature_store import FeatureStore
from phenoloom.sources.scratch import new_scratch_folder


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indicator feature (value 1) for each distinct patient and diagnosis code."""
    return build_term_features(
        to_code_events(Inputs(spark, data_dir).table("diagnoses"))
    )


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indicator feature (value 1) for each distinct patient and drug."""
    return build_term_features(
        to_drug_events(Inputs(spark, data_dir).table("prescriptions"))
    )


def age_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's maximum age at admission, in decades."""
    return build_demographic_features(Inputs(spark, data_dir).people).filter(
        F.col("feature") == AGE
    )


def sex_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each admitted patient's sex as 1 or 0, returning both values if their registrations conflict."""
    return build_demographic_features(
        Inputs(spark, data_dir).people, every_sex=True
    ).filter(F.col("feature") == SEX)


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of diagnosis, medication, age and sex features, as written to the feature store."""
    return build_features_by_source(Inputs(spark, data_dir).clinical)


def build_feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature store unless a complete one already exists, and return its rows."""
    store = FeatureStore(spark, output_dir or new_scratch_folder(spark))
    store.ensure(lambda: all_features(spark, data_dir))
    return store.rows()


def stored_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reopen the feature store as a later run would, and return the model input: one value per patient and feature."""
    path = output_dir or new_scratch_folder(spark)
    build_feature_store(spark, data_dir, path)
    return FeatureStore(spark, path).read()


def feature_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_since: date = date(2024, 7, 1),
) -> DataFrame:
    """Upsert records received since ``new_since`` into a store of earlier records, and return the merge results."""
    historical_tables, incremental_tables = Inputs(spark, data_dir).clinical.split_at(
        new_since
    )
    store = FeatureStore(spark, output_dir or new_scratch_folder(spark))
    store.ensure(lambda: build_feature_table(historical_tables))
    return store.merge(build_feature_table(incremental_tables))


def feature_text_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the features as text, and return the lines read back plus any rows flagged as ``rejected``."""
    features_df = Inputs(spark, data_dir).features
    export = feature_text.write_feature_text(
        features_df, output_dir or new_scratch_folder(spark), single_file
    )
    written_df = feature_text.parse_feature_lines(
        feature_text.read_text_lines(spark, export.lines_path)
    )
    combined_df = written_df.unionByName(export.rejected, allowMissingColumns=True)
    return combined_df.select(
        "patient_id", "feature", F.isnull("line_text").alias("rejected"), "line_text"
    )


def exported_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the features as text, and parse them back into a feature table as a downstream consumer would."""
    export = feature_text.write_feature_text(
        Inputs(spark, data_dir).features, output_dir or new_scratch_folder(spark)
    )
    parsed_df = feature_text.parse_feature_lines(
        feature_text.read_text_lines(spark, export.lines_path)
    )
    return parsed_df.select("patient_id", "feature", "value")


def feature_store_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every line of an external hospital's text feature store, and quarantine those with non-numeric values."""
    parsed_df = Inputs(spark, data_dir).external_lines
    feature_text.quarantine_bad_values(
        parsed_df, output_dir or new_scratch_folder(spark)
    )
    return parsed_df.drop("line_text")


def short_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external feature store lines with fewer than three fields, along with their placeholder values."""
    return (
        Inputs(spark, data_dir).external_lines.filter("status = 'short'").drop("status")
    )
