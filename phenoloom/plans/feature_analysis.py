"""Jobs that profile features and analyze their co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators import associations, feature_audit, redundancy
from phenoloom.operators.features import AGE, SEX, get_patient_terms
from phenoloom.operators.records import to_code_events
from phenoloom.plans.inputs import Inputs
from phenoloom.sources.scratch import materialize, self_cleaning


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's support, mean, standard deviation and range, for scaling and rare-feature detection."""
    return feature_audit.compute_occurrence_statistics(
        Inputs(spark, data_dir).occurrences
    )


@self_cleaning
def feature_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and drugs that differ only by dots or spaces, along with their most common spelling."""
    return feature_audit.find_spelling_variants(Inputs(spark, data_dir).terms)


@self_cleaning
def identical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes and drugs that have identical patient sets and are therefore perfectly collinear."""
    return redundancy.find_identical_terms(materialize(Inputs(spark, data_dir).terms))


@self_cleaning
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare code and drug prevalence at the local and external hospitals, as a check before model transfer."""
    inputs = Inputs(spark, data_dir)
    external_df = inputs.external_lines.filter(
        (F.col("value") > 0) & ~F.col("feature").isin(AGE, SEX)
    )
    return feature_audit.compute_drift(inputs.events, external_df)


@self_cleaning
def code_drug_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code-drug pairs that co-occur in at least five patients, to suggest candidate drug anchors."""
    return associations.find_code_drug_pairs(Inputs(spark, data_dir).events)


@self_cleaning
def correlated_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated terms, such as order sets, whose weights should be interpreted together."""
    return redundancy.find_correlated_groups(materialize(Inputs(spark, data_dir).terms))


@self_cleaning
def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of diagnosis codes, to suggest phenotypes missing from the dictionary."""
    return associations.find_frequent_itemsets(
        get_patient_terms(to_code_events(Inputs(spark, data_dir).table("diagnoses")))
    )
