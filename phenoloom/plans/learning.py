"""Jobs that fit phenotype models."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.learning import (
    balancing,
    reporting,
    self_training,
    subtypes,
    tuning,
    validation,
)
from phenoloom.learning.examples import TrainingData
from phenoloom.learning.fitting import fit_missing_models, fit_models
from phenoloom.learning.specs import PENALIZED, FitSpec
from phenoloom.operators.code_matching import (
    find_covered_codes,
    expand_cohorts,
    expand_dictionary,
)
from phenoloom.operators.cohorts import join_anchors
from phenoloom.operators.features import build_feature_table
from phenoloom.plans.inputs import DEFAULT_PHENOTYPE, Inputs
from phenoloom.sources.csv_files import STRICT_OPTIONS, write_clinical_csv
from phenoloom.sources.feature_text import to_feature_table
from phenoloom.sources.model_store import ModelStore
from phenoloom.sources.scratch import new_scratch_folder, scratch_scope, self_cleaning
from phenoloom.workflow import ReportJob, TunedJob


def phenotype_report_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main pipeline: load the four clinical tables from CSV, build the feature store and create the report."""
    inputs = Inputs(spark, data_dir)
    return _run_via_csv(
        inputs, ReportJob(inputs.dictionary, output_dir or new_scratch_folder(spark))
    )


def tuned_models_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Produce labels, a saved cross-validated model per phenotype, held-out predictions and a report from CSV files."""
    inputs = Inputs(spark, data_dir)
    return _run_via_csv(
        inputs, TunedJob(inputs.dictionary, output_dir or new_scratch_folder(spark))
    )


def learn_from_stored_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main pipeline on an external hospital's text feature store."""
    inputs = Inputs(spark, data_dir)
    job = ReportJob(inputs.dictionary, output_dir or new_scratch_folder(spark))
    with scratch_scope(spark):
        text_dir = new_scratch_folder(spark)
        inputs.table("feature_lines").select("line_text").write.text(text_dir)
        return job.from_text_store(text_dir, line_ending="\n")


def learn_phenotypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and report on all phenotype models directly from the Parquet tables."""
    inputs = Inputs(spark, data_dir)
    job = ReportJob(inputs.dictionary, output_dir or new_scratch_folder(spark))
    return job.from_features(inputs.features)


def learn_one_phenotype(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phenotype: str = DEFAULT_PHENOTYPE,
) -> DataFrame:
    """Train and report on the model for one phenotype, matched by exact name."""
    inputs = Inputs(spark, data_dir)
    job = ReportJob(
        inputs.dictionary, output_dir or new_scratch_folder(spark), phenotype
    )
    return job.from_features(inputs.features)


@self_cleaning
def learn_code_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on phenotypes with positives, expanding anchor code prefixes and ranges for labelling and censoring."""
    inputs = Inputs(spark, data_dir)
    covered_codes_df = find_covered_codes(inputs.events, inputs.dictionary)
    data = TrainingData.prepare(
        inputs.features, expand_dictionary(inputs.dictionary, covered_codes_df)
    )
    cohorts_df = expand_cohorts(
        inputs.events, covered_codes_df, join_anchors(data.features, inputs.dictionary)
    )
    return reporting.learn_report(
        data.relabelled(cohorts_df), report_untrained=True
    ).filter("positives > 0")


@self_cleaning
def fitted_weights(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Return all weights and the training loss of the model used in one phenotype's report."""
    data = _prepare_training_data(spark, data_dir, phenotype)
    return (
        fit_models(data, reporting.standard_fits(data))
        .table()
        .select("feature", "idx", "weight", "objective")
    )


def fit_and_save_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved model for every trainable phenotype, first fitting and saving any that are missing."""
    store = ModelStore(spark, output_dir or new_scratch_folder(spark))
    with scratch_scope(spark):
        data = _prepare_training_data(spark, data_dir)
        fit_missing_models(data, reporting.standard_fits(data), store)
        return store.load(data.trainable()).withColumn("idx", F.col("idx").cast("int"))


@self_cleaning
def regularized_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phenotype's regularized weights, fitted on all examples to convergence for reproducibility."""
    data = _prepare_training_data(spark, data_dir)
    fit_params = replace(PENALIZED, max_iter=1000, tol=1e-5)
    models = fit_models(
        data,
        [FitSpec(phenotype, fit_params) for phenotype in data.trainable(each_class=1)],
    )
    return models.table().select(
        "phenotype", "feature", "weight", "intercept", "objective"
    )


@self_cleaning
def influential_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each phenotype's predictors by importance, so that very rare terms do not dominate."""
    return reporting.influential_features(_prepare_training_data(spark, data_dir))


@self_cleaning
def cross_validate(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Run three-fold cross-validation over regularization strengths for one phenotype, and return per-fold results."""
    return tuning.search_penalties(
        _prepare_training_data(spark, data_dir, phenotype), phenotype
    )


@self_cleaning
def train_tuned(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Tune regularization for one phenotype, and return the best model's top predictors and held-out ROC AUC."""
    report_df = tuning.tuned_report(
        _prepare_training_data(spark, data_dir, phenotype), phenotype
    )
    return report_df.select(
        "rank", "kind", "feature", "value", "reg_param", "positives"
    )


@self_cleaning
def predict_probabilities(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Predict each patient's probability and class for one phenotype, using the best regularization strength."""
    return tuning.tuned_predictions(
        _prepare_training_data(spark, data_dir, phenotype), phenotype
    )


@self_cleaning
def weight_stability(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Repeat one phenotype's report on five train/test splits to separate stable predictors from noise."""
    return reporting.repeated_reports(
        _prepare_training_data(spark, data_dir, phenotype), phenotype
    )


@self_cleaning
def learn_class_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights so rare phenotypes get positive predictions, and return held-out results."""
    return balancing.evaluate_balanced_models(_prepare_training_data(spark, data_dir))


@self_cleaning
def out_of_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold probability for each patient and trainable phenotype."""
    return validation.predict_out_of_fold(_prepare_training_data(spark, data_dir))


@self_cleaning
def external_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well models trained on local records rank the external hospital's patients."""
    external_df = to_feature_table(
        Inputs(spark, data_dir).external_lines.filter("status = 'ok'")
    )
    return validation.validate_externally(
        _prepare_training_data(spark, data_dir), external_df
    )


@self_cleaning
def temporal_validation(
    spark: SparkSession, data_dir: str, trained_until: date = date(2024, 1, 1)
) -> DataFrame:
    """Evaluate how well models trained on records received before ``trained_until`` rank patients first seen later."""
    inputs = Inputs(spark, data_dir)
    train_tables, test_tables = inputs.clinical.split_at(trained_until)
    data = TrainingData.prepare(build_feature_table(train_tables), inputs.dictionary)
    return validation.validate_on_new_patients(data, build_feature_table(test_tables))


@self_cleaning
def held_out_anchor_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether models recover unlabelled cases by holding out each phenotype's most frequent anchor."""
    return validation.validate_withheld_anchor(_prepare_training_data(spark, data_dir))


@self_cleaning
def self_training_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine cohorts by self-training: add patients with high-confidence scores and refit until convergence."""
    return self_training.self_train(_prepare_training_data(spark, data_dir))


@self_cleaning
def phenotype_subtypes(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Cluster one cohort into three subtypes of patients with similar codes and drugs."""
    inputs = Inputs(spark, data_dir)
    return subtypes.find_subtypes(
        subtypes.build_cohort_vectors(inputs.terms, inputs.anchors_of(phenotype))
    )


def _run_via_csv(inputs: Inputs, job: ReportJob) -> DataFrame:
    """Run a job on a CSV export of the clinical tables, skipping the export if its feature store is complete."""
    with scratch_scope(inputs.spark):
        csv_dir = new_scratch_folder(inputs.spark)
        options = (
            STRICT_OPTIONS
            if job.feature_store().exists()
            else write_clinical_csv(inputs.clinical, csv_dir)
        )
        return job.from_csv(csv_dir, options=options)


def _prepare_training_data(
    spark: SparkSession, data_dir: str, phenotype: str | None = None
) -> TrainingData:
    inputs = Inputs(spark, data_dir)
    return TrainingData.prepare(inputs.features, inputs.anchors_of(phenotype))
