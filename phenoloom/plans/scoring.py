"""Jobs that score local patients with saved models and evaluate the results. Each model's own anchors are masked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.learning.recalibration import fit_recalibration, apply_recalibration
from phenoloom.operators import detection, metrics, scoring
from phenoloom.operators.report import build_report, strongest_weights
from phenoloom.plans.inputs import Inputs
from phenoloom.rescoring import RescoringJob
from phenoloom.sources.exports import report_lines_path, write_report
from phenoloom.sources.feature_text import read_text_lines
from phenoloom.sources.scratch import materialize, new_scratch_folder, scratch_scope
from phenoloom.sources.versions import publish


def top_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-weighted features of each saved model."""
    ranked_weights = strongest_weights(
        Inputs(spark, data_dir).table("imported_weights")
    )
    return ranked_weights.select("phenotype", "rank", "idx", "feature", "weight")


def predict_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Overwrite the predictions table with the prediction and anchor label for each model and patient.

    Uses the models that ``fit_and_save_models`` wrote to ``models_dir`` if given, otherwise the imported models.
    """
    predictions = scoring.with_predictions(
        Inputs(spark, data_dir, models_dir).saved_scores
    )
    output_df = predictions.select(
        "phenotype", "patient_id", "label", "margin", "probability", "prediction"
    )
    return publish(output_df, output_dir or new_scratch_folder(spark))


def delivery_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Update stored features and predictions from delivered files, and return the label and prediction changes."""
    inputs = Inputs(spark, data_dir, models_dir)
    job = RescoringJob(
        spark,
        output_dir or new_scratch_folder(spark),
        inputs.clinical,
        inputs.saved_models,
    )
    return job.apply(inputs.table("extract_files"))


def recalibrate_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Fit and save a slope and intercept for each model's margins, and write the recalibrated probabilities."""
    inputs = Inputs(spark, data_dir, models_dir)
    output_path = output_dir or new_scratch_folder(spark)
    with scratch_scope(spark):
        scores = materialize(
            inputs.saved_scores.select("phenotype", "patient_id", "label", "margin")
        )
        coefficients = publish(
            _fill_missing_models(inputs, fit_recalibration(scores)),
            f"{output_path}/recalibration",
        )
        publish(
            apply_recalibration(scores, coefficients), f"{output_path}/probabilities"
        )
    return coefficients


def early_detection_times(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Compute when each model would first have flagged each patient, and the lead time to their first anchor."""
    inputs = Inputs(spark, data_dir, models_dir)
    return detection.compute_detection_times(
        inputs.events, inputs.people, inputs.saved_models
    )


def auc_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and the ROC AUC of its binary predictions."""
    inputs = Inputs(spark, data_dir)
    return _fill_missing_models(inputs, metrics.compute_hard_auc(inputs.saved_scores))


def auc_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model's margins, which measures how well it ranks patients."""
    inputs = Inputs(spark, data_dir)
    return _fill_missing_models(inputs, metrics.compute_roc_auc(inputs.saved_scores))


def auc_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC and its standard error, which shows when a cohort is too small to be reliable."""
    return metrics.compute_auc_with_standard_error(Inputs(spark, data_dir).saved_scores)


def approx_auc_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a fixed-size summary of each model's margins, and estimate the ROC AUC from it to within 0.002."""
    inputs = Inputs(spark, data_dir)
    summary = publish(
        metrics.summarize_scores(inputs.saved_scores),
        output_dir or new_scratch_folder(spark),
    )
    return _fill_missing_models(inputs, metrics.estimate_auc_from_summary(summary))


def _fill_missing_models(inputs: Inputs, metrics_df: DataFrame) -> DataFrame:
    """Add a row with zero counts for each saved model missing from ``metrics_df``, e.g. one with no patients."""
    count_cols = [name for name, dtype in metrics_df.dtypes if dtype == "bigint"]
    return (
        inputs.saved_models.heads()
        .select("phenotype")
        .join(metrics_df, "phenotype", "left")
        .fillna(0, count_cols)
    )


def imported_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standard report for the saved models without retraining them."""
    inputs = Inputs(spark, data_dir)
    metrics_df = _fill_missing_models(
        inputs, metrics.compute_hard_auc(inputs.saved_scores)
    )
    outcomes = metrics_df.withColumn("positives", F.expr("tp + fn")).withColumn(
        "has_model", F.col("positives") > 0
    )
    report = build_report(inputs.saved_models.visible_weights(), outcomes).drop(
        "positives"
    )
    return write_report(report, f"{output_dir or new_scratch_folder(spark)}/report")


def imported_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the imported model report and return the lines of its text file."""
    output_path = output_dir or new_scratch_folder(spark)
    imported_model_report(spark, data_dir, output_path)
    return read_text_lines(spark, report_lines_path(spark, f"{output_path}/report"))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves for threshold selection."""
    return metrics.compute_threshold_curve(Inputs(spark, data_dir).saved_scores)


def screening_cutoffs(
    spark: SparkSession, data_dir: str, min_ppv: float = 0.5
) -> DataFrame:
    """Select the threshold that maximizes each model's sensitivity subject to a PPV of at least ``min_ppv``.

    A model that never reaches ``min_ppv`` flags no patients and has a null ``threshold``.
    """
    return _fill_missing_models(
        Inputs(spark, data_dir),
        metrics.select_best_cutoffs(threshold_curve(spark, data_dir), min_ppv),
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed anchor-positive rate in ten bins."""
    return metrics.compute_calibration(Inputs(spark, data_dir).saved_scores)


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's sensitivity and specificity by sex and age decade, to show where it underperforms."""
    inputs = Inputs(spark, data_dir)
    scores = inputs.saved_scores.join(inputs.people, "patient_id", "left")
    return metrics.compute_error_rates(scores, ["phenotype", "sex", "age"])


def hidden_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's likely missed cases: the 100 highest-scoring patients without an anchor."""
    return scoring.find_likely_missed_cases(Inputs(spark, data_dir).saved_scores)


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each positive prediction."""
    inputs = Inputs(spark, data_dir)
    return scoring.explain_positives(inputs.scored_features, inputs.saved_models)


def anchor_corrected_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true prevalence of each phenotype, correcting for cases with no recorded anchor."""
    return metrics.estimate_corrected_prevalence(Inputs(spark, data_dir).saved_scores)
