"""Jobs that label patients from their anchors and compute cohort statistics."""

from pyspark.sql import DataFrame, SparkSession

from phenoloom.functions.lines import format_tuple_line
from phenoloom.operators import code_matching, cohorts, matching, record_sizes, timeline
from phenoloom.operators.dictionary import collect_phenotype_names
from phenoloom.operators.report import empty_rows
from phenoloom.plans.inputs import DEFAULT_PHENOTYPE, Inputs
from phenoloom.sources.exports import write_labels
from phenoloom.sources.scratch import materialize, new_scratch_folder
from phenoloom.sources.versions import publish


def anchor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that match an anchor, along with the anchor's phenotype."""
    inputs = Inputs(spark, data_dir)
    anchor_matches = cohorts.join_anchors(inputs.occurrences, inputs.dictionary)
    return anchor_matches.select(
        "phenotype", "patient_id", "feature", "value"
    ).distinct()


def anchor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phenotype's positive patients and their ``matched`` anchors."""
    inputs = Inputs(spark, data_dir)
    return cohorts.collect_matched_anchors(inputs.events, inputs.dictionary)


def one_cohort(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Return the positive patients for one phenotype, matched by exact name."""
    inputs = Inputs(spark, data_dir)
    return cohorts.build_cohorts(inputs.events, inputs.anchors_of(phenotype))


def code_aware_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cohorts by resolving dotted codes, categories and ranges, and flag patients who also match exactly."""
    inputs = Inputs(spark, data_dir)
    covered_codes = code_matching.find_covered_codes(inputs.events, inputs.dictionary)
    exact_matches = cohorts.join_anchors(inputs.events, inputs.dictionary)
    return code_matching.expand_cohorts(inputs.events, covered_codes, exact_matches)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phenotype's positive count and prevalence, and flag empty cohorts."""
    inputs = Inputs(spark, data_dir)
    return cohorts.compute_prevalence(inputs.occurrences, inputs.dictionary)


def untrainable_phenotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows for phenotypes with no positive patients, without training any models."""
    inputs = Inputs(spark, data_dir)
    sizes = cohorts.positive_counts(
        cohorts.build_cohorts(inputs.occurrences, inputs.dictionary), inputs.dictionary
    )
    return empty_rows(sizes.filter("positives = 0").select("phenotype"))


def patient_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 0/1 label for every patient and phenotype."""
    inputs = Inputs(spark, data_dir)
    patients = materialize(
        cohorts.phenotypes_for_all_patients(inputs.occurrences, inputs.dictionary)
    )
    return cohorts.labels(patients, inputs.dictionary)


def label_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``(patient,label)`` lines to one directory per phenotype, and return them."""
    labels = patient_labels(spark, data_dir)
    write_labels(
        labels,
        collect_phenotype_names(Inputs(spark, data_dir).dictionary),
        output_dir or new_scratch_folder(spark),
    )
    return labels.withColumn("line_text", format_tuple_line("patient_id", "label"))


def admission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hospital admission using the anchors recorded for it."""
    inputs = Inputs(spark, data_dir)
    return cohorts.label_stays(
        inputs.table("admissions"), inputs.events, inputs.dictionary
    )


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cohort overlap to identify comorbidity and redundant dictionary entries."""
    inputs = Inputs(spark, data_dir)
    return cohorts.compute_overlap(inputs.events, inputs.dictionary)


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phenotype's prevalence by sex and age decade."""
    inputs = Inputs(spark, data_dir)
    anchor_events = cohorts.join_anchors(inputs.events, inputs.dictionary)
    return cohorts.compute_prevalence_by_group(
        anchor_events, inputs.dictionary, inputs.people
    )


def matched_controls(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Match each case to a random control of the same sex and age decade who has none of the phenotype's anchors."""
    inputs = Inputs(spark, data_dir)
    return matching.match_controls(
        cohorts.join_anchors(inputs.events, inputs.dictionary), inputs.people, seed
    )


def cohort_monthly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each phenotype's patients by the month of their first anchor."""
    inputs = Inputs(spark, data_dir)
    return timeline.compute_monthly_incidence(inputs.events, inputs.dictionary)


def features_before_first_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return terms charted before each positive patient's first anchor, to avoid leaking treatment into models."""
    inputs = Inputs(spark, data_dir)
    return timeline.get_terms_before_onset(inputs.events, inputs.dictionary)


def approx_cohort_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per cohort and year, and estimate yearly and overall sizes from the sketches."""
    inputs = Inputs(spark, data_dir)
    sketches = timeline.build_yearly_sketches(inputs.events, inputs.dictionary)
    return timeline.estimate_counts_from_sketches(
        publish(sketches, output_dir or new_scratch_folder(spark))
    )


def record_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term count percentiles for positive and negative patients, excluding anchors."""
    inputs = Inputs(spark, data_dir)
    return record_sizes.compute_size_percentiles(inputs.terms, inputs.dictionary)
