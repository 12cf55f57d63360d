"""Map each job that can be expressed in SQL to its reference query."""

from phenoloom.plans import (
    anchors,
    anchors_sql,
    cohorts,
    cohorts_sql,
    examples,
    examples_sql,
    feature_analysis,
    feature_analysis_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL_BY_JOB = {
    ingest.load_clinical_tables: ingest_sql.CLINICAL_RECORDS,
    ingest.drug_orders_by_sql: ingest_sql.ORDERS_PER_DRUG,
    ingest.recorded_codes_by_sql: ingest_sql.RECORDS_PER_CODE,
    ingest.medication_records: ingest_sql.MEDICATION_RECORDS,
    ingest.diagnosis_records: ingest_sql.DIAGNOSIS_RECORDS,
    ingest.demographic_records: ingest_sql.DEMOGRAPHIC_RECORDS,
    ingest.patient_stays: ingest_sql.PATIENT_STAYS,
    ingest.extract_catalog: ingest_sql.EXTRACT_CATALOG,
    ingest.extract_ingest: ingest_sql.EXTRACT_LINE_OUTCOMES,
    ingest.input_quality_profile: ingest_sql.INPUT_PROFILE,
    features.diagnosis_features: features_sql.DIAGNOSIS_FEATURES,
    features.medication_features: features_sql.MEDICATION_FEATURES,
    features.age_feature: features_sql.AGE_FEATURES,
    features.sex_feature: features_sql.SEX_FEATURES,
    features.all_features: features_sql.FEATURES_BY_SOURCE,
    features.build_feature_store: features_sql.FEATURES_BY_SOURCE,
    features.stored_features: features_sql.MERGED_FEATURES,
    features.feature_store_upsert: features_sql.UPSERTED_FEATURES,
    features.feature_text_export: features_sql.EXPORTED_LINES,
    features.exported_features: features_sql.EXPORTED_FEATURES,
    features.feature_store_read: features_sql.PARSED_LINES,
    features.short_feature_lines: features_sql.SHORT_LINES,
    feature_analysis.feature_statistics: feature_analysis_sql.FEATURE_STATISTICS,
    feature_analysis.feature_spelling_variants: feature_analysis_sql.SPELLING_VARIANTS,
    feature_analysis.identical_features: feature_analysis_sql.IDENTICAL_FEATURES,
    feature_analysis.feature_drift: feature_analysis_sql.FEATURE_DRIFT,
    feature_analysis.code_drug_associations: feature_analysis_sql.CODE_DRUG_ASSOCIATIONS,
    feature_analysis.correlated_feature_groups: feature_analysis_sql.CORRELATED_GROUPS,
    feature_analysis.frequent_code_sets: feature_analysis_sql.FREQUENT_CODE_SETS,
    anchors.dictionary_usage: anchors_sql.DICTIONARY_USAGE,
    anchors.anchor_dictionary_check: anchors_sql.DICTIONARY_FLAGS,
    anchors.dictionary_edit_relabel: anchors_sql.COHORT_MOVEMENTS,
    anchors.anchor_coverage: anchors_sql.ANCHOR_COVERAGE,
    anchors.anchor_leakage_audit: anchors_sql.LEAKING_CODES,
    anchors.anchor_candidates: anchors_sql.ANCHOR_CANDIDATES,
    anchors.anchor_expansion: anchors_sql.ANCHOR_EXPANSION,
    anchors.minimal_anchor_sets: anchors_sql.GREEDY_ANCHOR_COVER,
    cohorts.anchor_rows: cohorts_sql.ANCHOR_ROWS,
    cohorts.anchor_cohorts: cohorts_sql.MATCHED_ANCHORS,
    cohorts.one_cohort: cohorts_sql.ONE_COHORT,
    cohorts.code_aware_cohorts: cohorts_sql.CODE_AWARE_COHORTS,
    cohorts.cohort_sizes: cohorts_sql.COHORT_SIZES,
    cohorts.untrainable_phenotypes: cohorts_sql.UNTRAINABLE_PHENOTYPES,
    cohorts.patient_labels: cohorts_sql.PATIENT_LABELS,
    cohorts.label_export: cohorts_sql.LABEL_LINES,
    cohorts.admission_labels: cohorts_sql.STAY_LABELS,
    cohorts.cohort_overlap: cohorts_sql.COHORT_OVERLAP,
    cohorts.cohort_demographics: cohorts_sql.PREVALENCE_BY_GROUP,
    cohorts.cohort_monthly_incidence: cohorts_sql.MONTHLY_INCIDENCE,
    cohorts.features_before_first_anchor: cohorts_sql.TERMS_BEFORE_ONSET,
    cohorts.record_size_quantiles: cohorts_sql.RECORD_SIZE_PERCENTILES,
    examples.censored_features: examples_sql.CENSORED_FEATURES,
    examples.censored_vocabulary: examples_sql.CENSORED_VOCABULARY,
    examples.feature_index: examples_sql.FEATURE_INDEX,
    examples.indexed_features: examples_sql.INDEXED_FEATURES,
    examples.patient_feature_lists: examples_sql.PATIENT_FEATURE_LISTS,
    examples.training_set: examples_sql.TRAINING_SET,
    examples.training_sets_all_phenotypes: examples_sql.TRAINING_SET_SIZES,
    examples.train_test_split: examples_sql.PATIENT_SPLIT,
    examples.example_row_ids: examples_sql.EXAMPLE_SPLIT,
    scoring.top_weights: scoring_sql.TOP_WEIGHTS,
    scoring.predict_labels: scoring_sql.PREDICTIONS,
    scoring.early_detection_times: scoring_sql.DETECTION_TIMES,
    scoring.auc_hard: scoring_sql.HARD_AUC,
    scoring.auc_scores: scoring_sql.SCORE_AUC,
    scoring.auc_standard_errors: scoring_sql.AUC_STANDARD_ERRORS,
    scoring.imported_model_report: scoring_sql.MODEL_REPORT,
    scoring.threshold_curve: scoring_sql.THRESHOLD_CURVE,
    scoring.screening_cutoffs: scoring_sql.SCREENING_CUTOFFS,
    scoring.calibration_bins: scoring_sql.CALIBRATION_BINS,
    scoring.subgroup_performance: scoring_sql.SUBGROUP_PERFORMANCE,
    scoring.hidden_cases: scoring_sql.LIKELY_MISSED_CASES,
    scoring.prediction_explanations: scoring_sql.PREDICTION_EXPLANATIONS,
    scoring.anchor_corrected_prevalence: scoring_sql.CORRECTED_PREVALENCE,
    streams.stream_feature_store: streams_sql.TERM_FEATURES,
    streams.stream_demographic_features: streams_sql.DEMOGRAPHIC_FEATURES,
    streams.stream_cohort_entries: streams_sql.COHORT_REGISTRY,
    streams.stream_weekly_anchor_counts: streams_sql.WEEKLY_ANCHOR_COUNTS,
    streams.stream_anchors_on_admission: streams_sql.ANCHORS_ON_ADMISSION,
    streams.stream_patient_scores: streams_sql.FLAGGED_PATIENTS,
}
