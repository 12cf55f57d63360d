"""Test the learning jobs on sample tables: counts against reference SQL and model quality on held-out patients."""

import numpy as np
import pandas as pd
import pytest

from phenoloom.cli import get_available_jobs
from phenoloom.plans import cohorts_sql, examples_sql, features_sql, learning
from phenoloom.plans.inputs import DEFAULT_PHENOTYPE
from phenoloom.plans.inputs_sql import build_query
from tests.planted import compute_pairwise_auc
from tests.support import JobResults, run_sql

LEARNING_JOBS = [
    job for job in get_available_jobs().values() if job.__module__ == learning.__name__
]


@pytest.fixture(scope="module")
def result(spark, data_dirs):
    results = JobResults(spark, data_dirs["medium"], LEARNING_JOBS)
    return lambda job: results[job].to_pandas()


@pytest.fixture(scope="module")
def sql(data_dirs):
    return lambda query: run_sql(data_dirs["medium"], query).to_pandas()


@pytest.fixture(scope="module")
def features(sql):
    return sql(features_sql.MERGED_FEATURES)


@pytest.fixture(scope="module")
def labels(sql):
    """Return the default phenotype's training labels, indexed by patient ID."""
    return sql(examples_sql.TRAINING_SET).set_index("patient_id").label.sort_index()


@pytest.fixture(scope="module")
def class_sizes(sql):
    sizes = sql(examples_sql.TRAINING_SET_SIZES).set_index("phenotype").sort_index()
    return sizes.assign(
        smaller=np.minimum(
            sizes.positive_examples, sizes.examples - sizes.positive_examples
        )
    )


def compute_margins(features: pd.DataFrame, weights: pd.DataFrame) -> pd.Series:
    joined = features.merge(weights, on="feature")
    return (joined.value * joined.weight).groupby(joined.patient_id).sum()


def assert_well_formed(report: pd.DataFrame, positives: dict[str, int]) -> None:
    assert dict(zip(report.phenotype, report.positives, strict=True)) == positives
    for phenotype, rows in report.sort_values("rank").groupby("phenotype"):
        assert list(rows["rank"]) == list(range(1, len(rows) + 1))
        assert list(rows.kind) == (
            ["weight"] * 20 + ["auc"] if positives[phenotype] else ["empty"]
        )
        assert rows.value[rows.kind == "weight"].is_monotonic_decreasing


def fraction_enriched_in_positives(
    feature_names: pd.Series, features: pd.DataFrame, labels: pd.Series
) -> float:
    positive_rates = features.patient_id.map(labels).groupby(features.feature).mean()
    return (positive_rates[feature_names] > labels.mean()).mean()


@pytest.mark.parametrize(
    "job", [learning.phenotype_report_end_to_end, learning.learn_phenotypes]
)
def test_report_includes_all_phenotypes_and_excludes_anchors(
    result, sql, features, labels, job
):
    report = result(job)
    sizes = sql(cohorts_sql.COHORT_SIZES)
    assert_well_formed(report, dict(zip(sizes.phenotype, sizes.positives, strict=True)))
    assert report.merge(sql("SELECT phenotype, anchor AS feature FROM anchors")).empty
    top_features = report[
        (report.phenotype == DEFAULT_PHENOTYPE) & (report.kind == "weight")
    ].feature
    assert fraction_enriched_in_positives(top_features, features, labels) > 0.5


def test_single_phenotype_report_lists_top_weights(result, sql):
    report = result(learning.learn_one_phenotype)
    weights = result(learning.fitted_weights)
    assert_well_formed(report, {DEFAULT_PHENOTYPE: len(sql(cohorts_sql.ONE_COHORT))})
    assert list(report.sort_values("rank").value[:20]) == pytest.approx(
        list(weights.weight.nlargest(20))
    )


def test_restart_with_complete_feature_store_skips_csv_export(
    spark, data_dirs, tmp_path, monkeypatch
):
    features_job = get_available_jobs()["build_feature_store"]
    features_job(spark, data_dirs["awkward"], f"{tmp_path}/features")
    monkeypatch.delattr(learning, "write_clinical_csv")
    assert not learning.phenotype_report_end_to_end(
        spark, data_dirs["awkward"], str(tmp_path)
    ).isEmpty()


def test_every_phenotype_with_both_classes_is_tuned(result, sql, class_sizes):
    report = result(learning.tuned_models_end_to_end)
    sizes = sql(cohorts_sql.COHORT_SIZES)
    assert_well_formed(report, dict(zip(sizes.phenotype, sizes.positives, strict=True)))
    assert set(report.dropna(subset="reg_param").phenotype) == set(
        class_sizes.index[class_sizes.smaller > 0]
    )
    assert report.merge(sql("SELECT phenotype, anchor AS feature FROM anchors")).empty
    actual = report[report.phenotype == DEFAULT_PHENOTYPE].sort_values("rank")
    expected = result(learning.train_tuned).sort_values("rank")
    assert actual[["value", "reg_param"]].to_numpy() == pytest.approx(
        expected[["value", "reg_param"]].to_numpy()
    )


def test_large_cohorts_exceed_auc_thresholds(spark, data_dirs):
    # Per job: (filter selecting large cohorts, metric column, threshold the metric must exceed).
    quality_checks = {
        learning.phenotype_report_end_to_end: (
            "kind == 'auc' and positives >= 2000",
            "value",
            0.5,
        ),
        learning.learn_class_balanced: ("positives >= 1000", "auc", 0.62),
        learning.train_tuned: ("kind == 'auc'", "value", 0.75),
        learning.external_validation: ("external_positives >= 100", "auc", 0.75),
        learning.held_out_anchor_recovery: (
            "hidden >= 100 and positives >= 200",
            "auc",
            0.65,
        ),
    }
    results = JobResults(spark, data_dirs["large"], quality_checks)
    for job, (cohort_filter, metric_col, threshold) in quality_checks.items():
        assert (
            results[job].to_pandas().query(cohort_filter)[metric_col].min() > threshold
        ), job.__name__


def test_text_store_labels_are_derived_from_parsed_lines(result, sql):
    sizes = sql(
        build_query(
            """
        SELECT phenotype, count(DISTINCT patient_id) FROM anchors
        LEFT JOIN parsed_lines ON feature = anchor AND value IS NOT NULL GROUP BY ALL"""
        )
    )
    assert_well_formed(result(learning.learn_from_stored_features), dict(sizes.values))


def test_code_aware_models_exclude_codes_covered_by_anchors(result, sql):
    report = result(learning.learn_code_aware)
    assert_well_formed(
        report, sql(cohorts_sql.CODE_AWARE_COHORTS).phenotype.value_counts().to_dict()
    )
    assert report.merge(
        sql(build_query("SELECT phenotype, feature FROM covered"))
    ).empty


def test_saved_models_are_complete_and_exceed_training_auc_threshold(
    result, sql, features, labels
):
    saved = result(learning.fit_and_save_models)
    columns = ["phenotype", "feature", "idx"]
    assert sorted(saved[columns].values.tolist()) == sorted(
        sql(examples_sql.FEATURE_INDEX)[columns].values.tolist()
    )
    assert np.isfinite(saved.weight).all()
    scores = compute_margins(features, saved[saved.phenotype == DEFAULT_PHENOTYPE])
    assert (
        compute_pairwise_auc(scores[labels.index].to_numpy(), labels.to_numpy()) > 0.7
    )


def test_regularized_models_report_correct_objective_and_converge(
    result, features, labels, class_sizes
):
    fitted = result(learning.regularized_weights)
    assert set(fitted.phenotype) == set(class_sizes.index[class_sizes.smaller > 0])

    model = fitted[fitted.phenotype == DEFAULT_PHENOTYPE].set_index("feature")
    train = features[features.feature.isin(model.index)]
    margin = compute_margins(train, model) + model.intercept.iloc[0]
    n = len(labels)
    variance = (
        (train.value**2).groupby(train.feature).sum()
        - train.groupby("feature").value.sum() ** 2 / n
    ) / (n - 1)
    objective = (
        np.logaddexp(0, (1 - 2 * labels) * margin).mean()
        + 0.05 * (model.weight**2 * variance).sum()
    )
    assert model.objective.iloc[0] == pytest.approx(objective, rel=1e-9)

    residuals = train.patient_id.map(1 / (1 + np.exp(-margin)) - labels)
    gradient = (residuals * train.value).groupby(
        train.feature
    ).sum() / n + 0.1 * variance * model.weight
    # The penalty makes the objective strongly convex, so this bounds the optimality gap with respect to the weights.
    assert (gradient**2 / variance).sum() / 0.2 < 1e-6 * objective


def test_influential_features_have_enough_support_and_are_enriched_in_positives(
    result, features, labels
):
    ranked = result(learning.influential_features)
    top_features = ranked[ranked.phenotype == DEFAULT_PHENOTYPE].sort_values("rank")
    assert len(top_features) == 20 and top_features.influence.is_monotonic_decreasing
    assert top_features.patients.median() >= 5
    assert fraction_enriched_in_positives(top_features.feature, features, labels) == 1


def test_tuning_jobs_agree_and_generalize(result, labels):
    cv_results = result(learning.cross_validate)
    report = result(learning.train_tuned).sort_values("rank")
    selected = cv_results[cv_results.chosen]
    assert len(selected) == 3 and selected.mean_auc.min() > 0.7
    assert set(report.reg_param) == set(selected.reg_param)

    predictions = (
        result(learning.predict_probabilities).set_index("patient_id").sort_index()
    )
    test_rows = predictions[predictions.held_out]
    train_rows = predictions[~predictions.held_out]
    assert predictions.label.equals(labels)
    assert (predictions.prediction == (predictions.probability > 0.5)).all()
    assert selected.examples.sum() == len(train_rows)
    assert train_rows.probability.mean() == pytest.approx(
        train_rows.label.mean(), abs=1e-3
    )
    auc = compute_pairwise_auc(
        test_rows.probability.to_numpy(), test_rows.label.to_numpy()
    )
    assert report.value.iloc[20] == pytest.approx(auc) and auc > 0.65


def test_weight_stability_uses_distinct_splits_and_counts_runs_per_feature(
    result, features, labels
):
    runs = result(learning.weight_stability)
    assert runs.groupby("run_no").feature.nunique().to_dict() == dict.fromkeys(
        range(1, 6), 20
    )
    assert (runs.runs_listed == runs.groupby("feature").run_no.transform("size")).all()
    assert runs.auc.nunique() == 5
    assert fraction_enriched_in_positives(runs.feature, features, labels) > 0.5


def test_balanced_models_evaluate_on_ten_percent_of_each_class(result, class_sizes):
    outcomes = result(learning.learn_class_balanced).set_index("phenotype").sort_index()
    assert outcomes.positives.equals(
        class_sizes.positive_examples[class_sizes.smaller >= 10]
    )
    assert (outcomes.tp + outcomes.fn).equals(outcomes.positives // 10)
    assert (outcomes.tn + outcomes.fp).equals(outcomes.negatives // 10)


def test_out_of_fold_probabilities_cover_all_examples_and_exceed_auc_threshold(
    result, class_sizes
):
    scored = result(learning.out_of_fold_probabilities)
    assert (
        scored.groupby("phenotype")
        .size()
        .equals(class_sizes.examples[class_sizes.smaller >= 30])
    )
    assert scored.groupby("patient_id").fold.nunique().max() == 1
    for _, rows in scored.groupby("phenotype"):
        assert (
            rows.label.sum() < 200
            or compute_pairwise_auc(rows.probability.to_numpy(), rows.label.to_numpy())
            > 0.7
        )


def test_models_generalize_to_external_hospital_and_withheld_anchors(
    result, class_sizes
):
    external = result(learning.external_validation)
    recovery = result(learning.held_out_anchor_recovery)
    assert set(external.phenotype) == set(class_sizes.index[class_sizes.smaller >= 30])
    assert external.auc[external.external_positives >= 40].min() > 0.7
    assert (recovery.positives + recovery.hidden).equals(
        recovery.phenotype.map(class_sizes.positive_examples)
    )
    assert recovery.auc[recovery.positives >= 100].min() > 0.65


def test_models_generalize_to_temporal_holdout(result):
    report = result(learning.temporal_validation)
    assert report.auc[report.later_positives >= 20].min() > 0.65


def test_self_training_retains_all_anchor_positive_patients(result, sql):
    members = result(learning.self_training_relabel)
    anchored = members[members.added_in_pass == 0][["phenotype", "patient_id"]]
    assert sorted(anchored.values.tolist()) == sorted(
        sql(build_query("SELECT * FROM members")).values.tolist()
    )
    assert not members.duplicated(["phenotype", "patient_id"]).any()


def test_subtype_clustering_converges(result, sql):
    assignments = (
        result(learning.phenotype_subtypes).set_index("patient_id").sort_index()
    )
    terms = sql(examples_sql.CENSORED_FEATURES).merge(sql(cohorts_sql.ONE_COHORT))
    terms = terms[~terms.feature.isin(["Age", "Sex"])]
    term_matrix = pd.crosstab(terms.patient_id, terms.feature)
    x = term_matrix.div(np.sqrt(term_matrix.sum(axis=1)), axis=0)
    distances = np.column_stack(
        [((x - x[assignments.subtype == k].mean()) ** 2).sum(axis=1) for k in range(3)]
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(x)), assignments.subtype]
    )
    assert (distances.argmin(axis=1) == assignments.subtype).mean() >= 0.98
