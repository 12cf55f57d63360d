"""Test fitted models against an exact dense reference solution."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from phenoloom.learning import balancing, self_training, sizing, subtypes, validation
from phenoloom.learning.examples import ClassCounts, TrainingData
from phenoloom.learning.fitting import fit_missing_models, fit_models
from phenoloom.learning.line_search import Trial, find_wolfe_step
from phenoloom.learning.specs import PENALIZED, UNPENALIZED, FitSpec
from phenoloom.operators.scoring import score, load_stored_models
from phenoloom.sources.files import to_folder_name
from phenoloom.sources.model_store import ModelStore
from tests.planted import (
    ANCHORS,
    build_dense_examples,
    draw,
    to_feature_rows,
    fit_newton,
    compute_pairwise_auc,
    generate_synthetic_records,
)
from tests.support import to_sorted_rows

FEATURES_SCHEMA = "patient_id string, feature string, value double"
RECORDS = generate_synthetic_records(700, seed=1)
LUNG_EXAMPLES = build_dense_examples(RECORDS, ANCHORS["Lung"])


@pytest.fixture(scope="module")
def prepare(table):
    def prepare_training_data(records, anchors=ANCHORS, **options):
        anchor_rows = [(name, anchor) for name in anchors for anchor in anchors[name]]
        anchors_df = table("phenotype string, anchor string", anchor_rows)
        return TrainingData.prepare(
            table(FEATURES_SCHEMA, to_feature_rows(records)), anchors_df, **options
        )

    return prepare_training_data


@pytest.fixture(scope="module")
def data(prepare):
    return prepare(RECORDS)


def collect_weights(fitted):
    return dict(fitted.weights.select("feature", "weight").collect())


def map_weights_to_features(weights):
    return dict(zip(LUNG_EXAMPLES.names, weights, strict=True))


def test_anchor_only_patient_is_positive_but_excluded_from_examples(data):
    positives = int(LUNG_EXAMPLES.y.sum())
    assert data.counts["Lung"] == ClassCounts(
        positives + 1, positives, len(LUNG_EXAMPLES.y) - positives
    )
    assert data.counts["Nobody"] == ClassCounts(0, 0, len(RECORDS))
    assert data.trainable() == ["Lung", "Mood"]


def test_penalized_fit_converges_to_exact_solution(data):
    fitted = fit_models(data, [FitSpec("Lung", PENALIZED)])
    exact = fit_newton(LUNG_EXAMPLES.x, LUNG_EXAMPLES.y)
    assert collect_weights(fitted) == pytest.approx(
        map_weights_to_features(exact.weights), abs=1e-3
    )
    assert fitted.models[0].intercept == pytest.approx(exact.intercept, abs=1e-3)
    assert fitted.models[0].objective == pytest.approx(exact.objective, rel=1e-6)


def test_fit_matches_exact_solution_when_vocabulary_is_too_large_to_broadcast(prepare):
    wide_data = prepare(RECORDS, max_dense_weights=10)
    assert not wide_data.has_vectors
    spec = FitSpec(
        "Lung",
        replace(PENALIZED, reg_param=1.0, tol=2e-3),
        row_weight=1.0 + F.col("label"),
    )
    fitted = fit_models(wide_data, [spec])
    exact = fit_newton(
        LUNG_EXAMPLES.x, LUNG_EXAMPLES.y, 1.0, row_weights=1.0 + LUNG_EXAMPLES.y
    )
    assert collect_weights(fitted) == pytest.approx(
        map_weights_to_features(exact.weights), abs=5e-3
    )
    assert fitted.models[0].intercept == pytest.approx(exact.intercept, abs=1e-2)
    assert fitted.models[0].objective == pytest.approx(exact.objective, rel=1e-5)


@pytest.mark.parametrize(
    "settings", [UNPENALIZED, PENALIZED], ids=["unpenalized", "penalized"]
)
def test_both_solvers_take_the_same_steps(data, prepare, request, settings):
    spec = FitSpec("Lung", replace(settings, max_iter=4))
    expected = fit_models(data, [spec])
    if settings.fit_intercept:
        request.getfixturevalue("nothing_is_small")
    wide_data = prepare(RECORDS, max_dense_weights=10)
    fitted = fit_models(wide_data, [spec])
    assert collect_weights(fitted) == pytest.approx(collect_weights(expected), abs=1e-9)
    assert fitted.models[0][1:] == pytest.approx(expected.models[0][1:], abs=1e-9)
    assert to_sorted_rows(wide_data.scores(fitted)) == to_sorted_rows(
        data.scores(expected)
    )


@pytest.mark.parametrize("first_length", [0.05, 1.0, 500.0])
def test_line_search_finds_wolfe_step_from_small_or_large_initial_step(first_length):
    step = find_wolfe_step(
        lambda length: Trial(length, (length - 3) ** 2, 2 * (length - 3)), first_length
    )
    assert 0.3 <= step.length <= 5.7
    assert (
        find_wolfe_step(lambda length: Trial(length, -length, -1.0), first_length)
        is None
    )


def test_extreme_feature_scale_rescales_weight_and_preserves_scores(data, prepare):
    scaled = {
        name: record | {"cough": 1e200} if "cough" in record else record
        for name, record in RECORDS.items()
    }
    scaled_data = prepare(scaled)
    specs = [FitSpec("Lung", PENALIZED)]
    baseline = fit_models(data, specs)
    fitted = fit_models(scaled_data, specs)
    assert collect_weights(fitted)["cough"] * 1e200 == pytest.approx(
        collect_weights(baseline)["cough"]
    )
    assert to_sorted_rows(scaled_data.scores(fitted)) == to_sorted_rows(
        data.scores(baseline)
    )


def test_saved_model_preserves_intercept(spark, data, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    fit_missing_models(data, [FitSpec("Lung", PENALIZED)], store)
    scores_df = score(
        data.features, load_stored_models(store.load_all(), data.dictionary)
    ).filter("is_example")
    margins = np.array(
        [
            margin
            for _, margin in to_sorted_rows(scores_df.select("patient_id", "margin"))
        ]
    )
    assert 1 / (1 + np.exp(-margins)) == pytest.approx(
        fit_newton(LUNG_EXAMPLES.x, LUNG_EXAMPLES.y).probabilities(LUNG_EXAMPLES.x),
        abs=1e-3,
    )


def test_out_of_fold_probabilities_use_models_trained_on_other_folds(data):
    folds = LUNG_EXAMPLES.folds
    expected = np.zeros(len(LUNG_EXAMPLES.y))
    for fold in range(3):
        in_fold = folds == fold
        expected[in_fold] = fit_newton(
            LUNG_EXAMPLES.x[~in_fold], LUNG_EXAMPLES.y[~in_fold]
        ).probabilities(LUNG_EXAMPLES.x[in_fold])
    actual = to_sorted_rows(
        validation.predict_out_of_fold(data)
        .filter("phenotype = 'Lung'")
        .drop("phenotype")
    )
    assert [row[:3] for row in actual] == list(
        zip(LUNG_EXAMPLES.patients, LUNG_EXAMPLES.y, folds, strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(expected, abs=1e-3)


def test_balanced_models_hold_out_ten_percent_of_each_class(data):
    test_mask = np.zeros(len(LUNG_EXAMPLES.y), dtype=bool)
    for label in (0, 1):
        class_indices = sorted(
            np.flatnonzero(LUNG_EXAMPLES.y == label),
            key=lambda i: draw(LUNG_EXAMPLES.patients[i]),
        )
        test_mask[class_indices[: len(class_indices) // 10]] = True
    y = LUNG_EXAMPLES.y[~test_mask]
    exact = fit_newton(
        LUNG_EXAMPLES.x[~test_mask], y, row_weights=1 / np.bincount(y)[y]
    )
    outcomes = list(
        zip(
            LUNG_EXAMPLES.y[test_mask],
            exact.probabilities(LUNG_EXAMPLES.x[test_mask]) > 0.5,
            strict=True,
        )
    )

    row = balancing.evaluate_balanced_models(data).filter("phenotype = 'Lung'").first()
    assert (row.tp + row.fn, row.tn + row.fp) == (
        row.positives // 10,
        row.negatives // 10,
    )
    assert [row.tp, row.fp, row.tn, row.fn] == [
        outcomes.count(pair) for pair in [(1, 1), (0, 1), (0, 0), (1, 0)]
    ]


def test_external_validation_aligns_features_by_name(table, data):
    external_records = generate_synthetic_records(200, seed=2, prefix="e") | {
        "stranger": {"unknown here": 1.0}
    }
    external = build_dense_examples(
        external_records, ANCHORS["Lung"], LUNG_EXAMPLES.names
    )
    auc = compute_pairwise_auc(
        fit_newton(LUNG_EXAMPLES.x, LUNG_EXAMPLES.y).probabilities(external.x),
        external.y,
    )
    actual = to_sorted_rows(
        validation.validate_externally(
            data, table(FEATURES_SCHEMA, to_feature_rows(external_records))
        )
    )
    assert actual[0] == (
        "Lung",
        len(external.y),
        external.y.sum(),
        pytest.approx(auc, abs=1e-3),
    )


def test_temporal_validation_excludes_training_patients(table, data):
    new_records = generate_synthetic_records(150, seed=5, prefix="new")
    holdout = build_dense_examples(new_records, ANCHORS["Lung"], LUNG_EXAMPLES.names)
    auc = compute_pairwise_auc(
        fit_newton(LUNG_EXAMPLES.x, LUNG_EXAMPLES.y).probabilities(holdout.x), holdout.y
    )
    rows = to_feature_rows(new_records | generate_synthetic_records(50, seed=6))
    actual = to_sorted_rows(
        validation.validate_on_new_patients(data, table(FEATURES_SCHEMA, rows))
    )
    assert actual[0] == (
        "Lung",
        len(holdout.y),
        holdout.y.sum(),
        pytest.approx(auc, abs=1e-3),
    )


def test_patients_matching_only_withheld_anchor_train_as_negatives(data):
    y_train = np.array(
        [int("lung drug" in RECORDS[patient]) for patient in LUNG_EXAMPLES.patients]
    )
    is_negative = y_train == 0
    auc = compute_pairwise_auc(
        fit_newton(LUNG_EXAMPLES.x, y_train).probabilities(
            LUNG_EXAMPLES.x[is_negative]
        ),
        LUNG_EXAMPLES.y[is_negative],
    )
    assert to_sorted_rows(validation.validate_withheld_anchor(data)) == [
        (
            "Lung",
            "lung code",
            y_train.sum(),
            LUNG_EXAMPLES.y[is_negative].sum(),
            pytest.approx(auc, abs=1e-3),
        )
    ]


def test_self_training_adds_high_confidence_patients_until_convergence(data):
    y, added_in_pass, pass_number = LUNG_EXAMPLES.y.copy(), {}, 0
    while pass_number == 0 or pass_number in added_in_pass.values():
        pass_number += 1
        new_positives = np.flatnonzero(
            (y == 0)
            & (fit_newton(LUNG_EXAMPLES.x, y).probabilities(LUNG_EXAMPLES.x) >= 0.6)
        )
        y[new_positives] = 1
        added_in_pass |= {LUNG_EXAMPLES.patients[i]: pass_number for i in new_positives}
    assert pass_number > 2

    cohorts_df = self_training.self_train(
        data, confidence=0.6, settled_growth=0, each_class=180
    )
    lung_rows = cohorts_df.filter("phenotype = 'Lung'").collect()
    assert {
        row.patient_id: row.added_in_pass for row in lung_rows if row.added_in_pass
    } == added_in_pass
    assert len(lung_rows) == data.counts["Lung"].positives + len(added_in_pass)
    assert dict(cohorts_df.select("phenotype", "settled").distinct().collect()) == {
        "Lung": True,
        "Mood": False,
    }


def test_self_training_iterates_until_no_patients_are_added(data, table, monkeypatch):
    pending = [
        ("Lung", LUNG_EXAMPLES.patients[i], 0.9)
        for i in np.flatnonzero(LUNG_EXAMPLES.y == 0)[:6]
    ]

    def pop_next_candidate(*_):
        return table(
            "phenotype string, patient_id string, probability double",
            [pending.pop()] if pending else [],
        )

    monkeypatch.setattr(self_training, "_confident_negatives", pop_next_candidate)
    cohorts_df = self_training.self_train(data, settled_growth=0)
    assert tuple(
        cohorts_df.agg(F.max("added_in_pass"), F.bool_and("settled")).first()
    ) == (6, True)


class TestSubtypes:
    @pytest.fixture
    def find(self, table):
        def cluster_patients(records):
            terms = [
                (patient, term)
                for patient in records
                for term in {"anchor", *records[patient]}
            ]
            vectors = subtypes.build_cohort_vectors(
                table("patient_id string, feature string", [*terms, ("outsider", "a")]),
                table("phenotype string, anchor string", [("x", "anchor")]),
            )
            return {
                row.patient_id: row for row in subtypes.find_subtypes(vectors).collect()
            }

        return cluster_patients

    def test_recovers_synthetic_clusters_with_exact_distances(self, find):
        rng = np.random.default_rng(3)
        vocabulary = "abcdefghijklmnopqr"
        records = {
            f"p{n}": set(rng.choice(list(vocabulary[n % 3 :: 3]), 6).tolist())
            for n in range(90)
        }
        assignments = find(records | {"only the anchor": set()})

        x = np.array(
            [
                [(term in record) / np.sqrt(len(record)) for term in vocabulary]
                for record in records.values()
            ]
        )
        assert assignments.keys() == records.keys()
        assert len({(n % 3, assignments[f"p{n}"].subtype) for n in range(90)}) == 3
        for n, (patient, record) in enumerate(records.items()):
            assert assignments[patient].terms == len(record)
            assert assignments[patient].distance == pytest.approx(
                ((x[n] - x[n % 3 :: 3].mean(axis=0)) ** 2).sum()
            )

    def test_clusters_are_independent_of_parallelism(self, spark, find, monkeypatch):
        monkeypatch.setattr(sizing, "_MIN_ENTRIES_PER_TASK", 60)
        rng = np.random.default_rng(4)
        records = {f"p{n}": set(map(str, rng.integers(40, size=6))) for n in range(120)}
        clusterings = []
        for cores in (2, 7):
            monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
            try:
                clusterings.append(
                    {patient: row.subtype for patient, row in find(records).items()}
                )
            finally:
                spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        assert clusterings[0] == clusterings[1]

    def test_recovers_from_degenerate_initialization(self, find, monkeypatch):
        monkeypatch.setattr(subtypes, "_PROPOSAL_DIMENSIONS", 1)
        assignments = find(
            {f"p{n}": {"a"} for n in range(20)} | {"second": {"b"}, "third": {"c"}}
        )
        assert {
            assignments[patient].subtype for patient in ("p0", "second", "third")
        } == {0, 1, 2}

    def test_handles_fewer_distinct_vectors_than_subtypes(self, find):
        assignments = find({"p": {"a"}, "q": {"a"}, "r": {"b", "c"}})
        assert (
            assignments["p"].subtype
            == assignments["q"].subtype
            != assignments["r"].subtype
        )
        assert [row.distance for row in assignments.values()] == pytest.approx(
            [0, 0, 0], abs=1e-12
        )
