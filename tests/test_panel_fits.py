"""Tests that panel fitting (shared passes over the data) matches MLlib without collecting vectors to the driver."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from phenoloom.functions.sampling import DEFAULT_SPLIT
from phenoloom.learning import (
    mllib_solver,
    panel_solver,
    self_training,
    sizing,
    validation,
)
from phenoloom.learning.examples import TrainingData
from phenoloom.learning.fitting import fit_models
from phenoloom.learning.specs import PENALIZED, UNPENALIZED, FitSpec
from tests.planted import ANCHORS, to_feature_rows, generate_synthetic_records
from tests.support import to_sorted_rows

FEATURES_SCHEMA = "patient_id string, feature string, value double"
# All patient records in these tests are synthetic.
RECORDS = generate_synthetic_records(300, seed=1)


@pytest.fixture(scope="module")
def dictionary(table):
    return table(
        "phenotype string, anchor string",
        [(name, anchor) for name in ANCHORS for anchor in ANCHORS[name]],
    )


@pytest.fixture(scope="module")
def wide(spark, table, dictionary):
    """Return training data with an extra ward account whose unique features dominate the gradient size."""
    ward_df = spark.range(110_000).selectExpr("'ward'", "concat('mixture ', id)", "1D")
    return TrainingData.prepare(
        table(FEATURES_SCHEMA, to_feature_rows(RECORDS)).union(ward_df), dictionary
    )


@pytest.fixture
def no_collected_gradients(monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("MLlib would collect a dense gradient in every iteration")

    monkeypatch.setattr(mllib_solver, "solve", fail_if_called)


def test_panel_solver_matches_mllib(spark, table, dictionary, monkeypatch):
    records = {name: record | {"constant": 0.1} for name, record in RECORDS.items()} | {
        "bare": {"lung code": 1.0}
    }
    data = TrainingData.prepare(
        table(FEATURES_SCHEMA, to_feature_rows(records)), dictionary
    )
    specs = [
        FitSpec("Lung", PENALIZED),
        FitSpec("Lung", UNPENALIZED, ~DEFAULT_SPLIT.held_out()),
        FitSpec(
            "Mood", replace(PENALIZED, reg_param=0.001), row_weight=0.3 + F.col("label")
        ),
        FitSpec("Mood", replace(UNPENALIZED, max_iter=3)),
        FitSpec("Lung", PENALIZED, F.col("label") == 1),
        FitSpec("Nobody", PENALIZED),
        FitSpec("Lung", PENALIZED, F.lit(False)),
    ]
    expected = fit_models(data, specs)
    monkeypatch.setattr(sizing, "MAX_COLLECTED_WEIGHTS", 0)
    monkeypatch.setattr(sizing, "_MAX_PANEL_MODELS", 4)
    monkeypatch.setattr(sizing, "_MIN_ENTRIES_PER_TASK", data.entries - 1)
    monkeypatch.setattr(sizing, "_MIN_WEIGHTS_PER_TEAM", 2 * data.vocabulary.size)
    monkeypatch.setattr(panel_solver, "_PASSES_PER_CHECKPOINT", 4)
    monkeypatch.delattr(mllib_solver, "solve")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        actual = fit_models(data, specs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    for actual_row, expected_row in zip(actual.models, expected.models, strict=True):
        assert tuple(actual_row) == pytest.approx(tuple(expected_row), abs=1e-9)
    for actual_row, expected_row in zip(
        to_sorted_rows(actual.weights), to_sorted_rows(expected.weights), strict=True
    ):
        assert actual_row == pytest.approx(expected_row, abs=1e-9)


def test_self_training_passes_share_gradient_collection_budget(
    table, dictionary, monkeypatch
):
    data = TrainingData.prepare(
        table(FEATURES_SCHEMA, to_feature_rows(RECORDS)),
        dictionary.filter("phenotype = 'Lung'"),
    )
    expected = to_sorted_rows(self_training.self_train(data, settled_growth=0.05))
    assert max(added_in_pass for _, _, added_in_pass, *_ in expected) > 1

    mllib_calls = []
    original_solve = mllib_solver.solve
    monkeypatch.setattr(
        mllib_solver,
        "solve",
        lambda *args: mllib_calls.append(1) or original_solve(*args),
    )
    monkeypatch.setattr(sizing, "MAX_COLLECTED_WEIGHTS", data.vocabulary.size)
    monkeypatch.setattr(sizing, "_SMALL_DATA_ALLOWANCE", 1)
    actual = to_sorted_rows(self_training.self_train(data, settled_growth=0.05))
    assert actual == [pytest.approx(row) for row in expected]
    assert len(mllib_calls) == 1


@pytest.mark.usefixtures("no_collected_gradients")
def test_out_of_fold_scoring_does_not_collect_gradients_or_broadcast_patients(
    wide, capsys
):
    scored_df = validation.predict_out_of_fold(wide)
    scored_df.explain()
    assert "BroadcastHashJoin [patient_id" not in capsys.readouterr().out
    labels_df = wide.labels(["Lung", "Mood"])
    assert to_sorted_rows(
        scored_df.filter("probability BETWEEN 0 AND 1").select(*labels_df.columns)
    ) == to_sorted_rows(labels_df)


def test_panel_data_stores_one_vector_per_patient_and_masks_anchors(
    table, dictionary, monkeypatch
):
    features_df = table(FEATURES_SCHEMA, to_feature_rows(RECORDS))
    specs = [FitSpec("Lung", replace(UNPENALIZED, max_iter=3))]
    expected = to_sorted_rows(
        fit_models(TrainingData.prepare(features_df, dictionary), specs).weights
    )
    monkeypatch.setattr(sizing, "MAX_COLLECTED_WEIGHTS", 0)
    data = TrainingData.prepare(
        features_df.union(features_df.withColumn("value", F.col("value") - 1)),
        dictionary,
    )
    assert data.records.count() == len(RECORDS)
    assert to_sorted_rows(fit_models(data, specs).weights) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]
