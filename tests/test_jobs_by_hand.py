"""Test the analysis jobs against hand-computed results for ten synthetic patients."""

from datetime import date, datetime
from math import exp, sqrt

import pytest

from phenoloom.plans import anchors, cohorts, feature_analysis, ingest, scoring
from tests.support import JobResults, to_sorted_rows, write_tables

# Patient ID -> (month, terms). "cough" is recorded on the 14th and all other terms on the 15th.
CHARTS = {
    "c0": (1, "486 inhaler cough"),
    "c1": (1, "486 cough"),
    "c2": (1, "486 cough"),
    "c3": (3, "inhaler cough"),
    "c4": (3, "486 cough 311 sleep"),
    "c5": (2, "cough sleep"),
    "c6": (2, "311 sleep"),
    "c7": (2, "sleep"),
    "c8": (2, "vitamin"),
    "c9": (2, "vitamin"),
}
RECEIVED_AT = datetime(2024, 6, 1)
RECORDS = [
    (
        patient_id,
        term,
        None,
        datetime(2024, month, 14 if term == "cough" else 15),
        RECEIVED_AT,
    )
    for patient_id, (month, terms) in CHARTS.items()
    for term in terms.split()
]
# Lung margins are 3, 2, 2, 2 and 0 for positives, and 0, -2, -2, -1 and -1 for negatives.
LUNG_WEIGHTS = {"cough": 2.0, "sleep": -2.0, "vitamin": -1.0, "486": 9.0, "Age": 0.2}
TABLES = {
    "patients": [
        *[("c0", "M", "1970-01-01")] * 2,
        ("c5", "F", ""),
        ("never admitted", "F", None),
    ],
    "admissions": [
        ("c0", "2020-06-01", 1, RECEIVED_AT),
        ("c5", "soon", 2, RECEIVED_AT),
        ("c7", "2020-06-01", 3, RECEIVED_AT),
    ],
    "diagnoses": [record for record in RECORDS if record[1].isdigit()],
    "prescriptions": [record for record in RECORDS if not record[1].isdigit()],
    "anchors": [
        ("Lung", "486"),
        ("Lung", "inhaler"),
        ("Lung", "never"),
        ("Mood", "311"),
    ],
    "imported_weights": [
        *(("Lung", idx, *entry) for idx, entry in enumerate(LUNG_WEIGHTS.items())),
        ("Mood", 0, "vitamin", 1.0),
    ],
    "feature_lines": list(
        enumerate(["e1$cough$1", "e1$rare$1", "e2$rare$1", "e3$Age$4", "e4$cough$0"])
    ),
}


def sigmoid(margin):
    return 1 / (1 + exp(-margin))


ANCHOR_RATE = (sigmoid(3) + 3 * sigmoid(2) + 0.5) / 5
ESTIMATED_CASES = 5 + (0.5 + 2 * sigmoid(-2) + 2 * sigmoid(-1)) / ANCHOR_RATE

EXPECTED = {
    anchors.anchor_candidates: [("Lung", 1, "cough", 5, 1, 5.5 * 4.5 / (1.5 * 0.5))],
    anchors.anchor_coverage: [
        ("Lung", "486", 4, 3, 0.8),
        ("Lung", "inhaler", 2, 1, 0.4),
        ("Lung", "never", 0, 0, 0.0),
        ("Mood", "311", 2, 2, 1.0),
    ],
    anchors.anchor_expansion: [
        ("Lung", 1, "cough", 5 / 6, 1, 6),
        ("Lung", 2, "311", 1 / 2, 1, 7),
        ("Lung", 3, "sleep", 3 / 4, 1, 8),
        ("Mood", 1, "sleep", 2 / 4, 2, 4),
        ("Mood", 2, "cough", 2 / 6, 4, 8),
    ],
    cohorts.cohort_overlap: [("Lung", "Mood", 5, 2, 1, 1 / 6, 1.0)],
    cohorts.cohort_monthly_incidence: [
        ("Lung", date(2024, 1, 1), 3, 3),
        ("Lung", date(2024, 2, 1), 0, 3),
        ("Lung", date(2024, 3, 1), 2, 5),
        ("Mood", date(2024, 2, 1), 1, 1),
        ("Mood", date(2024, 3, 1), 1, 2),
    ],
    feature_analysis.feature_drift: [
        ("311", 2, 0, 0.2, 0.0, 0.0),
        ("486", 4, 0, 0.4, 0.0, 0.0),
        ("cough", 6, 1, 0.6, 0.5, 0.5 / 0.6),
        ("inhaler", 2, 0, 0.2, 0.0, 0.0),
        ("rare", 0, 2, 0.0, 1.0, None),
        ("sleep", 4, 0, 0.4, 0.0, 0.0),
        ("vitamin", 2, 0, 0.2, 0.0, 0.0),
    ],
    ingest.input_quality_profile: [
        ("admissions", 3, 0, 3, 1, 1, 0, 0, 1),
        ("diagnoses", 6, 0, 5, 2, 5, 0, 0, 0),
        ("patients", 4, 1, 3, 2, 1, 1, 1, 0),
        ("prescriptions", 14, 0, 10, 2, 10, 0, 0, 0),
    ],
    scoring.calibration_bins: [
        ("Lung", 1, 2, 0, sigmoid(-2), 0.0),
        ("Lung", 2, 2, 0, sigmoid(-1), 0.0),
        ("Lung", 5, 2, 1, 0.5, 0.5),
        ("Lung", 8, 3, 3, sigmoid(2), 1.0),
        ("Lung", 9, 1, 1, sigmoid(3), 1.0),
        ("Mood", 5, 8, 2, 0.5, 0.25),
        ("Mood", 7, 2, 0, sigmoid(1), 0.0),
    ],
    scoring.subgroup_performance: [
        ("Lung", None, None, 8, 4, 0.75, 1.0),
        ("Lung", 0, 0, 1, 0, None, 1.0),
        ("Lung", 1, 5, 1, 1, 1.0, None),
        ("Mood", None, None, 8, 2, 0.0, 4 / 6),
        ("Mood", 0, 0, 1, 0, None, 1.0),
        ("Mood", 1, 5, 1, 0, None, 1.0),
    ],
    scoring.prediction_explanations: [
        ("Lung", "c0", 1, "cough", 2.0, 3.0),
        ("Lung", "c0", 2, "Age", 1.0, 3.0),
        *(
            ("Lung", patient_id, 1, "cough", 2.0, 2.0)
            for patient_id in ("c1", "c2", "c3")
        ),
        *(("Mood", patient_id, 1, "vitamin", 1.0, 1.0) for patient_id in ("c8", "c9")),
    ],
    scoring.anchor_corrected_prevalence: [
        ("Lung", 5, ANCHOR_RATE, ESTIMATED_CASES, ESTIMATED_CASES / 10),
        ("Mood", 2, 0.5, 10.0, 1.0),
    ],
    # DeLong placement values for Lung are 1, 1, 1, 1 and 0.9 in both classes. For Mood, they vary only among negatives.
    scoring.auc_standard_errors: [
        ("Lung", 0.98, sqrt(2 * 0.002 / 5)),
        ("Mood", 3 / 8, sqrt(0.375 / 7 / 8)),
    ],
    scoring.screening_cutoffs: [
        ("Lung", 0, 5, 1, 1.0, 0.2, 5 / 6),
        ("Mood", None, 0, 0, None, None, None),
    ],
    scoring.early_detection_times: [
        *(
            ("Lung", patient_id, datetime(2024, 1, 14), datetime(2024, 1, 15), 24.0)
            for patient_id in ("c0", "c1", "c2")
        ),
        *(
            ("Lung", patient_id, datetime(2024, 3, 14), datetime(2024, 3, 15), 24.0)
            for patient_id in ("c3", "c4")
        ),
        ("Lung", "c5", datetime(2024, 2, 14), None, None),
        ("Mood", "c4", None, datetime(2024, 3, 15), None),
        ("Mood", "c6", None, datetime(2024, 2, 15), None),
        *(
            ("Mood", patient_id, datetime(2024, 2, 15), None, None)
            for patient_id in ("c8", "c9")
        ),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return JobResults(
        spark, write_tables(tmp_path_factory.mktemp("by hand"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_hand_computed_result(results, job):
    expected_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[job]
    ]
    assert to_sorted_rows(results[job]) == expected_rows
