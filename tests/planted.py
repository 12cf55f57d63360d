"""Synthetic patients with a known signal, and a dense NumPy reference model for validating the library."""

from collections.abc import Collection, Sequence
from hashlib import md5
from typing import NamedTuple

import numpy as np

Records = dict[str, dict[str, float]]

ANCHORS = {
    "Lung": {"lung code", "lung drug"},
    "Mood": {"mood code"},
    "Nobody": {"unrecorded"},
}


def generate_synthetic_records(
    num_patients: int, seed: int, prefix: str = "p"
) -> Records:
    """Generate noisy patient features. ``cough`` and ``wheeze`` correlate with Lung, and ``insomnia`` with Mood."""
    rng = np.random.default_rng(seed)
    records = {
        f"{prefix} only an anchor": {"lung code": 1.0},
        f"{prefix} only zeros": {"Sex": 0.0},
    }
    for i in range(num_patients):
        has_lung, has_mood = rng.random(2) < (0.35, 0.25)
        rates = {
            "lung code": 0.7 * has_lung,
            "lung drug": 0.5 * has_lung,
            "cough": 0.05 + 0.8 * has_lung,
            "wheeze": 0.1 + 0.5 * has_lung,
            "mood code": 0.9 * has_mood,
            "insomnia": 0.05 + 0.8 * has_mood,
        } | {f"noise {term}": 0.3 for term in range(22)}
        record = {term: 1.0 for term, rate in rates.items() if rng.random() < rate}
        records[f"{prefix}{i}"] = record | {
            "Age": float(rng.integers(-1, 9)),
            "Sex": float(i % 2),
        }
    return records


def to_feature_rows(records: Records) -> list[tuple[str, str, float]]:
    """Flatten records into (patient ID, feature, value) rows."""
    return [
        (patient_id, *entry)
        for patient_id, record in records.items()
        for entry in record.items()
    ]


def draw(patient_id: str, seed: int = 42) -> int:
    """Return the seeded hash used to assign a patient to a split and fold."""
    return int(md5(f"{seed}:{patient_id}".encode()).hexdigest()[:8], 16)


class DenseExamples(NamedTuple):
    """One phenotype's examples as a dense matrix, with anchor features censored."""

    patients: list[str]
    names: list[str]
    x: np.ndarray
    y: np.ndarray

    @property
    def held_out(self) -> np.ndarray:
        return np.array([draw(patient_id) % 100 >= 90 for patient_id in self.patients])

    @property
    def folds(self) -> np.ndarray:
        return np.array([draw(patient_id) // 100 % 3 for patient_id in self.patients])


def build_dense_examples(
    records: Records,
    anchors: Collection[str],
    feature_names: Sequence[str] | None = None,
) -> DenseExamples:
    """Derive labels from anchors, censor the anchor features, and drop patients with no other features."""
    patient_ids = sorted(
        patient_id for patient_id, record in records.items() if record.keys() - anchors
    )
    feature_names = feature_names or sorted(
        {name for record in records.values() for name in record} - set(anchors)
    )
    x = np.array(
        [
            [records[patient_id].get(name, 0.0) for name in feature_names]
            for patient_id in patient_ids
        ]
    )
    y = np.array(
        [
            int(any(anchor in records[patient_id] for anchor in anchors))
            for patient_id in patient_ids
        ]
    )
    return DenseExamples(patient_ids, list(feature_names), x, y)


class DenseModel(NamedTuple):
    """Reference logistic regression model that exactly minimizes the library's objective."""

    weights: np.ndarray
    intercept: float
    objective: float

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(x @ self.weights + self.intercept)))


def fit_newton(
    x: np.ndarray,
    y: np.ndarray,
    reg_param: float = 0.1,
    fit_intercept: bool = True,
    row_weights: np.ndarray | None = None,
) -> DenseModel:
    """Fit logistic regression with an L2 penalty on standardized weights using Newton's method."""
    sample_weights = np.ones(len(y)) if row_weights is None else row_weights
    sample_weights = sample_weights / sample_weights.sum()
    penalty = reg_param * np.diag(np.atleast_2d(np.cov(x.T, aweights=sample_weights)))
    if fit_intercept:
        x = np.column_stack([x, np.ones(len(y))])
        penalty = np.append(penalty, 0.0)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (sample_weights * probs * (1 - probs))) @ x + np.diag(penalty)
        weights -= np.linalg.solve(
            hessian, x.T @ (sample_weights * (probs - y)) + penalty * weights
        )
    objective = (
        sample_weights @ np.logaddexp(0, (1 - 2 * y) * (x @ weights))
        + penalty @ weights**2 / 2
    )
    return (
        DenseModel(weights[:-1], weights[-1], objective)
        if fit_intercept
        else DenseModel(weights, 0.0, objective)
    )


def compute_pairwise_auc(scores: np.ndarray, y: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    return float((np.sign(scores[y == 1][:, None] - scores[y == 0]).mean() + 1) / 2)
